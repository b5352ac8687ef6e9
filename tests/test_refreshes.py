"""Missed nightly refreshes, made up for in one pass, against a plain loop over the nights."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratus.plans import history, landing
from stratus.sources import refreshes, silver
from stratus.sources.tables import Lake, read_table
from tests.builders import files_df, payload
from tests.compare import data_dir

FIRST = dt.datetime(2024, 12, 2, 1)


def documents(text):
    """The documents of a file, or None if it is not valid."""
    def parsed(x):
        try:
            return json.loads(x)
        except ValueError:
            return None

    whole = parsed(text)
    found = whole if isinstance(whole, list) else [whole] if whole is not None else [parsed(x) for x in text.split("\n") if x.strip()]
    return None if None in found and whole is None else found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nightly_refreshes(spark, scale):
    tables = data_dir(scale)
    key = ["city", "country", "date", "hour"]
    given = read_table(spark, tables, "bronze_payloads")
    loaded = {r[0] for r in given.select("source_file").collect()}
    held = {tuple(r) for r in read_table(spark, tables, "silver_hourly").select(*key).collect()}
    nights = {FIRST: [0, 0, 0, 0]} if loaded else {}
    new = {tuple(r) for r in silver.candidates("2024-12-01 18:00:00", given).select(*key).collect()} - held
    if loaded:
        nights[FIRST][3] = len(new)
    held |= new
    hours = {}
    for r in landing.lenient_json_flatten(spark, tables).select("source_file", *key).collect():
        hours.setdefault(r[0], set()).add(tuple(r)[1:])
    files = []
    for r in read_table(spark, tables, "landed_files").collect():
        if r["file_path"].removeprefix("weather/raw/") not in loaded:
            late = (r["modified_at"] + dt.timedelta(hours=7) - FIRST) / dt.timedelta(days=1)
            files.append((FIRST + dt.timedelta(days=max(0, -int(-late // 1))), r["file_path"], r["content"]))
    for run_at, path, text in sorted(files):
        night = nights.setdefault(run_at, [0, 0, 0, 0])
        found = documents(text)
        night[0] += 1
        night[1] += found is None
        night[2] += len(found or ())
        new = hours.get(path, set()) - held
        night[3] += len(new)
        held |= new
    assert {r["run_at"]: list(r)[1:] for r in history.nightly_refreshes(spark, tables).collect()} == nights


def test_stopping_and_repeating_changes_no_figure(spark, scratch_dir, monkeypatch):
    """Made-up files of three nights, one of them cut off."""
    lake = Lake.create(spark, scratch_dir, "t_nights")
    files = None
    for day, texts in {1: {"a": payload()}, 3: {"b": payload(location__name="Beta"), "bad": None}, 4: {"c": payload()}}.items():
        rows = files_df(spark, {f"weather/raw/date=2024-01-01/{n}.json": json.dumps(d) if d else "{" for n, d in texts.items()},
                        dt.datetime(2024, 12, day, 12, tzinfo=dt.timezone.utc))
        files = rows if files is None else files.unionByName(rows)
    figures = lambda: sorted((r["run_at"].day, *list(r)[1:]) for r in refreshes.refresh_log(lake).collect())
    with monkeypatch.context() as stopped:
        stopped.setattr(Lake, "append_silver", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refreshes.catch_up(lake, files, FIRST)
    expected = [(2, 1, 0, 1, 4), (4, 2, 1, 1, 4), (5, 1, 0, 1, 0)]
    for _ in range(2):
        refreshes.catch_up(lake, files, FIRST)
        assert figures() == expected
    later = files_df(spark, {"weather/raw/date=2024-01-01/d.json": json.dumps(payload(location__name="Gamma"))},
                     dt.datetime(2024, 12, 8, 12, tzinfo=dt.timezone.utc))
    refreshes.catch_up(lake, files.unionByName(later), "2024-12-08 20:00:00", "2024-12-08 20:00:00")
    assert figures() == [*expected, (8, 1, 0, 1, 4)]
    assert lake.read(lake.quarantine).count() == 1 and lake.read_silver().where(F.col("city") == "Gamma").count() == 4
