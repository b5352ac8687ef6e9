"""Nothing is lost or doubled by late rows, stops, reruns, odd paths or the way a table is stored."""

import datetime as dt
import http.client
import json
import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from stratus.operators import bronze_audit, climate
from stratus.operators.flatten import SILVER_NAMES
from stratus.operators.requests import request_outcomes
from stratus.plans import bronze as bronze_plans
from stratus.plans import requests as request_plans
from stratus.plans import streams
from stratus.sources import bronze as bronze_load
from stratus.sources import fetch, landing
from stratus.sources import silver as silver_jobs
from stratus.sources.tables import BRONZE, RESPONSES, SILVER, Lake, read_table
from tests.builders import BASE, bronze_df, files_df, payload
from tests.compare import data_dir

DOC, OTHER = json.dumps(BASE), json.dumps(payload(location__name="Beta"))
# Made up for the test: not a real access key.
KEY = "test-key-456"


def same_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_text_after_the_first_json_value_is_not_ignored(spark):
    files = {"two": DOC + OTHER, "tail": DOC + " x", "page": "503 Service Unavailable", "list": f"{DOC},{OTHER}", "ok": DOC}
    shapes = {r["file_path"]: r["shape"] for r in landing.file_shapes(files_df(spark, files)).collect()}
    assert shapes == {"two": "invalid", "tail": "invalid", "page": "invalid", "list": "invalid", "ok": "object"}


@pytest.mark.parametrize("stop_at", ["weather_bronze", "quarantined_files", "ingested_files"])
def test_a_load_that_stopped_between_its_writes_is_completed_once(spark, scratch_dir, monkeypatch, stop_at):
    lake = Lake.create(spark, scratch_dir, "t_stop_" + stop_at)
    files = files_df(spark, {"weather/raw/date=2024-01-01/a.json": f"[{DOC},{OTHER}]",
                             "weather/raw/date=2024-01-01/bad.json": DOC[:50], "weather/raw/date=2024-01-01/_committed": ""})
    append = Lake.append

    def stopping(self, table, rows):
        append(self, table, rows)
        if table.endswith(stop_at):
            raise RuntimeError("stopped")

    monkeypatch.setattr(Lake, "append", stopping)
    with pytest.raises(RuntimeError):
        bronze_load.load(lake, files, "2025-01-15 01:00:00")
    monkeypatch.setattr(Lake, "append", append)
    for _ in range(2):
        bronze_load.load(lake, files, "2025-01-16 01:00:00")
    assert lake.read_bronze().count() == 2
    assert lake.read(lake.quarantine).count() == 1


class SomeFail:
    """Answers with a document, or 500 for the places in ``down``."""

    down: tuple = ()

    def get(self, url, params, timeout):
        if params["q"] in self.down:
            return fetch.Response(500, "busy")
        return fetch.Response(200, json.dumps(payload(location__name=params["q"])))


class BetaFails(SomeFail):
    down = ("Beta",)


def test_a_rerun_with_a_failure_keeps_the_documents_landed_before(spark, scratch_dir):
    places = spark.createDataFrame([(1, "Alpha", True), (2, "Beta", True)], "location_id long, query string, active boolean")
    root = os.path.join(scratch_dir, "weather", "raw")
    for service in (SomeFail, BetaFails):
        ask = partial(fetch.fetch_history, api_key=KEY, base_url="http://service", transport_factory=service, backoff=0.0)
        fetch.extract_day(places, "2024-01-01 13:00:00", "Asia/Bangkok", root, ask).count()
    cities = landing.preview(landing.read_files(spark, root, day="2024-01-01"), "2024-01-01").select("city").distinct()
    assert {r["city"] for r in cities.collect()} == {"Alpha", "Beta"}


def test_the_run_date_does_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session)
            day = spark.range(1).select(fetch.run_target_date("2025-12-22 13:00:00", "Asia/Bangkok")).first()[0]
            assert day == dt.date(2025, 12, 22)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


class BrokenOnce:
    """The first answer breaks off while it is read."""

    def __init__(self):
        self.calls = 0

    def get(self, url, params, timeout):
        self.calls += 1
        if self.calls == 1:
            raise http.client.IncompleteRead(b"{")
        return fetch.Response(200, DOC)


def test_a_broken_read_is_retried_and_the_log_feeds_the_outcomes(spark):
    asked = spark.createDataFrame([(1, "Alpha", dt.date(2024, 1, 1))], "location_id long, query string, target_date date")
    log = fetch.fetch_history(asked, KEY, "http://service", transport_factory=BrokenOnce, backoff=0.0).checkpoint()
    assert [(r["attempts"], r["final_status"], r["succeeded"]) for r in request_outcomes(log).collect()] == [(2, 200, True)]


def test_filled_hours_lie_on_their_own_date(spark):
    silver = read_table(spark, data_dir("odd"), SILVER)
    filled = climate.hour_gap_fill(silver)
    assert filled.where(F.to_date("hour") != F.col("date")).isEmpty()


def test_versions_differ_by_nulls_and_empty_lists(spark):
    schema = "payload struct<location: struct<name: string, country: string, lat: double, lon: double>, " \
             "forecast: struct<forecastday: array<struct<date: string>>>>, source_file string"
    place = lambda lat, lon: ("A", "B", lat, lon)
    rows = [((place(1.0, None), (None,)), "a"), ((place(None, 1.0), (None,)), "b"), ((place(None, 1.0), ([],)), "c"),
            ((place(None, 1.0), ([],)), "d")]
    got = bronze_audit.duplicate_documents(spark.createDataFrame(rows, schema)).first()
    assert (got["rows"], got["files"], got["versions"]) == (4, 4, 3)


def test_two_files_below_a_folder_with_a_space_have_two_paths(spark, scratch_dir):
    root = os.path.join(scratch_dir, "my lake", "raw")
    os.makedirs(root + "/date=2024-01-01")
    for name in ("a b.json", "c+d.json"):
        with open(f"{root}/date=2024-01-01/{name}", "w", encoding="utf-8") as f:
            f.write(DOC)
    paths = {r["file_path"] for r in landing.read_files(spark, root).collect()}
    assert paths == {"date=2024-01-01/a b.json", "date=2024-01-01/c+d.json"}


def in_folders(spark, scratch_dir, *names):
    """The small tables, each stored as a folder of several files."""
    for name in names:
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_streams_read_tables_stored_as_folders_whole(spark, scratch_dir):
    tables = in_folders(spark, scratch_dir, BRONZE, SILVER, RESPONSES)
    # One more request whose only attempt is far older than all others.
    late = read_table(spark, tables, RESPONSES).limit(1).withColumns({
        "response_id": F.lit(-1).cast("long"), "request_id": F.lit(-1).cast("long"),
        "fetched_at": F.lit("2020-01-01").cast("timestamp")})
    spark.createDataFrame(late.collect(), late.schema).write.mode("append").parquet(f"{tables}/{RESPONSES}.parquet")
    streamed = streams.streaming_request_outcomes(spark, tables)
    assert same_rows(streamed, request_plans.request_outcomes(spark, tables))
    assert same_rows(streams.silver_stream_refresh(spark, tables), bronze_plans.silver_merge(spark, tables))
    assert streams.streaming_dashboard_kpis(spark, tables).first()["rows"] > 0


def test_the_earliest_load_wins_whatever_order_files_arrive_in(spark, scratch_dir):
    from stratus.streaming import refresh

    folder = os.path.join(scratch_dir, "bronze")
    newer = bronze_df(spark, [payload(forecast__forecastday__0__hour__0__temp_c=99.0)], load_ts="2024-01-09 01:00:00")
    older = bronze_df(spark, [BASE], load_ts="2024-01-03 01:00:00")
    for rows in (newer, older):
        rows.write.mode("append").parquet(folder)
    lake = Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_order")
    refresh.refresh(lake, spark.readStream.schema(newer.schema).parquet(folder), "2024-12-02 18:00:00")
    batch = silver_jobs.dedupe(silver_jobs.candidates("2024-12-02 18:00:00", spark.read.parquet(folder)))
    assert same_rows(lake.read_silver(), batch.select(*SILVER_NAMES))
