"""Backfill, widened silver and unfinished days, against plain Python."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stratus.operators.flatten import SILVER_NAMES
from stratus.operators.forecasts import open_hours
from stratus.operators.measures import MEASURES
from stratus.plans import history, requests
from stratus.sources import silver as silver_jobs
from stratus.sources.backfill import backfill, log_table
from stratus.sources.recorded import LOG_COLUMNS, fetch_recorded, replay
from stratus.sources.tables import Lake, read_table
from tests.builders import bronze_df, files_df, payload
from tests.compare import data_dir
from tests.test_history import KEY, VALUES, low, of, rows

SCALES = ["sf0.01", "odd"]
NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def inside(doc, *path):
    for key in path:
        doc = doc.get(key) if isinstance(doc, dict) else None
    return doc


def number(v):
    if isinstance(v, str) and NUMBER.fullmatch(v):
        v = float(v)
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def whole(v):
    return None if number(v) is None else int(Decimal(str(v)).quantize(Decimal(1), ROUND_HALF_UP))


def time_of(text, form):
    try:
        return dt.datetime.strptime(text, form)
    except (TypeError, ValueError):
        return None


def hours_of(doc):
    """Each hour element with its silver values."""
    for day in inside(doc, "forecast", "forecastday") or ():
        date = time_of(inside(day, "date"), "%Y-%m-%d")
        for h in inside(day, "hour") or ():
            yield h, (date and date.date(), time_of(inside(h, "time"), "%Y-%m-%d %H:%M"), *(inside(doc, "location", k) for k in ("name", "country")),
                      *(number(inside(doc, "location", k)) for k in ("lat", "lon")), inside(day, "astro", "sunrise"), inside(day, "astro", "sunset"),
                      number(inside(day, "day", "avgtemp_c")), whole(inside(day, "day", "avghumidity")), number(inside(day, "day", "uv")),
                      inside(h, "condition", "text"), number(inside(h, "temp_c")), whole(inside(h, "humidity")))


def documents_of(content):
    doc = parsed(content)
    docs = doc if isinstance(doc, list) else [doc] if doc is not None else [parsed(x) for x in content.split("\n") if x.strip()]
    return [] if None in docs else docs


@pytest.mark.parametrize("scale", SCALES)
def test_backfill(spark, scale):
    tables = data_dir(scale)
    answers = defaultdict(dict)
    for r in rows(read_table(spark, tables, "api_responses")):
        answers[r["request_id"]][r["attempt"], r["response_id"]] = r
    latest = {}
    for request, known in answers.items():
        tries = []
        for _, r in sorted(known.items()):
            tries.append(r)
            if len(tries) == 4 or r["status_code"] not in (None, 429, 500, 502, 503, 504):
                break
        at = (tries[0]["location_id"], tries[0]["target_date"])
        latest[at] = max(latest.get(at, ((dt.datetime.min, 0), None)), ((tries[0]["fetched_at"], request), tries[-1]), key=lambda x: x[0])
    held = {of(r, KEY) for r in rows(read_table(spark, tables, "silver_hourly"))}
    best = {}
    for (location, date), (_, r) in latest.items():
        doc = parsed(r["body"]) if r["status_code"] == 200 else None
        if isinstance(inside(doc, "forecast", "forecastday"), list):
            for _, values in hours_of(doc):
                key = of(dict(zip(VALUES, values)), KEY)
                if key not in held:
                    best[key] = min(best.get(key, (date, location, values)), (date, location, values), key=lambda x: (x[0], x[1], low(x[2])))
    expected = [(*values, dt.datetime(2025, 1, 14, 18)) for _, _, values in best.values()]
    assert sorted(map(low, map(tuple, history.history_backfill(spark, tables).collect()))) == sorted(map(low, expected))


def attempts(spark, rows_):
    """Made-up attempts: request, location, attempt, response, status and body."""
    day = dt.date(2024, 1, 1)
    full = [(response, request, location, "q", day, attempt, status, body, None, dt.datetime(2024, 1, 2, response % 24), 5)
            for request, location, attempt, response, status, body in rows_]
    return spark.createDataFrame(full, "response_id long, request_id long, location_id long, query string, target_date date, "
                                 "attempt int, status_code int, body string, error string, fetched_at timestamp, elapsed_ms int")


def test_retries_follow_the_record(spark):
    recorded = attempts(spark, [(1, 1, 1, 1, 503, None), (1, 1, 1, 1, 503, None), (1, 1, 2, 2, 200, "a"), (1, 1, 3, 3, 200, "b"),
                                *((2, 2, n, 10 + n, None, None) for n in range(1, 7)), (3, 3, 1, 20, 401, None), (3, 3, 2, 21, 200, "c")])
    got = sorted((r["request_id"], r["attempt"], r["status_code"] or 0) for r in replay(recorded).collect())
    assert got == [(1, 1, 503), (1, 2, 200), (2, 1, 0), (2, 2, 0), (2, 3, 0), (2, 4, 0), (3, 1, 401)]
    asked = spark.createDataFrame([(1, "x", dt.date(2024, 1, 1)), (9, "y", dt.date(2024, 1, 1))], "location_id long, query string, target_date date")
    log = fetch_recorded(asked, recorded)
    assert log.columns == LOG_COLUMNS
    assert sorted((r["location_id"], r["attempt"], r["status_code"], r["error"]) for r in log.collect()) == [
        (1, 1, 503, None), (1, 2, 200, None), (9, 1, None, "no answer on record")]
    assert replay(recorded.limit(0)).isEmpty()


def test_a_second_backfill_inserts_nothing(spark, scratch_dir):
    lake = Lake.create(spark, scratch_dir, "t_backfill")
    corrected = payload(forecast__forecastday__0__hour__0__temp_c=99.0)
    log = attempts(spark, [(1, 7, 1, 1, 200, json.dumps(corrected)), (2, 3, 1, 2, 200, json.dumps(payload())), (3, 5, 1, 3, 200, "{")])
    first = backfill(lake, log, "2024-01-03 01:00:00", "2024-01-02 18:00:00")
    assert first.count() == 4 and first.where("hourly_temp = 99").isEmpty()  # the smaller location counts
    assert backfill(lake, log, "2024-01-04 01:00:00", "2024-01-03 18:00:00").isEmpty()
    assert lake.read_silver().count() == 4 and lake.read(log_table(lake)).count() == 6
    assert backfill(lake, log.where("request_id = 3"), "2024-01-05 01:00:00", "2024-01-04 18:00:00").isEmpty()


def test_recorded_runs_cover_every_active_location(spark):
    tables = data_dir("sf0.01")
    active = read_table(spark, tables, "weather_locations").where("active").count()
    assert requests.history_fetch(spark, tables).where("attempt = 1").count() == 7 * active
    manifest = requests.daily_extraction(spark, tables).collect()
    assert len(manifest) == active and any(r["succeeded"] for r in manifest)
    assert all((r["landed_folder"] == "date=2024-12-15") == r["succeeded"] for r in manifest)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_widened_silver(spark, scale):
    tables, source = data_dir(scale), {}
    for f in rows(read_table(spark, tables, "landed_files")):
        for doc in documents_of(f["content"]):
            for h, values in hours_of(doc):
                found = (f["modified_at"], f["file_path"], *(number(inside(h, m)) for m in MEASURES))
                source[values] = min(source.get(values, found), found, key=low)
    expected = [(*of(r, SILVER_NAMES), *source.get(of(r, VALUES), (None,) * 7)[2:]) for r in rows(read_table(spark, tables, "silver_hourly"))]
    got = history.silver_widen(spark, tables)
    assert got.columns == [*SILVER_NAMES, *MEASURES]
    assert sorted(map(low, map(tuple, got.collect()))) == sorted(map(low, expected))


def test_later_merges_fill_a_widened_silver(spark, scratch_dir):
    lake = Lake.create(spark, scratch_dir, "t_widen")
    windy = lambda city, wind: payload(location__name=city, forecast__forecastday__0__hour__0__wind_kph=wind)
    winds = lambda: {r["city"]: r["wind_kph"] for r in lake.read_silver(measures=True).where("hour = timestamp_ntz'2024-01-01 00:00'").collect()}
    first = bronze_df(spark, [windy("Alpha", "12.5")])
    silver_jobs.merge(lake, "2024-01-03 18:00:00", first)
    silver_jobs.widen(lake, files_df(spark, {"weather/raw/date=2024-01-01/a.json": json.dumps(windy("Alpha", "12.5"))}))
    second = bronze_df(spark, [windy("Beta", 7), windy("Gamma", True)], "date=2024-01-01/b.json")
    assert silver_jobs.merge(lake, "2024-01-04 18:00:00", second).count() == 8
    assert winds() == {"Alpha": 12.5, "Beta": 7.0, "Gamma": None}
    silver_jobs.repair(lake, "2024-01-05 18:00:00", first, second)
    assert winds() == {"Alpha": 12.5, "Beta": 7.0, "Gamma": None}
    silver_jobs.rebuild(lake, "2024-01-06 18:00:00", first, second)
    assert winds() == {"Alpha": 12.5, "Beta": 7.0, "Gamma": None} and lake.read_silver().columns == SILVER_NAMES


@pytest.mark.parametrize("scale", SCALES)
def test_unfinished_days(spark, scale):
    from zoneinfo import ZoneInfo

    tables, observed = data_dir(scale), defaultdict(bool)
    for f in rows(read_table(spark, tables, "landed_files")):
        for doc in documents_of(f["content"]):
            place, zone = (inside(doc, "location", "name"), inside(doc, "location", "country")), inside(doc, "location", "tz_id")
            for _, values in hours_of(doc):
                if None not in (*place, zone, values[1]):
                    at = values[1].replace(tzinfo=ZoneInfo(zone)).astimezone(dt.timezone.utc).replace(tzinfo=None)
                    observed[(*place, values[1])] |= at <= f["modified_at"]
    still_open = Counter((city, country, hour.date()) for (city, country, hour), seen in observed.items() if not seen)
    expected = [(r["location_id"], r["query"], date, n) for r in rows(read_table(spark, tables, "weather_locations")) if r["active"]
                for (city, country, date), n in still_open.items() if (city, country) == (r["name"], r["country"])]
    assert sorted(map(tuple, requests.refetch_unfinished_days(spark, tables).collect()), key=low) == sorted(expected, key=low)


def test_forecasts_unknown_zones_and_clock_changes(spark):
    """Made-up files written at 01:00 UTC on the day clocks went forward in Berlin."""
    def made(zone, *times):
        doc = payload(location__name=zone or "none", forecast__forecastday__1=..., forecast__forecastday__0__hour=[{"time": t} for t in times])
        doc["location"]["tz_id"] = zone
        return json.dumps(doc)

    files = files_df(spark, {f"weather/raw/date=2024-03-31/{i}.json": text for i, text in enumerate([
        made("Europe/Berlin", "2024-03-31 01:00", "2024-03-31 02:00", "2024-03-31 02:30", "2024-03-31 03:00", "2024-03-31 04:00", "soon"),
        made("Mars/Base", "2024-03-31 23:00"), made(None, "2024-03-31 23:00"), made("", "2024-03-31 23:00")])},
        modified=dt.datetime(2024, 3, 31, 1, tzinfo=dt.timezone.utc))
    got = {str(r["hour"]) for r in open_hours(files).collect()}
    assert got == {"2024-03-31 02:30:00", "2024-03-31 04:00:00"}
