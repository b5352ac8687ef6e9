"""Repair, revisions, origin, traces, condition texts and roll-up of silver, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.operators.corrections import READING, VALUES, repaired
from stratus.operators.flatten import SILVER_NAMES
from stratus.plans import dashboard, history
from stratus.sources import silver as silver_jobs
from stratus.sources.tables import Lake, read_table
from stratus.streaming import rollup
from tests.builders import bronze_df, payload
from tests.compare import data_dir

KEY = ["city", "country", "date", "hour"]
SCALES = ["sf0.001", "odd"]


def low(values):
    """Sorts like Spark: NULL first, text by its bytes."""
    return tuple((v is not None, v.encode() if isinstance(v, str) else v if v is not None else 0) for v in values)


def of(row, names):
    return tuple(row[n] for n in names)


def rows(df):
    return [r.asDict() for r in df.collect()]


def flat_rows(spark, tables):
    return rows(silver_jobs.hours_with_lineage(read_table(spark, tables, "bronze_payloads")))


def with_key(rows):
    groups = defaultdict(list)
    for r in rows:
        if None not in of(r, KEY):
            groups[of(r, KEY)].append(r)
    return groups


@pytest.mark.parametrize("scale", SCALES)
def test_repair(spark, scale):
    tables = data_dir(scale)
    silver, read = rows(read_table(spark, tables, "silver_hourly")), with_key(flat_rows(spark, tables))
    expected = []
    for key, held in with_key(silver).items():
        row = max(held, key=lambda r: low((r["updated_at"], *of(r, VALUES))))
        if key in read:
            last = max(read[key], key=lambda r: low((r["load_ts"], r["source_file"], *of(r, VALUES))))
            if of(last, VALUES) != of(row, VALUES):
                row = {**last, "updated_at": dt.datetime(2024, 12, 2, 18)}
        expected.append(of(row, SILVER_NAMES))
    others = defaultdict(list)
    for r in silver:
        if None in of(r, KEY):
            others[of(r, VALUES)].append(r["updated_at"])
    expected += [(*values, min(times)) for values, times in others.items()]
    got = history.silver_repair(spark, tables)
    assert sorted(map(low, map(tuple, got.collect()))) == sorted(map(low, expected))
    again = repaired(got, silver_jobs.hours_with_lineage(read_table(spark, tables, "bronze_payloads")), "2025-01-01 00:00:00")
    assert sorted(map(low, map(tuple, again.collect()))) == sorted(map(low, expected))


def test_a_stopped_replacement_leaves_silver_whole(spark, scratch_dir):
    lake = Lake.create(spark, scratch_dir, "t_stopped")
    bronze = bronze_df(spark, [payload()])
    silver_jobs.merge(lake, "2024-12-01 18:00:00", bronze)
    before = sorted(map(str, lake.read_silver().collect()))

    def fail(_):
        raise ValueError("stopped")

    broken = lake.read_silver().withColumn("city", F.udf(fail, "string")("city"))
    with pytest.raises(Exception, match="stopped"):
        lake.replace_silver(broken)
    assert sorted(map(str, lake.read_silver().collect())) == before
    silver_jobs.rebuild(lake, "2024-12-05 18:00:00", bronze)
    assert lake.read_silver().count() == len(before) and lake.silver_version()[0] == 1
    assert silver_jobs.merge(lake, "2024-12-06 18:00:00", bronze).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_revisions(spark, scale):
    tables, expected = data_dir(scale), []
    for key, readings in with_key(flat_rows(spark, tables)).items():
        loads = defaultdict(list)
        for r in readings:
            loads[r["load_ts"]].append(r)
        opened = []
        for at in sorted(loads):
            reading = of(max(loads[at], key=lambda r: low((r["source_file"], *of(r, READING)))), READING)
            if not opened or opened[-1][0] != reading:
                opened.append((reading, at))
        ends = [at for _, at in opened[1:]] + [None]
        expected += [(*key, i, *reading, at, end) for i, ((reading, at), end) in enumerate(zip(opened, ends), 1)]
    assert sorted(map(low, map(tuple, history.reading_revisions(spark, tables).collect()))) == sorted(map(low, expected))


def test_a_value_that_returns_opens_a_revision(spark):
    """Made-up loads of one hour: 24.5, 25.0, 25.0, 24.5, no value, no value."""
    loads = [24.5, 25.0, 25.0, 24.5, None, None]
    bronze = None
    for day, temp in enumerate(loads, 1):
        doc = payload(forecast__forecastday__0__hour__0__temp_c=temp)
        rows_ = bronze_df(spark, [doc], load_ts=f"2024-02-0{day} 01:00:00")
        bronze = rows_ if bronze is None else bronze.unionByName(rows_)
    found = history.corrections.revisions(silver_jobs.hours_with_lineage(bronze)).where("hour = timestamp_ntz'2024-01-01 00:00'")
    assert [(r["revision"], r["hourly_temp"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found.orderBy("revision").collect()] == [
        (1, 24.5, 1, 2), (2, 25.0, 2, 4), (3, 24.5, 4, 5), (4, None, 5, None)]


@pytest.mark.parametrize("scale", SCALES)
def test_provenance(spark, scale):
    tables, first = data_dir(scale), {}
    for r in flat_rows(spark, tables):
        source = (r["load_ts"], r["source_file"])
        first[of(r, VALUES)] = min(source, first.get(of(r, VALUES), source))
    expected = []
    for r in rows(read_table(spark, tables, "silver_hourly")):
        at, file = first.get(of(r, VALUES), (None, None))
        expected.append((*of(r, SILVER_NAMES), file, at))
    assert sorted(map(low, map(tuple, history.silver_provenance(spark, tables).collect()))) == sorted(map(low, expected))


def test_hours_are_shuffled_to_their_silver_rows_and_never_broadcast(spark, scratch_dir):
    """A few bytes of Parquet can hold millions of hours; a plan that depends on the files' size moves far more rows once they grow."""
    bronze_df(spark, [payload()]).write.parquet(scratch_dir + "/bronze_payloads.parquet")
    flat = silver_jobs.hours_with_lineage(read_table(spark, scratch_dir, "bronze_payloads"))
    flat.withColumn("updated_at", F.timestamp_seconds(F.lit(0))).select(*SILVER_NAMES).write.parquet(scratch_dir + "/silver_hourly.parquet")
    traced = history.silver_provenance(spark, scratch_dir)
    assert "Broadcast" not in traced._jdf.queryExecution().executedPlan().toString()
    assert traced.where("source_file = 'date=2024-01-01/a.json'").count() == 4


@pytest.mark.parametrize("scale", SCALES)
def test_request_trace(spark, scale):
    import json

    tables = data_dir(scale)

    def parsed(text):
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return None

    def days(doc):
        place, forecast = (doc.get(k) if isinstance(doc, dict) else None for k in ("location", "forecast"))
        found = forecast.get("forecastday") if isinstance(forecast, dict) else None
        place = place if isinstance(place, dict) else {}
        return {(place.get("name"), place.get("country"), d.get("date")) for d in found or () if isinstance(d, dict)}

    landed, loaded, fetched = set(), set(), defaultdict(bool)
    for r in rows(read_table(spark, tables, "landed_files").select("content")):
        whole = parsed(r["content"])
        docs = whole if isinstance(whole, list) else [whole] if whole is not None else [parsed(x) for x in r["content"].split("\n") if x.strip()]
        if None not in docs:
            landed |= {d for doc in docs for d in days(doc)}
    for r in read_table(spark, tables, "bronze_payloads").select("payload").collect():
        loaded |= days(r["payload"].asDict(recursive=True)) if r["payload"] else set()
    merged = {(r["city"], r["country"], str(r["date"])) for r in rows(read_table(spark, tables, "silver_hourly"))}
    for r in rows(read_table(spark, tables, "api_responses")):
        body = parsed(r["body"])
        good = isinstance(body, dict) and isinstance((body.get("forecast") or {}).get("forecastday"), list)
        fetched[r["location_id"], r["target_date"]] |= r["status_code"] == 200 and good
    places = {r["location_id"]: (r["name"], r["country"]) for r in rows(read_table(spark, tables, "weather_locations"))}
    expected = []
    for (location, date), ok in fetched.items():
        place = places.get(location, (None, None))
        flags = [None not in place and (*place, str(date)) in seen for seen in (landed, loaded, merged)]
        steps = dict(zip(("silver", "bronze", "landing"), (flags[1], flags[0], ok)))
        lost = None if flags[2] else next((s for s, reached in steps.items() if reached), "fetch")
        expected.append((location, date, *place, ok, *flags, lost))
    assert sorted(map(low, map(tuple, history.request_trace(spark, tables).collect()))) == sorted(map(low, expected))


def test_condition_map_knows_all_white_space(spark):
    texts = ["Cloudy", "Cloudy", "CLOUDY", " Cloudy ", "Light  rain", "Light rain　", "light rain", " ", "\u0085", "b", "B", None]
    got = history.climate.condition_map(spark.createDataFrame([(t,) for t in texts], "condition string"))
    assert {r["raw_condition"]: (r["condition"], r["rows"]) for r in got.collect()} == {
        "Cloudy": ("Cloudy", 2), "CLOUDY": ("Cloudy", 1), " Cloudy ": ("Cloudy", 1), "Light  rain": ("Light rain", 1),
        "Light rain　": ("Light rain", 1), "light rain": ("Light rain", 1), " ": ("", 1), "\u0085": ("", 1), "b": ("B", 1), "B": ("B", 1)}


def test_clean_silver_is_published_beside_silver(spark):
    tables = data_dir("odd")
    mapped = {r["raw_condition"]: r["condition"] for r in history.condition_normalisation_map(spark, tables).collect()}
    names = [d.name for d in spark.catalog.listDatabases() if spark.catalog.tableExists(f"{d.name}.weather_silver_clean")]
    clean = spark.table(f"{names[-1]}.weather_silver_clean")
    raw = Counter(mapped.get(r["condition"]) for r in rows(read_table(spark, tables, "silver_hourly")))
    assert Counter(r["condition"] for r in rows(clean)) == raw


@pytest.mark.parametrize("scale", SCALES)
def test_rollup_answers_the_dashboard(spark, scale):
    tables = data_dir(scale)
    kept = history.dashboard_rollup(spark, tables).checkpoint()
    for span in ((None, None), ("2024-02-01", "2024-03-15"), ("2030-01-01", "2030-02-01")):
        got, means = rollup.overview(kept, *span).first(), dashboard.dashboard_overview(spark, tables, *span).first()
        for name, value in means.asDict().items():
            assert got[name] == (pytest.approx(value) if isinstance(value, float) else value)
        assert got["latest_update"] == dashboard.data_freshness(spark, tables, *span).first()[0]


def test_rollup_takes_each_row_once_and_follows_a_new_silver(spark, scratch_dir):
    lake = Lake.create(spark, scratch_dir, "t_rollup")
    total = lambda: rollup.read_rollup(lake).agg(F.sum("rows")).first()[0]
    first, second = bronze_df(spark, [payload()]), bronze_df(spark, [payload(location__name="Beta")], load_ts="2024-01-04 01:00:00")
    silver_jobs.merge(lake, "2024-12-01 18:00:00", first)
    for _ in range(2):
        rollup.update_rollup(lake, rollup.silver_changes(lake))
        assert total() == 4
    silver_jobs.merge(lake, "2024-12-02 18:00:00", second)
    rollup.update_rollup(lake, rollup.silver_changes(lake))
    assert total() == 8
    silver_jobs.rebuild(lake, "2024-12-03 18:00:00", second)
    rollup.update_rollup(lake, rollup.silver_changes(lake))
    assert total() == 4
