"""Flatten, merge and dashboard panels on hand-written documents."""

import json

import pytest
from pyspark.sql import functions as F

from stratus.operators import bronze_audit
from stratus.operators import dashboard as dash
from stratus.operators.flatten import SILVER_NAMES, empty_silver, flatten_days, flatten_hours
from stratus.operators.merge import new_rows, reference_new_rows
from stratus.sources import silver as silver_jobs
from tests.builders import BASE, bronze_df, payload

AS_OF = "2024-12-02 18:00:00"


def silver_of(spark, docs, **kw):
    return flatten_hours(bronze_df(spark, docs, **kw), updated_at=F.lit(AS_OF).cast("timestamp"),
                         keep=("load_ts", "source_file"))


def test_base_payload_gives_four_rows_with_rounded_humidity(spark):
    rows = silver_of(spark, [BASE]).orderBy("hour").collect()
    assert len(rows) == 4
    assert rows[0]["avg_daily_humidity"] == 75
    assert rows[0]["hour"].isoformat() == "2024-01-01T00:00:00"
    assert rows[0]["city"] == "Alpha" and rows[0]["lat"] == 10.25
    assert rows[3]["avg_daily_humidity"] == 61


def test_struct_and_variant_payloads_flatten_alike(spark):
    variant = bronze_df(spark, [BASE])
    struct = spark.read.json(spark.sparkContext.parallelize([json.dumps(BASE)])).select(
        F.col("forecast").alias("forecast"), F.col("location").alias("location"))
    struct = struct.select(F.struct("location", "forecast").alias("payload"))
    a = flatten_hours(variant).select(*SILVER_NAMES[:-1]).collect()
    b = flatten_hours(struct).select(*SILVER_NAMES[:-1]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_overview_weights_hourly_rows_and_breaks_ties_low(spark):
    silver = silver_of(spark, [BASE]).select(*SILVER_NAMES)
    o = dash.overview(silver).collect()[0]
    assert o["avg_temp"] == pytest.approx(28.0)
    assert o["avg_humidity"] == pytest.approx(71.5)
    assert o["avg_uv"] == pytest.approx(8.5)
    assert o["top_condition"] == "Clear"
    k = dash.kpi_text(silver).collect()[0]
    assert (k["temp_text"], k["humidity_text"], k["uv_text"], k["condition_text"]) == ("28.0", "72", "8.5", "Clear")
    assert dash.sun_cycle(silver).count() == 2
    assert dash.map_coordinates(silver).count() == 1


def test_kpi_text_rounds_half_to_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(0.35, 72.5)], "a double, b double")
    r = df.select(F.expr("format_number(a, '0.0')").alias("a"), F.expr("format_number(b, '0')").alias("b")).first()
    assert (r["a"], r["b"]) == (f"{0.35:.1f}", f"{72.5:.0f}")


def test_empty_range_gives_one_row_of_nulls(spark):
    silver = silver_of(spark, [BASE]).select(*SILVER_NAMES)
    rows = dash.overview(silver, "2030-01-01", "2030-01-02").collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])
    d = dash.dominant_condition(silver, "2030-01-01", "2030-01-02").first()
    assert d["condition"] is None and d["rows"] == 0


def test_single_day_range(spark):
    silver = silver_of(spark, [BASE]).select(*SILVER_NAMES)
    assert dash.in_range(silver, "2024-01-02", "2024-01-02").count() == 1


@pytest.mark.parametrize("change,expected", [
    ({"forecast__forecastday": ...}, 0),
    ({"forecast__forecastday": None}, 0),
    ({"forecast__forecastday": []}, 0),
    ({"forecast__forecastday__1__hour": []}, 3),
])
def test_missing_or_empty_lists_give_no_rows(spark, change, expected):
    assert silver_of(spark, [payload(**change)]).count() == expected


def test_absent_values_are_null_and_keys_are_case_sensitive(spark):
    doc = payload(forecast__forecastday__0__day__uv=...)
    doc["location"]["Name"] = doc["location"].pop("name")
    rows = silver_of(spark, [doc]).where("date = DATE'2024-01-01'").collect()
    assert all(r["daily_uv"] is None and r["city"] is None for r in rows)


def test_humidity_text_and_fractions_round_half_away_from_zero(spark):
    hours = [{"time": f"2024-01-01 0{i}:00", "temp_c": 1.0, "humidity": h, "condition": {"text": "x"}}
             for i, h in enumerate(["74", 74.6, -74.5, "abc"])]
    doc = payload(forecast__forecastday__0__hour=hours)
    got = [r["hourly_humidity"] for r in silver_of(spark, [doc]).where("date = DATE'2024-01-01'")
           .orderBy("hour").collect()]
    assert got == [74, 75, -75, None]


def test_flatten_days_counts_hours(spark):
    rows = flatten_days(bronze_df(spark, [BASE])).orderBy("date").collect()
    assert [r["hours"] for r in rows] == [3, 1]
    assert rows[0]["avg_daily_humidity"] == 75


def test_merge_replay_inserts_nothing(spark):
    cands = silver_of(spark, [BASE])
    first = new_rows(empty_silver(spark), cands)
    rows = first.collect()
    assert len(rows) == 4
    target = spark.createDataFrame(rows, empty_silver(spark).schema)
    assert new_rows(target, cands).count() == 0


def test_duplicate_payload_in_one_batch(spark):
    cands = silver_of(spark, [BASE, BASE])
    assert new_rows(empty_silver(spark), cands, order_by=None).count() == 8
    assert new_rows(empty_silver(spark), cands).count() == 4


def test_second_city_with_same_hours(spark):
    target = spark.createDataFrame(silver_of(spark, [BASE]).select(*SILVER_NAMES).collect(), empty_silver(spark).schema)
    other = payload(location__name="Beta")
    cands = silver_of(spark, [other])
    assert reference_new_rows(target, cands).count() == 0
    assert new_rows(target, cands).count() == 4


def test_row_without_time_is_inserted_again_only_by_plain_equality(spark):
    doc = payload(forecast__forecastday__0__hour__0__time=...)
    cands = silver_of(spark, [doc]).where("hour IS NULL")
    target = spark.createDataFrame(cands.select(*SILVER_NAMES).collect(), empty_silver(spark).schema)
    assert new_rows(target, cands, null_safe=False, order_by=None).count() == 1
    assert new_rows(target, cands).count() == 0


def test_new_file_with_corrected_temperature_does_not_change_silver(spark):
    base = silver_of(spark, [BASE])
    target = spark.createDataFrame(base.select(*SILVER_NAMES).collect(), empty_silver(spark).schema)
    fixed = payload(forecast__forecastday__0__hour__0__temp_c=99.0)
    later = silver_of(spark, [fixed], source_file="date=2024-01-01/b.json", load_ts="2024-02-01 01:00:00")
    assert new_rows(target, later).count() == 0


def test_earliest_load_wins_within_a_key(spark):
    early = silver_of(spark, [BASE], load_ts="2024-01-03 01:00:00")
    late = silver_of(spark, [payload(forecast__forecastday__0__hour__0__temp_c=99.0)],
                     source_file="date=2024-01-01/0.json", load_ts="2024-01-04 01:00:00")
    got = new_rows(empty_silver(spark), late.unionByName(early)).where("hour = TIMESTAMP_NTZ'2024-01-01 00:00'")
    assert got.first()["hourly_temp"] == 24.5


def test_rebuild_and_merge_through_the_lake(spark, scratch_dir):
    from stratus.sources.tables import Lake
    lake = Lake.create(spark, scratch_dir, "t_merge")
    bronze = bronze_df(spark, [BASE])
    assert silver_jobs.merge(lake, AS_OF, bronze).count() == 4
    assert silver_jobs.merge(lake, AS_OF, bronze).count() == 0
    assert lake.read_silver().count() == 4
    assert silver_jobs.rebuild(lake, AS_OF, bronze, bronze).count() == 4
    assert lake.read_silver().count() == 4
    assert lake.read_silver().columns == SILVER_NAMES


def test_silver_table_is_typed_like_the_flatten_projection(spark, scratch_dir):
    from stratus.sources.tables import Lake
    flat = flatten_hours(bronze_df(spark, [BASE]), updated_at=F.lit(AS_OF).cast("timestamp"))
    lake = Lake.create(spark, scratch_dir, "t_schema")
    lake.create_silver(replace=True)
    table = lake.read_silver()
    assert table.count() == 0
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in flat.schema]
    assert [(f.name, f.dataType) for f in empty_silver(spark).schema] == [(f.name, f.dataType) for f in flat.schema]
    assert all(f.nullable for f in table.schema)


def test_hours_of_compact_files_are_never_broadcast(spark, scratch_dir):
    """A few bytes of Parquet can hold millions of hours, so the size of the files must not decide the join."""
    silver_of(spark, [BASE]).select(*SILVER_NAMES).write.parquet(scratch_dir + "/silver")
    bronze_df(spark, [payload(forecast__forecastday__0__hour__0__temp_c=30.0)]).write.parquet(scratch_dir + "/bronze")
    silver, bronze = spark.read.parquet(scratch_dir + "/silver"), spark.read.parquet(scratch_dir + "/bronze")
    late = bronze_audit.ignored_late_corrections(bronze, silver)
    fresh = new_rows(silver, flatten_hours(bronze, updated_at=F.lit(AS_OF).cast("timestamp"), keep=("load_ts", "source_file")))
    for joined in (late, fresh):
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert [(r["incoming_temp"], r["silver_temp"]) for r in late.collect()] == [(30.0, 24.5)]
    assert fresh.count() == 0
