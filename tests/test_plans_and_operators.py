"""Plan shapes, text functions, alias groups and approximate statistics."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratus.functions.text import clock12_minutes, normalize_condition, normalize_query
from stratus.operators import approx
from stratus.operators.flatten import flatten_hours
from stratus.operators.locations import alias_groups
from stratus.plans import dashboard
from stratus.sources.tables import SILVER, Lake, read_table
from tests.compare import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_has_no_shuffle(spark):
    plan = plan_of(flatten_hours(read_table(spark, data_dir("sf0.01"), "bronze_payloads")))
    assert "Exchange" not in plan and "Generate" in plan


def test_date_range_prunes_silver_partitions(spark, scratch_dir):
    lake = Lake.create(spark, scratch_dir, "t_prune")
    lake.append_silver(read_table(spark, data_dir("sf0.01"), SILVER))
    from stratus.operators.dashboard import overview
    plan = plan_of(overview(lake.read_silver(), "2024-06-01", "2024-06-07"))
    assert "PartitionFilters: [isnotnull(date" in plan


def test_dashboard_scan_reads_only_needed_columns(spark):
    df = dashboard.dashboard_overview(spark, data_dir("sf0.01"))
    plan = plan_of(df)
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<date:date,avg_daily_temp:double,avg_daily_humidity:bigint,daily_uv:double," \
           "condition:string>" in plan


@pytest.mark.parametrize("text,minutes", [
    ("06:40 AM", 400), ("12:05 AM", 5), ("12:05 PM", 725), (" 06:01 pm ", 1081), ("6:01 PM", 1081),
    ("13:00 PM", None), ("06:40", None), (None, None),
])
def test_clock12(spark, text, minutes):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clock12_minutes(F.col("t")).alias("m")).first()["m"] == minutes


def test_normalisation(spark):
    # Condition text with case, trailing spaces and a no-break space, made up for the test.
    df = spark.createDataFrame([(" Light Rain  ", "  New   York ")], "c string, q string")
    r = df.select(normalize_condition(F.col("c")).alias("c"), normalize_query(F.col("q")).alias("q")).first()
    assert (r["c"], r["q"]) == ("light rain", "new york")


def test_alias_groups_match_brute_force(spark):
    rows = [
        (1, "Alpha", "Alpha", "A", 1.001, 2.0), (2, " alpha ", "Alfa", "B", None, None),
        (3, "1.0,2.0", "Other", "C", 1.0, 2.0), (4, "Zed", "Zed", "D", 5.0, 5.0), (5, "x", "Zed", "D", None, None),
        (6, "lonely", "Lonely", "E", None, 7.0),
    ]
    df = spark.createDataFrame(rows, "location_id long, query string, name string, country string, lat double, lon double")
    got = {r["location_id"]: (r["group_id"], r["group_size"]) for r in alias_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1)}


def test_approximate_statistics_within_bounds(spark):
    silver = read_table(spark, data_dir("sf0.01"), SILVER)
    pdf = silver.select("country", "city", "date", "hourly_temp", "condition").toPandas()
    q = {r["country"]: r for r in approx.country_temp_quantiles(silver).collect()}
    for country, grp in pdf[pdf.hourly_temp.notna()].groupby("country", dropna=False):
        vals = sorted(grp.hourly_temp)
        n = len(vals)
        row = q[None if pd.isna(country) else country]
        assert row["n"] == n
        for frac, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert any(abs(r - frac * n) <= 0.01 * n + 1 for r in ranks)
    est = {r["date"]: r["places_est"] for r in approx.daily_location_count(silver).collect()}
    exact = pdf.dropna(subset=["date", "city", "country"]).groupby("date")[["city", "country"]].apply(
        lambda g: len(g.drop_duplicates()))
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n
    shares = {(r["country"], r["condition"]): r["share_est"] for r in approx.top_conditions(silver).collect()}
    rows = pdf[pdf.condition.notna()].copy()
    rows["c"] = rows.condition.str.strip(" \t\n\r ").str.lower()
    exact_share = rows.groupby(["country", "c"], dropna=False).size() / rows.groupby("country", dropna=False).size()
    for (country, cond), share in exact_share.items():
        key = (None if pd.isna(country) else country, cond)
        if share >= 0.06:
            assert abs(shares[key] - share) <= 0.01
        if share < 0.04:
            assert key not in shares


@pytest.mark.parametrize("job", ["hour_gap_fill", "late_arrival_report", "silver_merge", "api_error_summary",
                                 "fetch_timeliness", "rolling_week_temperature", "pipeline_latency"])
def test_results_do_not_depend_on_the_session_time_zone(spark, job):
    import importlib

    from tests.compare import assert_same, duck
    module = next(m for m in ("climate", "bronze", "requests")
                  if hasattr(importlib.import_module(f"stratus.plans.{m}"), job))
    mod = importlib.import_module(f"stratus.plans.{module}")
    tables = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(getattr(mod, job)(spark, tables), duck(tables), getattr(mod, job.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("root", ["/data/weather/raw", "file:/data/weather/raw/", "s3a://bucket/data/weather/raw"])
def test_paths_relative_to_a_root_of_any_file_system(spark, root):
    from stratus.functions.paths import relative_to
    scheme = root.split(":")[0] + ":" if ":" in root else "file:"
    full = f"{scheme}//bucket/data/weather/raw/date=2024-01-01/a.json" if scheme == "s3a:" else \
        "file:/data/weather/raw/date=2024-01-01/a.json"
    df = spark.createDataFrame([(full,)], "p string")
    assert df.select(relative_to(F.col("p"), root).alias("r")).first()["r"] == "date=2024-01-01/a.json"


def test_alias_groups_follow_a_long_chain(spark):
    chain = []
    for i in range(1, 81):
        # Location i shares its name with i - 1 (odd i) or its query with i - 1 (even i).
        name = f"N{i - 1}" if i % 2 and i > 1 else f"N{i}"
        query = f"Q{i - 1}" if i % 2 == 0 else f"Q{i}"
        chain.append((i, query, name, "C", None, None))
    df = spark.createDataFrame(chain, "location_id long, query string, name string, country string, lat double, lon double")
    got = {(r["group_id"], r["group_size"]) for r in alias_groups(df).collect()}
    assert got == {(1, 80)}


def _sorted_nulls_last(values):
    present = [v for v in values if v is not None]
    nulls = [v for v in values if v is None]
    return values == sorted(present) + nulls


def test_panels_keep_their_order(spark):
    tables = data_dir("odd")
    hours = [r["hour"] for r in dashboard.dashboard_slice(spark, tables).collect()]
    assert _sorted_nulls_last(hours)
    series = dashboard.hourly_temp_series(spark, tables).collect()
    # Places in ascending order (NULL places first), hours ascending with NULL hours last.
    keys = [(r["city"] is not None, r["city"] or "", r["country"] is not None, r["country"] or "") for r in series]
    assert keys == sorted(keys)
    by_place = {}
    for r in series:
        by_place.setdefault((r["city"], r["country"]), []).append(r["hour"])
    assert all(_sorted_nulls_last(v) for v in by_place.values())
    dates = [r["date"] for r in dashboard.sun_cycle(spark, tables).collect()]
    assert _sorted_nulls_last(dates)


def test_merge_is_an_equi_anti_join_on_a_pruned_target(spark):
    from stratus.operators.merge import new_rows
    from stratus.sources import silver as silver_jobs
    tables = data_dir("sf0.01")
    src = silver_jobs.candidates("2024-12-02 18:00:00", read_table(spark, tables, "bronze_payloads"))
    plan = plan_of(new_rows(read_table(spark, tables, SILVER), src))
    assert "LeftAnti" in plan and "NestedLoopJoin" not in plan
    # Only the rows that survive the anti join are de-duplicated, on the join's own partitioning.
    assert plan.index("Aggregate") < plan.index("LeftAnti")
    assert "GreaterThanOrEqual(date," in plan and "LessThanOrEqual(date," in plan


def test_coordinate_conflicts_list_every_source_of_a_conflicting_place(spark):
    from stratus.operators.flatten import SILVER_NAMES
    from stratus.operators.locations import coordinate_conflicts
    from stratus.sources import silver as silver_jobs
    from tests.builders import BASE, bronze_df, payload

    # Alpha is configured at other coordinates than its documents report; Beta agrees everywhere.
    locations = spark.createDataFrame([("Alpha", "Testland", 10.0, 100.5), ("Beta", "Testland", 10.25, 100.5)],
                                      "name string, country string, lat double, lon double")
    docs = [BASE, payload(location__name="Beta")]
    bronze = bronze_df(spark, docs)
    silver = silver_jobs.candidates("2024-12-02 18:00:00", bronze).select(*SILVER_NAMES)
    got = sorted((r["city"], r["source"], r["lat"], r["rows"]) for r in
                 coordinate_conflicts(locations, bronze, silver).collect())
    assert got == [("Alpha", "config", 10.0, 1), ("Alpha", "document", 10.25, 1), ("Alpha", "silver", 10.25, 4)]
