"""Jobs on the kept documents and on silver's own past: backfill, repair, widening, revisions, origin, traces and roll-up."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import climate, corrections, trace
from stratus.plans.streams import table_stream
from stratus.plans.landing import LOAD_AS_OF, REFRESH_MERGE_AS_OF
from stratus.sources import refreshes
from stratus.sources.backfill import backfill
from stratus.sources.recorded import replay
from stratus.sources import silver as silver_jobs
from stratus.sources.tables import BRONZE, LANDED, LOCATIONS, RESPONSES, SILVER, Lake, read_table
from stratus.streaming import rollup

# Merge time of the repair unless given.
REPAIR_AS_OF = "2024-12-02 18:00:00"


def silver_repair(spark: SparkSession, tables: str, as_of=REPAIR_AS_OF) -> DataFrame:
    """Repair silver: one row per place and hour, with the late corrections that merges left out."""
    lake = Lake.for_run(spark, "silver_repair")
    lake.append_silver(read_table(spark, tables, SILVER))
    return silver_jobs.repair(lake, as_of, read_table(spark, tables, BRONZE))


def reading_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """History of each place's hourly readings, with the span of loads in which each one held."""
    return corrections.revisions(corrections.hours_with_lineage(read_table(spark, tables, BRONZE)))


def silver_provenance(spark: SparkSession, tables: str) -> DataFrame:
    """Every silver row with the file and load time of the document it came from."""
    return corrections.provenance(read_table(spark, tables, SILVER), corrections.hours_with_lineage(read_table(spark, tables, BRONZE)))


def request_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Every requested day of weather from fetch to silver, and the step where it got lost."""
    return trace.trace_requests(*(read_table(spark, tables, t) for t in (RESPONSES, LOCATIONS, LANDED, BRONZE, SILVER)))


def condition_normalisation_map(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw condition text in silver with its canonical one.

    Publishes silver's rows with canonical conditions as the view ``weather_silver_clean`` beside silver.
    """
    lake = Lake.for_run(spark, "condition_normalisation_map")
    lake.append_silver(read_table(spark, tables, SILVER))
    return publish_clean_conditions(lake)


def publish_clean_conditions(lake: Lake) -> DataFrame:
    """Write the lake's map of conditions and the view that applies it; return the map. Silver stays as it is."""
    spark, name = lake.spark, f"{lake.silver_db}.condition_map_{uuid.uuid4().hex[:12]}"
    climate.condition_map(lake.read_silver()).write.format("parquet").saveAsTable(name)
    columns = ", ".join("m.condition" if c == "condition" else f"s.{c}" for c in lake.read_silver().columns)
    spark.sql(f"CREATE OR REPLACE VIEW {lake.silver_db}.weather_silver_clean AS SELECT {columns} FROM {lake.silver} s "
              f"LEFT JOIN {name} m ON s.condition = m.raw_condition")
    return spark.table(name)


def dashboard_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sums and counts per condition, kept while silver grows, that answer the dashboard's overview."""
    lake = Lake.for_run(spark, "dashboard_rollup")
    rollup.update_rollup(lake, table_stream(spark, tables, SILVER))
    return rollup.read_rollup(lake)


def nightly_refreshes(spark: SparkSession, tables: str, first="2024-12-02 01:00:00") -> DataFrame:
    """Catch up all nightly refreshes of a lake that starts with the given bronze and silver; one row per refresh."""
    lake = Lake.for_run(spark, "nightly_refreshes")
    lake.append_silver(read_table(spark, tables, SILVER))
    lake.append(lake.bronze, read_table(spark, tables, BRONZE).select(
        F.to_variant_object("payload").alias("payload"), "source_file", F.lit(None).cast("int").alias("doc_index"), "load_ts"))
    refreshes.catch_up(lake, read_table(spark, tables, LANDED), first)
    return refreshes.refresh_log(lake)


def history_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Fetch every recorded request again, land, load and merge its documents; the rows new to silver."""
    lake = Lake.for_run(spark, "history_backfill")
    lake.append_silver(read_table(spark, tables, SILVER))
    return backfill(lake, replay(read_table(spark, tables, RESPONSES)), LOAD_AS_OF, REFRESH_MERGE_AS_OF)


def silver_widen(spark: SparkSession, tables: str) -> DataFrame:
    """Silver widened by wind, gusts, rain, pressure and cloud from the landed documents."""
    lake = Lake.for_run(spark, "silver_widen")
    lake.append_silver(read_table(spark, tables, SILVER))
    return silver_jobs.widen(lake, read_table(spark, tables, LANDED))
