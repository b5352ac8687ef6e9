"""A daily roll-up of silver that answers the dashboard without its hourly rows.

Figures are sums and counts per date and condition, so those of new rows can
be added to those of old ones. Every batch of new silver rows appends its
figures under its own number. A batch that is repeated after a stop appends
them again, and readers count each number once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.dashboard import in_range

MEANS = {"temp": "avg_daily_temp", "humidity": "avg_daily_humidity", "uv": "daily_uv"}
ROLLUP_DDL = ("silver_version INT, batch BIGINT, date DATE, condition STRING, rows BIGINT, temp_sum DOUBLE, temp_rows BIGINT, "
              "humidity_sum BIGINT, humidity_rows BIGINT, uv_sum DOUBLE, uv_rows BIGINT, last_update TIMESTAMP")
_SUMS = ["rows", *(f"{m}_{part}" for m in MEANS for part in ("sum", "rows"))]


def _table(lake) -> str:
    return f"{lake.silver_db}.dashboard_rollup"


def silver_changes(lake) -> DataFrame:
    """The rows appended to the lake's silver, as a stream."""
    return lake.spark.readStream.schema(lake.read_silver().schema).parquet(lake.location(lake.silver))


def update_rollup(lake, silver_stream: DataFrame) -> None:
    """Take in the silver rows that are new since the last run, each once.

    When silver has been replaced, the roll-up starts anew from the table that holds now.
    """
    version, _ = lake.silver_version()
    lake.spark.sql(f"CREATE TABLE IF NOT EXISTS {_table(lake)} ({ROLLUP_DDL}) USING parquet")

    def add(batch: DataFrame, number: int) -> None:
        sums = [F.count(F.lit(1)).alias("rows"), F.max("updated_at").alias("last_update")]
        for name, column in MEANS.items():
            sums += [F.coalesce(F.sum(column), F.lit(0)).alias(f"{name}_sum"), F.count(column).alias(f"{name}_rows")]
        figures = batch.where("date is not null").groupBy("date", "condition").agg(*sums)
        lake.append(_table(lake), figures.withColumns({"silver_version": F.lit(version), "batch": F.lit(number).cast("long")}))

    silver_stream.writeStream.foreachBatch(add).option(
        "checkpointLocation", lake.stream_checkpoint(f"dashboard_rollup_{version}")).trigger(availableNow=True).start().awaitTermination()


def read_rollup(lake) -> DataFrame:
    """One row per date and condition (NULL conditions together) with the sums over all of silver."""
    parts = lake.read(_table(lake)).where(F.col("silver_version") == lake.silver_version()[0]).dropDuplicates(["batch", "date", "condition"])
    return parts.groupBy("date", "condition").agg(
        *(F.sum(c).alias(c) for c in _SUMS), F.max("last_update").alias("last_update")).select("date", "condition", *_SUMS, "last_update")


def overview(rollup: DataFrame, start=None, end=None) -> DataFrame:
    """The dashboard's overview of a date range and its latest update, from the roll-up alone."""
    rows = in_range(rollup, start, end)
    totals = rows.groupBy("condition").agg(*(F.sum(c).alias(c) for c in _SUMS), F.max("last_update").alias("last_update"))
    top = F.min(F.when(F.col("condition").isNotNull(), F.struct((-F.col("rows")).alias("n"), "condition")))
    means = (F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_rows")).alias(f"avg_{m}") for m in MEANS)
    return totals.agg(*means, top["condition"].alias("top_condition"), F.max("last_update").alias("latest_update"))
