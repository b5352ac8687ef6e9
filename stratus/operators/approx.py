"""Approximate statistics with stated error bounds, in one pass and bounded memory.

* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``):
  with accuracy ``a`` the rank error is at most ``n / a``.
* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a chosen
  relative standard deviation.
* Frequent conditions use exact partial counts per (country, condition):
  the number of distinct conditions is small, so the map-side combine keeps
  one counter per condition and task, and no sketch error is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.text import normalize_condition


def country_temp_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country: exact row count and approximate p10, p50, p90 of hourly temperature."""
    rows = silver.where(F.col("hourly_temp").isNotNull())
    q = F.percentile_approx("hourly_temp", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "country", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def daily_location_count(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: estimated distinct (city, country) pairs."""
    rows = silver.where(F.col("date").isNotNull() & F.col("city").isNotNull() & F.col("country").isNotNull())
    place = F.concat_ws("\u0000", "city", "country")
    return rows.groupBy("date").agg(F.approx_count_distinct(place, rsd).cast("double").alias("places_est"))


def top_conditions(silver: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per country: normalised conditions holding at least ``min_share`` of the hours."""
    rows = silver.where(F.col("condition").isNotNull()).select(
        "country", normalize_condition(F.col("condition")).alias("condition"))
    counts = rows.groupBy("country", "condition").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy("country"))
    return counts.withColumn("share_est", share).where(F.col("share_est") >= min_share).select(
        "country", "condition", "share_est")
