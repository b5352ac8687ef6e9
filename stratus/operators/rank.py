"""Most frequent value per group, scalable under skew.

Counting happens per (group, value) with map-side partial aggregation, so a
hot group costs one small hash-table entry per value and task, never a list
of its rows. The winner per group is then a second aggregation over the
(small) count table: the largest count, ties to the smallest value in code
point order (Spark compares strings by their UTF-8 bytes, which is code point
order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, by: list[str], value: str, count_name: str = "n") -> DataFrame:
    """Rows per (by..., value) over non-null values."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias(count_name))


def most_frequent(df: DataFrame, by: list[str], value: str, out: str = "top", count_out: str | None = None) -> DataFrame:
    """One row per group of ``by`` with its most frequent non-null ``value``.

    Groups whose values are all null do not appear; join back with a left
    join when they should.
    """
    counts = value_counts(df, by, value, "_n")
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    agg = counts.groupBy(*by).agg(best.alias("_best"))
    cols = [*by, F.col("_best.v").alias(out)]
    if count_out:
        cols.append((-F.col("_best.neg")).alias(count_out))
    return agg.select(*cols)
