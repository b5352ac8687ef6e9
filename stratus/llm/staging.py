"""Intermediate tables in the cluster's shared folder, and joins with small lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import new_run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts lineage: what follows re-reads the files, also after an executor is
    lost, instead of computing ``df`` again. The files go with the folder.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def null_safe(left: DataFrame, right: DataFrame, pairs: dict[str, str]) -> Column:
    """Equality of each ``left`` column with its ``right`` column, where NULL equals NULL."""
    return reduce(Column.__and__, (left[a].eqNullSafe(right[b]) for a, b in pairs.items()))


def with_lookup(rows: DataFrame, lookup: DataFrame, pairs: dict[str, str], max_rows: int = 50_000) -> DataFrame:
    """``rows`` with the columns of their ``lookup`` row, matched null-safe on ``pairs`` (row column: lookup column).

    ``lookup`` holds one short row per key and is staged. It is counted: up to
    ``max_rows`` it is broadcast, so ``rows`` are not shuffled. Beyond that
    Spark joins by key and splits the partitions of hot keys. Rows without a
    match keep NULLs.
    """
    small = lookup.count() <= max_rows
    right = F.broadcast(lookup) if small else lookup
    return rows.join(right, null_safe(rows, right, pairs), "left").drop(*(right[b] for b in pairs.values()))
