"""Insert-only merge of flattened rows into silver.

The merge never updates or deletes: it appends the source rows whose key is
not yet in the target. Two forms exist:

* ``new_rows`` -- the pipeline's merge. The key is the place and the hour
  ``(city, country, date, hour)``, compared null-safe, and the source keeps
  one row per key: the earliest load, then the smallest source file, then the
  smallest row. Replaying a batch inserts nothing.
* ``reference_new_rows`` -- the single-city merge: key
  ``(date, hour)`` with plain equality, no de-duplication, so rows of a
  second place with the same hours are dropped and NULL keys are inserted on
  every run.

Both are an anti join. The target side is pruned to the source's span of
dates first, because silver is laid out by date and a batch touches few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.flatten import SILVER_KEY, SILVER_NAMES

KEY_COL = "_key"


def key_struct(key: list[str]) -> Column:
    """The key columns as one struct.

    Struct equality compares fields with NULLs equal, so a join on this one
    column is a null-safe join on all of them; grouping and joining on the
    same column lets the join reuse the grouping's hash partitioning.
    """
    return F.struct(*[F.col(k) for k in key])


def keep_first_per_key(rows: DataFrame, key: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per ``key`` (NULLs equal): the smallest by ``order`` then ``cols``.

    Implemented as ``min(struct(order..., cols...))`` per key, which Spark
    aggregates partially on the map side, so a key held by many rows moves one
    row per task through the shuffle. Struct ordering puts NULL fields first.
    """
    ordered = [c for c in order if c not in cols] + cols
    best = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    out = rows.withColumn(KEY_COL, key_struct(key)).groupBy(KEY_COL).agg(best)
    return out.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def prune_to_dates(target: DataFrame, source: DataFrame, date_col: str = "date",
                   keep_null: bool = True) -> DataFrame:
    """Restrict the target to the span of dates in the source.

    One row with the first and last date gives a literal filter, which the
    Parquet scan turns into partition pruning. The NULL-date partition is kept
    when keys compare null-safe.
    """
    first, last = source.agg(F.min(date_col), F.max(date_col)).first()
    cond = F.col(date_col).between(F.lit(first), F.lit(last)) if first is not None else F.lit(False)
    if keep_null:
        cond = cond | F.col(date_col).isNull()
    return target.where(cond)


def new_rows(target: DataFrame, candidates: DataFrame, key: list[str] | None = None,
             order_by: list[str] | None = ("load_ts", "source_file"), null_safe: bool = True,
             prune: bool = True, cols: list[str] | None = None) -> DataFrame:
    """Candidate rows whose key is not in ``target``, one per key.

    ``candidates`` carries the silver columns plus the lineage columns named
    in ``order_by``. The anti join comes first: most candidates of a steady
    refresh are known, so few are left to de-duplicate, on the same key and
    without another shuffle. With ``order_by=None`` no de-duplication happens
    and all candidates of a new key are kept.
    """
    key = list(key or SILVER_KEY)
    cols = list(cols or SILVER_NAMES)
    held = target.select(*key)
    if prune and "date" in key:
        held = prune_to_dates(held, candidates, keep_null=null_safe)
    if null_safe:
        keyed = candidates.withColumn(KEY_COL, key_struct(key))
        # Silver compresses so well that Spark would broadcast millions of keys as a small table.
        fresh = keyed.join(held.select(key_struct(key).alias(KEY_COL)).hint("merge"), KEY_COL, "left_anti")
    else:
        # Many places share an hour; each key is needed once.
        held = held.distinct()
        fresh = candidates.join(held, reduce(lambda a, b: a & b, [candidates[k] == held[k] for k in key]), "left_anti")
    return fresh.select(*cols) if order_by is None else keep_first_per_key(fresh, key, list(order_by), cols)


def reference_new_rows(target: DataFrame, candidates: DataFrame) -> DataFrame:
    """The single-city merge: ``(date, hour)`` key, plain equality, no de-duplication."""
    return new_rows(target, candidates, key=["date", "hour"], order_by=None, null_safe=False)
