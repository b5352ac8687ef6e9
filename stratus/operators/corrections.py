"""What later documents say about hours that silver holds: repair, revisions and origin of its readings.

Insert-only merges keep the first reading of an hour. Bronze keeps every
document, so corrections can be applied, dated and traced afterwards. All
comparisons are of whole rows as one struct, in which NULL equals NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.casts import as_utc_timestamp
from stratus.operators.flatten import SILVER_KEY, SILVER_NAMES, flatten_hours

READING = ["hourly_temp", "hourly_humidity", "condition"]
VALUES = [c for c in SILVER_NAMES if c != "updated_at"]
_LINEAGE = ("load_ts", "source_file")


def _has_key() -> Column:
    return F.concat(*(F.col(c).cast("string") for c in SILVER_KEY)).isNotNull()


def repaired(silver: DataFrame, flat: DataFrame, as_of, measures: list[str] = ()) -> DataFrame:
    """Silver with one row per place and hour, and with the latest reading that documents give for it.

    ``flat`` holds flattened hours with ``load_ts`` and ``source_file``. Of
    silver's rows of a key the last one merged stays. It is replaced if the key's last
    loaded reading differs, which gets ``as_of`` as its merge time. Keys only
    in ``flat`` are not added. Rows without a full key are never corrected; of
    those that differ in their merge time alone, the earliest stays. The ``measures``
    of a widened silver belong to its readings.
    """
    values = [*VALUES, *measures]
    held = silver.where(_has_key()).select(F.struct(*SILVER_KEY).alias("key"), F.struct(
        "updated_at", F.struct(*values).alias("row")).alias("held"), F.lit(None).alias("read"))
    read = flat.where(_has_key()).select(F.struct(*SILVER_KEY).alias("key"), F.lit(None).alias("held"), F.struct(
        *_LINEAGE, F.struct(*values).alias("row")).alias("read"))
    # Both sides are reduced to a row per key in one shuffle, map-side first.
    last = held.unionByName(read).groupBy("key").agg(F.max("held").alias("held"), F.max("read").alias("read")).where("held is not null")
    corrected = F.col("read").isNotNull() & ~F.col("read.row").eqNullSafe(F.col("held.row"))
    keyed = last.select(F.when(corrected, F.col("read.row")).otherwise(F.col("held.row")).alias("row"),
                        F.when(corrected, as_utc_timestamp(as_of)).otherwise(F.col("held.updated_at")).alias("updated_at"))
    others = silver.where(~F.coalesce(_has_key(), F.lit(False))).groupBy(F.struct(*values).alias("row")).agg(F.min("updated_at").alias("updated_at"))
    return keyed.unionByName(others).select("row.*", "updated_at").select(*SILVER_NAMES, *measures)


def revisions(flat: DataFrame) -> DataFrame:
    """Each reading of a place's hour with the span of loads in which it was the latest.

    A load that repeats the reading before it opens no revision. The last revision has no end.
    """
    rows = flat.where(_has_key()).groupBy(*SILVER_KEY, "load_ts").agg(F.max(F.struct("source_file", F.struct(*READING).alias("r")))["r"].alias("r"))
    by_load = Window.partitionBy(*SILVER_KEY).orderBy("load_ts")
    # A struct of NULLs is a reading too, so the first load is told by its place and not by a missing predecessor.
    changes = rows.withColumns({"first": F.row_number().over(by_load) == 1, "before": F.lag("r").over(by_load)}).where(
        F.col("first") | ~F.col("r").eqNullSafe(F.col("before")))
    return changes.select("city", "country", "date", "hour", F.row_number().over(by_load).alias("revision"), "r.*",
                          F.col("load_ts").alias("valid_from"), F.lead("load_ts").over(by_load).alias("valid_to"))


def with_source(silver: DataFrame, hours: DataFrame, source: list[str]) -> DataFrame:
    """Every silver row with ``_source``: the smallest ``source`` columns, as a struct, of the ``hours`` that hold exactly its values.

    A row's values cross the shuffle once, inside the key. The hours are never
    broadcast: Spark judges them by the size of their documents' files, many times too small.
    """
    sources = hours.groupBy(F.struct(*VALUES).alias("_values")).agg(F.min(F.struct(*source)).alias("_source"))
    rows = silver.select(F.struct(*VALUES).alias("_values"), "updated_at")
    return rows.join(sources.hint("merge"), "_values", "left").select("_values.*", "updated_at", "_source")


def provenance(silver: DataFrame, flat: DataFrame) -> DataFrame:
    """Every silver row with ``source_file`` and load time (``ingested_at``) of the first document that holds exactly its values."""
    return with_source(silver, flat, _LINEAGE).select(
        *SILVER_NAMES, F.col("_source.source_file").alias("source_file"), F.col("_source.load_ts").alias("ingested_at"))


def hours_with_lineage(bronze: DataFrame) -> DataFrame:
    """The flattened hours of bronze documents with their load time and file."""
    return flatten_hours(bronze, keep=_LINEAGE)
