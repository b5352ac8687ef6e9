"""Mixing sources to target weights with hash thresholds instead of sorting.

Every document has a fixed hash. A source takes all documents whose hash lies
below its threshold, so a smaller budget always takes a subset of a larger
one. Thresholds come from histograms of tokens by source and hash bucket: the
bucket in which the budget runs out is split into finer buckets, and only it,
until it holds a single document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.staging import stage, with_lookup
from stratus.sources.tables import read_table

HASH_BITS, LEVEL_BITS = 60, 12
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Per source: its size and how much of it the mix wants.

    Weights repeat over the sources in code point order, NULL last. Together
    the targets are ``share`` of all sizes. A target stops at ``cap`` times
    its source; the excess goes to the others by weight, which ends at one
    common level per weight for all sources below their cap.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), nth % len(weights))) \
                   .withColumn("most", cap * F.col("source_size"))
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(capped_before), F.lit(0.0))
             ) / F.sum("weight").over(from_here)
    leveled = ranked.withColumn("level", level).withColumn("below", F.col("level") * F.col("weight") < F.col("most"))
    common = F.min(F.when(F.col("below"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    return leveled.select("source", "source_size",
                          F.least("most", F.coalesce(common * F.col("weight"), F.col("most"))).alias("target"))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``copies`` of everything, and the hash ``below`` which documents get one more."""
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    state = stage(targets.select(
        F.col("source").alias("_source"), "source_size", "target", copies.alias("copies"),
        (F.col("target") - copies * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("below"), (F.col("target") > copies * F.col("source_size")).alias("open")), "mix-budgets")
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        above = shift + LEVEL_BITS
        inside = with_lookup(sizes, state.where("open").select("_source", "below", "left"), {"source": "_source"}).where(
            F.shiftright("hash", above) == F.shiftright("below", above))
        buckets = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"), F.first("left").alias("budget"))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        crossing = buckets.withColumn("sum", running).where(F.col("sum") > F.col("budget")).groupBy("source").agg(
            F.min(F.struct("bucket", "sum", "size", "rows")).alias("at"))
        last = F.lit(shift == 0) | (F.col("at.rows") == 1)
        rest = F.col("left") - (F.col("at.sum") - F.col("at.size"))
        # The document in which the budget runs out is taken if over half of it fits.
        whole = F.when(last & (2 * rest >= F.col("at.size")), 1).otherwise(0)
        s, c = state, crossing.withColumnRenamed("source", "_of")
        joined = s.join(c, s["_source"].eqNullSafe(c["_of"]) & s["open"], "left")
        found = F.col("at").isNotNull()
        state = stage(joined.select(
            "_source", "source_size", "target", "copies", F.when(found, rest).otherwise(F.col("left")).alias("left"),
            F.when(found, F.shiftleft(F.col("at.bucket") + whole, shift))
            .when(F.col("open"), F.col("below") + F.lit(1 << above)).otherwise(F.col("below")).alias("below"),
            (F.col("open") & found & ~last).alias("open")), "mix-budgets")
        if state.where("open").isEmpty():
            break
    return state.drop("left", "open")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def document_hash(docs: DataFrame) -> Column:
    """A fixed hash of id and text: reruns agree, and rows without an id still differ."""
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 64 - HASH_BITS)


def taken_copies() -> Column:
    return (F.col("copies") + F.when(F.col("hash") < F.col("below"), 1).otherwise(0)).cast("int")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is taken, possibly not at all.

    NULL sources are a source of their own; empty texts weigh nothing.
    """
    source, code = docs["source"], document_hash(docs)
    sizes = stage(docs.select("source", code.alias("hash"), word_count(docs["text"]).alias("size")), "mix-sizes")
    plan = hash_thresholds(sizes, source_targets(sizes, weights, share, cap))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), source.alias("source"), code.alias("hash"))
    mixed = with_lookup(rows, plan, {"source": "_source"}).withColumn("times", taken_copies())
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    docs = read_table(spark, tables, "documents")
    sizes = stage(docs.select("doc_id", "source", document_hash(docs).alias("hash"),
                              word_count(docs["text"]).alias("size")), "mix-sizes")
    plan = hash_thresholds(sizes, source_targets(sizes, WEIGHTS, 1.5, 2.0))
    return with_lookup(sizes, plan, {"source": "_source"}).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * taken_copies()).alias("taken"), "source")
