"""Contiguous shards of nearly equal size, cut from global prefix sums.

Rows are range-partitioned by id and numbered within their partition. Totals
per block of rows give each block its offset in the whole table; a running sum
inside the block completes the global prefix sum. No task sees more than its
block, and the table of blocks is bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.staging import stage, with_lookup
from stratus.sources.tables import read_table

BLOCKS_PER_PARTITION = 16


def shard_by_bytes(sized: DataFrame, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (row number in the shard) to rows with a ``size``.

    Shards are contiguous in ``order`` (NULLs first) and their summed sizes
    differ by at most the size of a row or two. Equal rows are
    interchangeable; an empty table stays empty. Columns named ``shard`` or
    ``slot`` are replaced.
    """
    sized = sized.drop("shard", "slot")
    partitions = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stage(sized.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()), "shard-rows")
    partition, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    per_block = placed.count() // (partitions * BLOCKS_PER_PARTITION) + 1
    blocks = placed.withColumn("_block", F.struct(partition.alias("p"), F.floor(row / per_block).alias("b")))

    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("_block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = stage(totals.select(
        F.col("_block").alias("_of"), "bytes",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows_before")), "shard-blocks")
    total = offsets.agg(F.sum("bytes")).first()[0] or 1

    inside = Window.partitionBy("_block").orderBy("_at")
    running = with_lookup(blocks.withColumns({
        "_sum": F.sum("size").over(inside), "_nth": F.row_number().over(inside)}),
        offsets.drop("bytes"), {"_block": "_of"}, max_rows=500_000)
    middle = F.col("_bytes_before") + F.col("_sum") - F.col("size") / 2
    numbered = stage(running.select(
        *sized.columns, F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_nth")).alias("_row")), "shard-numbers")
    firsts = numbered.groupBy(F.col("shard").alias("_shard")).agg(F.min("_row").alias("_first"))
    return numbered.join(F.broadcast(firsts), F.col("shard") == F.col("_shard")).select(
        *sized.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """Documents in ``shards`` contiguous shards of nearly equal bytes (UTF-8 length plus an 8-byte length field)."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_by_bytes(sized, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
