"""Landing zone to bronze, exactly once per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.paths import relative_to
from stratus.sources import bronze as bronze_load

# Files older than this, relative to the newest seen, would be skipped by the
# file source; backfills land with old dates, so the limit is set far out.
MAX_FILE_AGE = "36500d"
# How many tasks list the files of a batch. Spark's default is up to one task a file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def landing_stream(spark: SparkSession, root: str, files_per_batch: int | None = None,
                   bytes_per_batch: int | None = None) -> DataFrame:
    """New files under ``root`` as a stream of ``file_path, content, modified_at, size_bytes``.

    Each file is one row (whole text); ``file_path`` is relative to ``root``.
    Files are taken in modification order, in batches of at most ``files_per_batch`` files or
    about ``bytes_per_batch``. A batch costs seconds whatever it holds, so with
    many small files a limit in bytes takes far fewer of them.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    raw = reader.text(root, wholetext=True)
    rel = relative_to(F.col("_metadata.file_path"), root)
    return raw.select(rel.alias("file_path"), F.col("value").alias("content"),
                      F.col("_metadata.file_modification_time").cast("timestamp").alias("modified_at"),
                      F.col("_metadata.file_size").alias("size_bytes"))


def ingest(lake, root: str, as_of, loaded_before: DataFrame | None = None,
           files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> None:
    """Run the landing-to-bronze stream until no new file is left.

    ``loaded_before`` lists ``source_file`` values bronze held before the
    stream (for example from an earlier batch load). Each micro-batch is one
    bronze load, which skips what the lake holds, so a replayed batch adds
    nothing and ingestion is exactly once across stops and restarts.
    """
    spark = lake.spark

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        bronze_load.load(lake, batch, as_of, loaded_before)

    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        query = (landing_stream(spark, root, files_per_batch, bytes_per_batch).writeStream
                 .foreachBatch(load_batch)
                 .option("checkpointLocation", lake.stream_checkpoint("bronze_ingest"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)
