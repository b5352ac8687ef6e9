"""The landing zone: raw JSON documents in one folder per target date.

Written layout: ``<root>/date=YYYY-MM-DD/part-*.txt``, one document per line
(JSON lines), many locations per file. Rewriting a date replaces that
date's folder only (dynamic partition overwrite), so a rerun of one day
leaves every other day untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.json_docs import INVALID, count_documents, explode_documents, with_documents
from stratus.functions.paths import folder_date, relative_to
from stratus.operators.payload import Doc


def write_documents(docs: DataFrame, root: str, day: str = "file_date", body: str = "body", replace: bool = True) -> None:
    """Land documents as JSON lines under ``<root>/date=<day>/``.

    Each document is re-serialised compactly so it fits on one line. Dates
    without a document get no folder. Dates in ``docs`` are replaced whole, or
    with ``replace=False`` get further files beside those they have.
    The body is written as data only: no request parameter (such as the
    access key) is part of a path.
    """
    lines = docs.select(F.to_json(F.parse_json(F.col(body))).alias("value"), F.col(day).alias("date"))
    # Range partitioning by date (then a hash of the document) gives each
    # date a contiguous run of tasks: few files per date, and a large date
    # is still written by several tasks.
    clustered = lines.withColumn("_h", F.xxhash64("value")).repartitionByRange("date", "_h").drop("_h")
    (clustered.write.mode("overwrite" if replace else "append").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").text(root))


def read_files(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Every file under ``root`` as ``file_path, content, modified_at, size_bytes``.

    ``file_path`` is relative to ``root``. Each file is one row
    (``wholetext``), so the shape of its content can be judged whole. With
    ``day`` only that date's folder is listed and read.
    """
    folder = root if day is None else f"{root.rstrip('/')}/date={day}"
    raw = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    rel = relative_to(F.col("_metadata.file_path"), root)
    return raw.select(
        rel.alias("file_path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as ``file_path, modified_at, size_bytes``, without opening any."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return listed.select(relative_to(F.col("path"), root).alias("file_path"),
                         F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"))


def file_shapes(files: DataFrame) -> DataFrame:
    """Per file: shape (empty, array, object, lines, invalid) and document count."""
    return count_documents(with_documents(files), "file_path")


def quarantine(files: DataFrame) -> DataFrame:
    """Files whose content is not empty and parses in no accepted shape."""
    return with_documents(files).where(F.col("shape") == INVALID).select("file_path", "size_bytes", "modified_at")


def inventory(files: DataFrame) -> DataFrame:
    """Per date folder: files, files with data, bytes and last change."""
    return (files.select(folder_date(F.col("file_path")).alias("file_date"), "size_bytes", "modified_at")
            .groupBy("file_date").agg(
                F.count(F.lit(1)).alias("files"),
                F.sum((F.col("size_bytes") > 0).cast("bigint")).alias("data_files"),
                F.sum("size_bytes").cast("bigint").alias("total_bytes"),
                F.max("modified_at").alias("last_modified")))


def preview(files: DataFrame, day) -> DataFrame:
    """Documents of one date folder, read in place without loading them."""
    one_day = files.where(F.col("file_path").contains(f"date={day}/"))
    docs = explode_documents(one_day.select("file_path", "content", "size_bytes"))
    doc = Doc(F.col("doc"), is_variant=True)
    first = doc.wrap(F.get(doc.array("forecast.forecastday"), 0))
    return docs.select(
        "file_path", F.col("doc_index").cast("int"),
        doc.get("location.name", "string").alias("city"),
        doc.get("location.country", "string").alias("country"),
        first.get("date", "string").try_cast("date").alias("first_date"))
