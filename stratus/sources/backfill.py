"""A backfill from end to end: an attempt log to landed files, bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.casts import as_utc_timestamp
from stratus.functions.paths import folder_date
from stratus.operators.flatten import document_dates, flatten_hours
from stratus.operators.merge import new_rows, prune_to_dates
from stratus.operators.requests import latest_successful_documents
from stratus.sources import bronze, landing


def log_table(lake) -> str:
    """The lake's log of fetch attempts."""
    return f"{lake.bronze_db}.fetch_attempts"


def backfill(lake, attempts: DataFrame, load_as_of, merge_as_of) -> DataFrame:
    """Land, load and merge the documents that ``attempts`` fetched; return the rows new to silver.

    The attempts are added to the lake's log first, so a live fetch runs once. Of
    documents that give the same hour of a place, the one with the earliest
    target date counts, then that of the smallest location. Landing a date again
    replaces its folder; silver keeps what it has, so a second run inserts nothing.
    """
    spark = lake.spark
    batch = attempts.checkpoint(eager=True)
    batch.write.mode("append").saveAsTable(log_table(lake), format="parquet")
    documents = latest_successful_documents(batch).checkpoint(eager=True)
    if documents.isEmpty():
        return lake.read_silver().limit(0)
    root = f"{lake.root}/landing/weather/raw"
    landing.write_documents(documents, root)
    loaded = bronze.load(lake, landing.read_files(spark, root), load_as_of)

    # A landed file holds documents of many locations. Which one asked for a document is found by its text.
    text = lambda document: F.sha2(F.to_json(document), 256)
    asked = documents.groupBy(F.col("file_date").alias("target_date"), text(F.parse_json("body")).alias("_text")).agg(
        F.min("location_id").alias("location_id"))
    placed = loaded.withColumns({"target_date": folder_date(F.col("source_file")), "_text": text(F.col("payload"))}).join(
        asked, ["target_date", "_text"], "left")
    order = ("target_date", "location_id")
    hours = flatten_hours(placed, updated_at=as_utc_timestamp(merge_as_of), keep=order)
    held = prune_to_dates(lake.read_silver(), document_dates(loaded))
    inserted = new_rows(held, hours, order_by=order, prune=False).checkpoint(eager=True)
    if not inserted.isEmpty():
        lake.append_silver(inserted)
    return inserted
