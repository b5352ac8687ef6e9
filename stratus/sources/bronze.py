"""Bronze load: landed files to one row per document, kept whole, with lineage.

A file is loaded once: its path relative to the landing root is its
``source_file``, and what is loaded is read from where the file's content went:
bronze for documents, the quarantine for files that parse in no accepted
shape, the ingest record for files without documents. Each is one append, so a
load that stops between them leaves no file that counts as loaded but is not,
or the other way round. Documents are stored as VARIANT, so
every field is kept, including those silver ignores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.casts import as_wall_clock
from stratus.functions.json_docs import INVALID, count_documents, explode_elements, with_documents
from stratus.functions.paths import folder_date, relative_to_raw
from stratus.operators.payload import Doc
from stratus.sources.landing import list_files, read_files


def new_files(files: DataFrame, loaded_sources: DataFrame | None) -> DataFrame:
    """Landed files not yet loaded, with ``source_file`` relative to the raw prefix.

    ``loaded_sources`` has a ``source_file`` column (bronze itself or the
    ingest record); ``None`` means nothing was loaded yet.
    """
    staged = files.withColumn("source_file", relative_to_raw(F.col("file_path")))
    if loaded_sources is None:
        return staged
    known = loaded_sources.select("source_file")
    return staged.join(known, "source_file", "left_anti")


def shape_files(files: DataFrame) -> DataFrame:
    """Files with their shape and documents, parsed once into a checkpoint that all outputs read."""
    return with_documents(files.select("file_path", "source_file", "content", "size_bytes", "modified_at", "load_ts")).drop(
        "content").checkpoint(eager=True)


def _documents(shaped: DataFrame) -> DataFrame:
    good = shaped.where(F.col("shape") != INVALID)
    return explode_elements(good, F.col("docs"), "doc_index", "payload", "source_file", "first_doc", "load_ts").select(
        "payload", "source_file", (F.col("doc_index") + F.col("first_doc")).cast("int").alias("doc_index"), "load_ts")


def _rejected(shaped: DataFrame) -> DataFrame:
    return shaped.where(F.col("shape") == INVALID).select(
        "file_path", "size_bytes", "modified_at", "load_ts")


def parse_files(files: DataFrame, load_ts: Column) -> tuple[DataFrame, DataFrame]:
    """Split files into bronze rows and quarantined files.

    Returns ``(rows, rejected)``: rows are ``payload, source_file, doc_index,
    load_ts``; rejected are ``file_path, size_bytes, modified_at, load_ts``.
    """
    shaped = shape_files(files.withColumn("load_ts", load_ts))
    return _documents(shaped), _rejected(shaped)


def summarize(rows: DataFrame, payload: str = "payload") -> DataFrame:
    """Per bronze row: source file, position, place and number of days."""
    doc = Doc.of(rows, payload)
    days = doc.array("forecast.forecastday")
    return rows.select(
        "source_file", F.col("doc_index").cast("int"),
        doc.get("location.name", "string").alias("city"),
        doc.get("location.country", "string").alias("country"),
        F.when(days.isNotNull(), F.size(days)).cast("int").alias("n_days"),
        "load_ts")


def ingest_record(shaped: DataFrame) -> DataFrame:
    """One record row per file that was looked at, with its number of documents."""
    return count_documents(shaped, "source_file", "load_ts").select(
        "source_file", folder_date(F.col("source_file")).alias("file_date"), "documents", "load_ts")


def loaded_sources(lake) -> DataFrame:
    """``source_file`` of every file the lake has dealt with."""
    bad = lake.read(lake.quarantine).select(relative_to_raw(F.col("file_path")).alias("source_file"))
    without_documents = lake.read(lake.ingested).where("documents = 0").select("source_file")
    return lake.read_bronze().select("source_file").unionByName(bad).unionByName(without_documents).distinct()


def load(lake, files: DataFrame, as_of, loaded_before: DataFrame | None = None) -> DataFrame:
    """Append not-yet-loaded files to the lake's bronze table; return the new rows.

    ``loaded_before`` lists ``source_file`` values loaded elsewhere; they are
    skipped along with the lake's own. ``as_of`` is the load time, or a column of ``files`` that gives each file's. The files are parsed once, so the
    tables and the caller see the same rows. With nothing new, nothing is
    written.
    """
    known = loaded_sources(lake)
    if loaded_before is not None:
        known = known.unionByName(loaded_before.select("source_file"))
    load_ts = as_of if isinstance(as_of, Column) else as_wall_clock(as_of)
    shaped = shape_files(new_files(files, known).withColumn("load_ts", load_ts))
    rows, rejected = _documents(shaped), _rejected(shaped)
    if not rows.isEmpty():
        lake.append(lake.bronze, rows)
    if not rejected.isEmpty():
        lake.append(lake.quarantine, rejected)
    if not shaped.isEmpty():
        lake.append(lake.ingested, ingest_record(shaped))
    return rows


def read_new_files(lake, root: str) -> DataFrame:
    """The files under the landing folder ``root`` that may be new to the lake, with their content.

    The folder is listed first; empty files, which hold nothing to load and are
    never read, do not count as new. Files last changed before the oldest new one
    are then left out of the scan, so a refresh does not open what earlier
    loads have read. ``load`` still skips the known files among the rest.
    """
    spark = lake.spark
    fresh = new_files(list_files(spark, root).where("size_bytes > 0"), loaded_sources(lake))
    oldest = fresh.agg(F.min(F.unix_micros("modified_at"))).first()[0]
    files = read_files(spark, root)
    return files.where(F.lit(False) if oldest is None else F.col("modified_at") >= F.timestamp_micros(F.lit(oldest)))
