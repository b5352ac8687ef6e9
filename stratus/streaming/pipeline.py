"""One incremental refresh of the whole flow: landing to bronze, then bronze to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.streaming import ingest, refresh


def bronze_changes(lake, files_per_batch: int | None = None) -> DataFrame:
    """The lake's bronze table read as a stream of its appended files.

    Bronze is append-only, so every new file holds rows no earlier batch
    saw; the stream's checkpoint is the record of what has been consumed.
    """
    reader = lake.spark.readStream.schema(lake.read_bronze().schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(lake.location(lake.bronze))


def refresh_all(lake, landing_root: str, load_as_of, merge_as_of, files_per_batch: int | None = None,
                loaded_before: DataFrame | None = None) -> None:
    """Load new landed files into bronze, then merge the unconsumed bronze rows into silver.

    Both hops run with ``availableNow``: each takes what is new and stops,
    so the refresh can run on a schedule or on demand with the same result.
    With no new file the load writes nothing, and with no new bronze row
    the merge is never called.
    """
    ingest.ingest(lake, landing_root, load_as_of, loaded_before=loaded_before, files_per_batch=files_per_batch)
    refresh.refresh(lake, bronze_changes(lake), merge_as_of)
