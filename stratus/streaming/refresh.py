"""Bronze to silver as bronze grows: each bronze row consumed once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.sources import silver as silver_jobs


def refresh(lake, bronze_source: DataFrame, as_of, base_silver: DataFrame | None = None) -> None:
    """Merge new bronze rows into the lake's silver until the stream is drained.

    ``bronze_source`` is a streaming DataFrame of bronze rows (documents
    with ``source_file`` and ``load_ts``). Of one key's rows the earliest load
    wins, whatever order the files arrive in, so leave the source without a
    file limit: all that is available is then one batch, ordered by load time
    within. Keys that silver (``base_silver`` plus the lake's) holds already,
    also from a replay of the same batch, are not inserted again. An empty
    batch writes nothing.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        target = lake.read_silver()
        silver_jobs.merge(lake, as_of, batch, target=target if base_silver is None else base_silver.unionByName(target))

    query = (bronze_source.writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", lake.stream_checkpoint("silver_refresh"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
