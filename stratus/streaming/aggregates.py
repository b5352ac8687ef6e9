"""Running aggregates over growing tables, kept in the streaming state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.requests import body_document, has_day_list


def _state_sink(stream: DataFrame, mode: str, checkpoint: str, sink) -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def dashboard_totals(silver_stream: DataFrame, checkpoint: str, state_path: str) -> None:
    """Keep per-condition running sums of the dashboard's figures.

    The state is one row per distinct condition text (NULL included), small
    whatever the table size. It lives in the checkpointed state store, so a
    restart resumes without counting any row twice; each run rewrites the
    state table at ``state_path`` (which this job owns) with the totals.
    """
    rows = silver_stream.where(F.col("date").isNotNull())
    totals = rows.groupBy("condition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("avg_daily_temp").alias("sum_temp"), F.count("avg_daily_temp").alias("n_temp"),
        F.sum("avg_daily_humidity").alias("sum_humidity"), F.count("avg_daily_humidity").alias("n_humidity"),
        F.sum("daily_uv").alias("sum_uv"), F.count("daily_uv").alias("n_uv"))

    def write_state(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_path)

    _state_sink(totals, "complete", checkpoint, write_state)


def dashboard_figures(state: DataFrame) -> DataFrame:
    """The overview figures from the per-condition totals (one row)."""
    figures = state.agg(
        F.sum("rows").alias("rows"),
        (F.sum("sum_temp") / F.sum("n_temp")).alias("avg_temp"),
        (F.sum("sum_humidity") / F.sum("n_humidity")).alias("avg_humidity"),
        (F.sum("sum_uv") / F.sum("n_uv")).alias("avg_uv"))
    counts = state.where(F.col("condition").isNotNull()).select("condition", "rows")
    best = counts.agg(F.min(F.struct((-F.col("rows")).alias("neg"), F.col("condition").alias("c"))).alias("b"))
    return figures.crossJoin(best.select(F.col("b.c").alias("top_condition"))).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "avg_temp", "avg_humidity", "avg_uv",
        "top_condition")


def request_outcome_changes(log_stream: DataFrame, checkpoint: str, changes_table: str, lake,
                            generation: int = 0) -> None:
    """Maintain each request's outcome from a stream of fetch attempts.

    Log rows are de-duplicated on ``response_id``, however late they come,
    then aggregated per request in update mode: each batch emits the requests
    it changed, appended to ``changes_table``. Its ``batch_id`` also holds the
    stream's ``generation``, so that results of a stream that was started over
    count as newer. A replayed batch appends equal rows, which change nothing.
    """
    ok = (F.col("status_code") == 200) & has_day_list(body_document(F.col("body")))
    per_request = (log_stream.dropDuplicates(["response_id"])
                   .withColumn("_ok", F.coalesce(ok, F.lit(False)))
                   .groupBy("request_id").agg(
                       F.first("location_id").alias("location_id"), F.first("target_date").alias("target_date"),
                       F.collect_set("attempt").alias("_attempts"),
                       F.max_by(F.struct(F.col("status_code").alias("status"), F.col("_ok").alias("ok")),
                                F.col("attempt")).alias("_final")))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("request_id", "location_id", "target_date",
                           F.size("_attempts").cast("int").alias("attempts"),
                           F.col("_final.status").alias("final_status"), F.col("_final.ok").alias("succeeded"),
                           F.lit((generation << 40) + batch_id).cast("bigint").alias("batch_id"))
        lake.append(changes_table, out)

    _state_sink(per_request, "update", checkpoint, write_changes)


def latest_outcomes(changes: DataFrame) -> DataFrame:
    """The current outcome per request: its row from the latest batch that changed it."""
    latest = F.max_by(F.struct("location_id", "target_date", "attempts", "final_status", "succeeded"), "batch_id")
    return changes.groupBy("request_id").agg(latest.alias("l")).select(
        "request_id", "l.location_id", "l.target_date", "l.attempts", "l.final_status", "l.succeeded")
