"""Fetches answered from a recorded attempt log instead of the weather service.

A log of past fetches holds everything the service said. Replaying it runs the
same steps as a live fetch (retries, landing, loads, merges) with the same
answers, which is how a lost lake is rebuilt and how a change is tried out
before it meets the service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.sources.fetch import LOG_SCHEMA, RETRY_STATUSES

LOG_COLUMNS = [column.split()[0] for column in LOG_SCHEMA.split(", ")]


def replay(recorded: DataFrame, retries: int = 3) -> DataFrame:
    """The attempt log of fetching every ``request_id`` once more, each attempt answered by its next recorded response.

    A request goes on after a timeout or a status that is retried, at most
    ``retries`` times, and ends with any other answer or with its last
    recorded one. Repeated log rows answer once. Attempts are numbered from 1.
    """
    by_turn = Window.partitionBy("request_id").orderBy("attempt", "response_id")
    # Copies of a row stand side by side, so the order that numbers the attempts also finds them.
    once = recorded.withColumn("_copy", F.lag("response_id").over(by_turn) == F.col("response_id")).where(
        ~F.coalesce("_copy", F.lit(False)))
    ends = F.col("status_code").isNotNull() & ~F.col("status_code").isin(*RETRY_STATUSES)
    ended = F.max(ends).over(by_turn.rowsBetween(Window.unboundedPreceding, -1))
    turns = once.withColumns({"_ended": F.coalesce(ended, F.lit(False)), "_turn": F.row_number().over(by_turn)})
    return turns.where(~F.col("_ended") & (F.col("_turn") <= retries + 1)).withColumn("attempt", F.col("_turn")).select(*LOG_COLUMNS)


def fetch_recorded(requests: DataFrame, recorded: DataFrame, retries: int = 3) -> DataFrame:
    """The attempt log of ``requests`` (``location_id, query, target_date``), as ``fetch_history`` returns it.

    Each is answered by the latest recorded request for its location and date.
    One that was never asked gets a single attempt without status, whose error says so.
    """
    day = ["location_id", "target_date"]
    latest = recorded.groupBy(*day).agg(F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("request_id"))
    asked = requests.select("location_id", "query", "target_date").join(latest, day, "left")
    log = asked.join(replay(recorded, retries).drop("query", *day), "request_id", "left")
    unknown = F.col("response_id").isNull()
    return log.withColumns({"attempt": F.coalesce("attempt", F.lit(1)),
                            "error": F.when(unknown, F.lit("no answer on record")).otherwise(F.col("error"))}).select(*LOG_COLUMNS)
