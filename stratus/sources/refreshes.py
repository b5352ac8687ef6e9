"""Scheduled refreshes of a lasting lake, also those that were missed, with a log of each.

A refresh takes the files landed since the one before it, loads them into
bronze and merges new documents into silver. Missed refreshes are made up for in
one pass: every file is loaded under the time of the first refresh that was due
after it landed, every new hour is merged under that of its document. The result is
that of running them one by one. What a refresh did can be read from the rows that
carry its time, so the log stays right however often a run stops or is repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.casts import as_wall_clock
from stratus.functions.paths import relative_to_raw
from stratus.operators.flatten import SILVER_NAMES
from stratus.operators.measures import hours_with_measures
from stratus.operators.merge import new_rows
from stratus.sources import bronze

DAY = 86_400
ZONE = "+07:00"


def _log(lake) -> str:
    return f"{lake.bronze_db}.refreshes"


def due_refresh(landed: Column, first, zone: str = ZONE) -> Column:
    """Wall clock in ``zone`` of the first daily refresh at or after an instant; the first of all is ``first``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.to_timestamp_ntz(F.date_format(landed, "yyyy-MM-dd HH:mm:ss.SSSSSS")))
    start = as_wall_clock(first)
    seconds = F.timestamp_diff("MICROSECOND", start, local) / 1_000_000
    return F.timestamp_add("DAY", F.greatest(F.ceil(seconds / DAY), F.lit(0)).cast("int"), start)


def catch_up(lake, files: DataFrame, first, until=None, zone: str = ZONE) -> None:
    """Run every refresh from ``first`` (its wall clock in ``zone``) to ``until`` that has something to do.

    Equal times run a single refresh on demand, which takes all that is new.
    Documents already in bronze and in no refresh yet are merged by the first one. With nothing new, nothing is written.
    """
    lake.spark.sql(f"CREATE TABLE IF NOT EXISTS {_log(lake)} (run_at TIMESTAMP_NTZ) USING parquet")
    logged = lake.read(_log(lake)).agg(F.max("run_at")).first()[0]
    run_at = due_refresh(F.col("modified_at"), first, zone)
    if until is not None:
        run_at = F.least(run_at, as_wall_clock(until)) if str(first) == str(until) else run_at
        files = files.where(run_at <= as_wall_clock(until))
    bronze.load(lake, files, run_at)
    # Documents that a refresh loaded carry its time; older ones wait for the first.
    waiting = lake.read_bronze()
    if logged is not None:
        waiting = waiting.where(F.col("load_ts") > F.lit(logged))
    waiting = waiting.withColumn("run_at", F.greatest("load_ts", as_wall_clock(first)))
    if not waiting.isEmpty():
        merged_at = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("run_at"))
        measures = lake.measures()
        hours = hours_with_measures(waiting, measures, keep=("run_at", "load_ts", "source_file")).withColumn(
            "updated_at", F.to_timestamp(F.concat(merged_at.cast("string"), F.lit("+00:00"))))
        rows = new_rows(lake.read_silver(), hours, order_by=("run_at", "load_ts", "source_file"),
                        cols=[*SILVER_NAMES, *measures]).checkpoint(eager=True)
        if not rows.isEmpty():
            lake.append_silver(rows)
    runs = _files_taken(lake).select("run_at").unionByName(waiting.select("run_at")).distinct().join(lake.read(_log(lake)), "run_at", "left_anti")
    runs = runs.where(F.col("run_at") >= as_wall_clock(first)).checkpoint(eager=True)
    if not runs.isEmpty():
        lake.append(_log(lake), runs.coalesce(1))


def _files_taken(lake) -> DataFrame:
    """Each file with the time of the refresh that took it, wherever its content went."""
    bad = lake.read(lake.quarantine).select(relative_to_raw(F.col("file_path")).alias("source_file"), "load_ts", F.lit(True).alias("bad"))
    taken = [t.select("source_file", "load_ts", F.lit(False).alias("bad")) for t in (lake.read_bronze(), lake.read(lake.ingested))]
    return reduce(DataFrame.unionByName, taken, bad).groupBy("source_file", F.col("load_ts").alias("run_at")).agg(F.max("bad").alias("bad"))


def refresh_log(lake, zone: str = ZONE) -> DataFrame:
    """Per refresh that had something to do: files taken, bad ones among them, documents loaded and hours inserted."""
    runs = lake.read(_log(lake)).distinct()
    utc = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.to_timestamp_ntz(F.date_format("updated_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")))
    counted = {
        "new_files": _files_taken(lake).select("run_at"), "bad_files": _files_taken(lake).where("bad").select("run_at"),
        "documents": lake.read_bronze().select(F.col("load_ts").alias("run_at")), "inserted": lake.read_silver().select(utc.alias("run_at"))}
    for name, rows in counted.items():
        runs = runs.join(rows.groupBy("run_at").agg(F.count("*").alias(name)), "run_at", "left")
    return runs.select("run_at", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counted))
