"""Weather at the place and time of business events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import known_zone

READING = ["hourly_temp", "hourly_humidity", "condition"]


def with_weather(events: DataFrame, silver: DataFrame, reach_hours: int = 3) -> DataFrame:
    """Each event with its ``local_time`` and the last reading of its place up to ``reach_hours`` before.

    ``events`` has ``ts`` (UTC wall clock), ``city``, ``country`` and
    ``tz_id``; its rows and other columns stay as they are. Of several readings
    of an hour the last merged counts, then the greatest. What is unknown is NULL.

    Each reading is handed to the clock hours that it can serve, and those of a
    place and clock hour are gathered in one row. So an event meets one row at most, without a
    window over a place's events, and a place with very many events is a skewed join that Spark splits.
    """
    place = ["city", "country"]
    best = silver.where("city is not null and country is not null and hour is not null").groupBy(*place, "hour").agg(
        F.max(F.struct("updated_at", *READING)).alias("r"))
    serves = F.explode(F.transform(F.sequence(F.lit(0), F.lit(reach_hours)), lambda later: F.timestamp_add(
        "HOUR", later, F.date_trunc("HOUR", "hour").cast("timestamp_ntz"))))
    # A place has as many readings in a few hours as its service sends: one an hour.
    readings = best.select(*place, serves.alias("_clock"), F.struct("hour", *(F.col(f"r.{c}") for c in READING)).alias("r")).groupBy(
        *place, "_clock").agg(F.collect_list("r").alias("_readings"))
    local = F.convert_timezone(F.lit("UTC"), known_zone(F.col("tz_id")), F.col("ts"))
    timed = events.withColumn("local_time", local).withColumn("_clock", F.date_trunc("HOUR", "local_time").cast("timestamp_ntz"))
    near = lambda r: (r["hour"] <= F.col("local_time")) & (r["hour"] >= F.timestamp_add("HOUR", F.lit(-reach_hours), F.col("local_time")))
    joined = timed.join(readings, [*place, "_clock"], "left").withColumn("_r", F.array_max(F.filter("_readings", near)))
    return joined.select(*events.columns, "local_time", F.col("_r.hour").alias("reading_hour"), *(F.col(f"_r.{c}").alias(c) for c in READING))
