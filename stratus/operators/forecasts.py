"""Hours that landed documents only forecast, because their day was fetched before it was over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.casts import to_local_hour
from stratus.functions.json_docs import explode_documents, explode_elements
from stratus.functions.time import known_zone, wall_clock_instant
from stratus.operators.flatten import explode_days


def open_hours(files: DataFrame) -> DataFrame:
    """``city, country, hour`` of every hour that some document forecasts and none observes.

    A document observes an hour that had come, on the clock of its place, when
    its file was last written. Hours without a place, a readable time or a known zone are left out.
    """
    documents = explode_documents(files.select("file_path", "content", "size_bytes", "modified_at"))
    days, doc = explode_days(documents, "doc", keep=("modified_at",))
    hours = explode_elements(days, doc.wrap(F.col("_fd")).array("hour"), "_at", "_h", "modified_at", "_doc")
    read = hours.select(
        "modified_at", doc.get("location.name", "string").alias("city"), doc.get("location.country", "string").alias("country"),
        known_zone(doc.get("location.tz_id", "string")).alias("zone"),
        to_local_hour(doc.wrap(F.col("_h")).get("time", "string")).alias("hour")).dropna()
    observed = wall_clock_instant(F.col("hour"), F.col("zone")) <= F.col("modified_at")
    return read.groupBy("city", "country", "hour").agg(F.max(observed).alias("observed")).where("not observed").drop("observed")


def refetch_requests(files: DataFrame, locations: DataFrame) -> DataFrame:
    """One request per active location and date with open hours, and their number."""
    days = open_hours(files).groupBy("city", "country", F.to_date("hour").alias("target_date")).agg(
        F.count("*").cast("int").alias("open_hours"))
    asked = locations.where("active").select("location_id", "query", F.col("name").alias("city"), "country")
    return days.join(asked, ["city", "country"]).select("location_id", "query", "target_date", "open_hours")
