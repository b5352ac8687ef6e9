"""How far each requested day of weather came: fetched, landed, loaded, merged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.casts import to_date_text
from stratus.functions.json_docs import explode_documents
from stratus.operators.flatten import explode_days
from stratus.operators.requests import body_document, has_day_list

STEPS = ["landed", "loaded", "merged"]


def _days(documents: DataFrame, payload: str) -> DataFrame:
    """Place and date of every forecast day of every document."""
    days, doc = explode_days(documents, payload)
    return days.select(doc.get("location.name", "string").alias("name"), doc.get("location.country", "string").alias("country"),
                       to_date_text(doc.wrap(F.col("_fd")).get("date", "string")).alias("date"))


def trace_requests(log: DataFrame, locations: DataFrame, files: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per location and requested date, with a flag for each step and the first step that lacks it.

    Evidence of all tables is reduced to one row of flags per place and date before the requests are joined.
    """
    evidence = {"landed": _days(explode_documents(files.select("file_path", "content", "size_bytes")), "doc"),
                "loaded": _days(bronze, "payload"), "merged": silver.select(F.col("city").alias("name"), "country", "date")}
    rows = reduce(DataFrame.unionByName, (e.select("*", *(F.lit(step == s).alias(s) for s in STEPS)) for step, e in evidence.items()))
    seen = rows.where("name is not null and country is not null and date is not null").groupBy("name", "country", "date").agg(
        *(F.max(s).alias(s) for s in STEPS))
    good = F.coalesce((F.col("status_code") == 200) & has_day_list(body_document(F.col("body"))), F.lit(False))
    wanted = log.groupBy("location_id", "target_date").agg(F.max(good).alias("fetched")).join(
        locations.select("location_id", "name", "country"), "location_id", "left")
    traced = wanted.join(seen.withColumnRenamed("date", "target_date"), ["name", "country", "target_date"], "left").select(
        "location_id", "target_date", "name", "country", "fetched", *(F.coalesce(s, F.lit(False)).alias(s) for s in STEPS))
    lost = F.when(F.col("merged"), None).when(F.col("loaded"), "silver").when(F.col("landed"), "bronze").when(
        F.col("fetched"), "landing").otherwise("fetch")
    return traced.withColumn("lost_at", lost)
