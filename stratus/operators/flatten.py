"""Flatten weather documents into day rows and typed hourly rows.

Each element ``f`` of ``forecast.forecastday`` is a day; each element ``h`` of
``f.hour`` is an hour. Days and hours are two ``explode`` generators in one
narrow stage: no shuffle, one pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.casts import to_date_text, to_local_hour, whole_number
from stratus.functions.json_docs import explode_elements
from stratus.operators.payload import Doc

# The silver table: name and type of each column, in order.
SILVER_COLUMNS = [
    ("date", "date"),
    ("hour", "timestamp_ntz"),
    ("city", "string"),
    ("country", "string"),
    ("lat", "double"),
    ("lon", "double"),
    ("sunrise", "string"),
    ("sunset", "string"),
    ("avg_daily_temp", "double"),
    ("avg_daily_humidity", "bigint"),
    ("daily_uv", "double"),
    ("condition", "string"),
    ("hourly_temp", "double"),
    ("hourly_humidity", "bigint"),
    ("updated_at", "timestamp"),
]
SILVER_NAMES = [name for name, _ in SILVER_COLUMNS]
SILVER_DDL = ", ".join(f"{name} {dtype}" for name, dtype in SILVER_COLUMNS)
# Place-and-hour key of a silver row.
SILVER_KEY = ["city", "country", "date", "hour"]


def _location(doc: Doc) -> list[Column]:
    return [
        doc.get("location.name", "string").alias("city"),
        doc.get("location.country", "string").alias("country"),
        doc.get("location.lat", "double").alias("lat"),
        doc.get("location.lon", "double").alias("lon"),
    ]


def explode_days(df: DataFrame, payload: str = "payload", keep: tuple[str, ...] = (),
                 strict: bool = False) -> tuple[DataFrame, Doc]:
    """One row per forecast day: ``keep`` columns, ``_doc`` and ``_fd``.

    A missing, null or empty day list gives no row.
    """
    doc = Doc.of(df, payload, strict)
    staged = df.select(*keep, F.col(payload).alias("_doc"))
    out = explode_elements(staged, Doc.of(staged, "_doc", strict).array("forecast.forecastday"), "_di", "_fd",
                           *keep, "_doc").drop("_di")
    return out, doc.wrap(F.col("_doc"))


def flatten_days(df: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ("source_file",),
                 strict: bool = False) -> DataFrame:
    """One row per forecast day with its summary values and hour count."""
    days, doc = explode_days(df, payload, keep, strict)
    fd = doc.wrap(F.col("_fd"))
    hours = fd.array("hour")
    return days.select(
        *keep,
        doc.get("location.name", "string").alias("city"),
        doc.get("location.country", "string").alias("country"),
        to_date_text(fd.get("date", "string"), strict).alias("date"),
        fd.get("astro.sunrise", "string").alias("sunrise"),
        fd.get("astro.sunset", "string").alias("sunset"),
        fd.get("day.avgtemp_c", "double").alias("avg_daily_temp"),
        whole_number(fd.get("day.avghumidity", "decimal(38,10)")).alias("avg_daily_humidity"),
        fd.get("day.uv", "double").alias("daily_uv"),
        F.when(hours.isNotNull(), F.size(hours)).cast("int").alias("hours"),
    )


def document_dates(df: DataFrame, payload: str = "payload") -> DataFrame:
    """``date`` of every forecast day of every document; nothing else is read of them."""
    days, doc = explode_days(df, payload)
    return days.select(to_date_text(doc.wrap(F.col("_fd")).get("date", "string")).alias("date"))


def flatten_hours(df: DataFrame, updated_at: Column | None = None, payload: str = "payload",
                  keep: tuple[str, ...] = (), strict: bool = False,
                  hour_fields: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """One typed silver row per hour element of every document.

    ``keep`` columns (lineage such as ``load_ts`` and ``source_file``) come
    first. ``updated_at`` is the merge time; without it the column is left
    out. ``hour_fields`` adds more fields of the hour element (name to path
    and type), for readings silver does not keep. A day without hours gives
    no row.
    """
    days, doc = explode_days(df, payload, keep, strict)
    fd = doc.wrap(F.col("_fd"))
    hours = explode_elements(days, fd.array("hour"), "_hi", "_h", *keep, "_doc", "_fd").drop("_hi")
    h = doc.wrap(F.col("_h"))
    cols = [
        *keep,
        to_date_text(fd.get("date", "string"), strict).alias("date"),
        to_local_hour(h.get("time", "string"), strict).alias("hour"),
        *_location(doc),
        fd.get("astro.sunrise", "string").alias("sunrise"),
        fd.get("astro.sunset", "string").alias("sunset"),
        fd.get("day.avgtemp_c", "double").alias("avg_daily_temp"),
        whole_number(fd.get("day.avghumidity", "decimal(38,10)")).alias("avg_daily_humidity"),
        fd.get("day.uv", "double").alias("daily_uv"),
        h.get("condition.text", "string").alias("condition"),
        h.get("temp_c", "double").alias("hourly_temp"),
        whole_number(h.get("humidity", "decimal(38,10)")).alias("hourly_humidity"),
    ]
    for name, (path, dtype) in (hour_fields or {}).items():
        cols.append(h.get(path, dtype).alias(name))
    if updated_at is not None:
        cols.append(updated_at.cast("timestamp").alias("updated_at"))
    return hours.select(*cols)


def empty_silver(spark) -> DataFrame:
    """Zero rows with the 15 silver columns, typed as the flatten types them."""
    return spark.createDataFrame([], SILVER_DDL)
