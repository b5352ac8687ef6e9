"""Inspection and audit of bronze documents against silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.casts import to_date_text
from stratus.functions.paths import folder_date
from stratus.operators.flatten import flatten_days, flatten_hours
from stratus.operators.payload import Doc


def inspect(bronze: DataFrame, payload: str = "payload") -> DataFrame:
    """Per bronze row: place, day and hour counts, first date and lineage."""
    doc = Doc.of(bronze, payload)
    days = doc.array("forecast.forecastday")
    first = doc.wrap(F.get(days, 0))
    hour_counts = F.transform(days, lambda fd: F.coalesce(F.size(doc.wrap(fd).array("hour")), F.lit(0)))
    total_hours = F.aggregate(hour_counts, F.lit(0), lambda acc, n: acc + F.greatest(n, F.lit(0)))
    return bronze.select(
        doc.get("location.name", "string").alias("city"),
        doc.get("location.country", "string").alias("country"),
        doc.get("location.lat", "double").alias("lat"),
        doc.get("location.lon", "double").alias("lon"),
        F.when(days.isNotNull(), F.size(days)).cast("int").alias("days"),
        F.when(days.isNotNull(), total_hours).cast("int").alias("hours"),
        to_date_text(first.get("date", "string")).alias("first_date"),
        "source_file",
        "load_ts",
    )


def lineage(bronze: DataFrame) -> DataFrame:
    """Per source file: target date, rows, distinct loads, first and last load."""
    return bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("load_ts").alias("loads"),
        F.min("load_ts").alias("first_load"),
        F.max("load_ts").alias("last_load"),
    ).select("source_file", folder_date(F.col("source_file")).alias("file_date"),
             "rows", "loads", "first_load", "last_load")


def duplicate_documents(bronze: DataFrame, payload: str = "payload") -> DataFrame:
    """Places and first dates held by more than one bronze row, with distinct versions.

    A version is a whole non-null payload; two versions are equal only when
    every nested field is. They are compared by digests of their JSON text, which
    tells a NULL from an empty list and keeps each NULL in its place.
    """
    doc = Doc.of(bronze, payload)
    first = doc.wrap(F.get(doc.array("forecast.forecastday"), 0))
    whole = F.to_json(F.col(payload), {"ignoreNullFields": "false"})
    ident = bronze.select(
        doc.get("location.name", "string").alias("city"),
        doc.get("location.country", "string").alias("country"),
        to_date_text(first.get("date", "string")).alias("first_date"),
        "source_file",
        F.sha2(whole, 256).alias("_version"),
    )
    return (ident.groupBy("city", "country", "first_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files"),
                 F.countDistinct("_version").alias("versions"))
            .where(F.col("rows") > 1))


def load_runs(bronze: DataFrame, payload: str = "payload") -> DataFrame:
    """Per load run (``load_ts``): files, documents, places, empty documents and dates covered."""
    doc = Doc.of(bronze, payload)
    days = doc.array("forecast.forecastday")
    first = doc.wrap(F.get(days, 0))
    city = doc.get("location.name", "string")
    country = doc.get("location.country", "string")
    rows = bronze.select(
        "load_ts", "source_file",
        F.when(city.isNotNull() & country.isNotNull(), F.struct(city.alias("c"), country.alias("k"))).alias("_place"),
        F.coalesce(F.size(days) <= 0, F.lit(True)).alias("_empty"),
        to_date_text(first.get("date", "string")).alias("_first"))
    return rows.groupBy("load_ts").agg(
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("_place").alias("places"),
        F.sum(F.col("_empty").cast("bigint")).alias("empty_documents"),
        F.min("_first").alias("first_date"),
        F.max("_first").alias("last_date"))


def daily_precipitation(bronze: DataFrame) -> DataFrame:
    """Per place and day: hours, total and wet hours of precipitation, strongest wind.

    Precipitation and wind are kept in bronze only. Each place-hour counts
    once, with the reading of its earliest load (then smallest source file),
    the rule silver uses.
    """
    from stratus.operators.merge import keep_first_per_key

    key = ["city", "country", "date", "hour"]
    rows = flatten_hours(bronze, keep=("load_ts", "source_file"),
                         hour_fields={"precip_mm": ("precip_mm", "double"), "wind_kph": ("wind_kph", "double")})
    rows = rows.where(F.col("city").isNotNull() & F.col("country").isNotNull()
                      & F.col("date").isNotNull() & F.col("hour").isNotNull())
    hourly = keep_first_per_key(rows, key, ["load_ts", "source_file"], [*key, "precip_mm", "wind_kph"])
    return hourly.groupBy("city", "country", "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("precip_mm").alias("precip_mm"),
        F.sum((F.col("precip_mm") > 0).cast("bigint")).alias("wet_hours"),
        F.max("wind_kph").alias("max_wind_kph"))


def condition_codes(bronze: DataFrame) -> DataFrame:
    """Per numeric condition code: hours, distinct normalised texts, and the most frequent text.

    A code named by more than one text (after trimming and lower-casing)
    is not consistent; such hours are labelled differently for the same
    weather.
    """
    from stratus.functions.text import normalize_condition

    rows = flatten_hours(bronze, hour_fields={"code": ("condition.code", "int")}).where(F.col("code").isNotNull())
    texts = rows.select("code", normalize_condition(F.col("condition")).alias("text"))
    per_text = texts.groupBy("code", "text").agg(F.count(F.lit(1)).alias("_n"))
    ranked = F.when(F.col("text").isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col("text").alias("t")))
    return per_text.groupBy("code").agg(
        F.sum("_n").alias("hours"), F.count("text").alias("texts"), F.min(ranked).alias("_top")).select(
        "code", "hours", "texts", F.col("_top.t").alias("top_text"), (F.col("texts") == 1).alias("consistent"))


def ignored_late_corrections(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Incoming hourly temperatures that differ from every value silver holds for the key.

    These are corrections the insert-only merge drops. ``silver_temp`` is the
    smallest silver value of the key.
    """
    key = ["city", "country", "date", "hour"]
    incoming = (flatten_hours(bronze, keep=("source_file",))
                .where(F.col("city").isNotNull() & F.col("country").isNotNull()
                       & F.col("date").isNotNull() & F.col("hour").isNotNull()
                       & F.col("hourly_temp").isNotNull())
                .select(*key, "source_file", F.col("hourly_temp").alias("incoming_temp"))
                .distinct())
    known = (F.col("city").isNotNull() & F.col("country").isNotNull()
             & F.col("date").isNotNull() & F.col("hour").isNotNull())
    held = silver.where(known).select(*key, F.col("hourly_temp").alias("_held")).distinct()
    # A key has few distinct temperatures however often it repeats, so the join
    # stays near the size of its input, and grouping needs no further shuffle.
    seen = F.coalesce(F.col("_held") == F.col("incoming_temp"), F.lit(False))
    # Spark judges exploded hours by the size of their files, many times too small, and would broadcast them all.
    return (incoming.join(held.hint("merge"), key).groupBy(*key, "source_file", "incoming_temp")
            .agg(F.min("_held").alias("silver_temp"), F.max(seen).alias("_seen"))
            .where(~F.col("_seen")).drop("_seen"))


def reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per place and day: hours the documents carry, hours silver holds, and the gap.

    Both sides are reduced to distinct (place, day, hour) with a side flag
    and unioned; two aggregations then count each side and the hours only
    bronze has. No join, one scan of each table.
    """
    key = ["city", "country", "date"]
    known = (F.col("city").isNotNull() & F.col("country").isNotNull()
             & F.col("date").isNotNull() & F.col("hour").isNotNull())
    b = flatten_hours(bronze).where(known).select(*key, "hour", F.lit(True).alias("_b"), F.lit(False).alias("_s"))
    s = silver.where(known).select(*key, "hour", F.lit(False).alias("_b"), F.lit(True).alias("_s"))
    per_hour = b.unionByName(s).groupBy(*key, "hour").agg(F.max("_b").alias("_b"), F.max("_s").alias("_s"))
    per_day = per_hour.groupBy(*key).agg(
        F.sum(F.col("_b").cast("int")).cast("int").alias("bronze_hours"),
        F.sum(F.col("_s").cast("int")).cast("int").alias("silver_hours"),
        F.sum((F.col("_b") & ~F.col("_s")).cast("int")).cast("int").alias("missing_in_silver"))
    return per_day.where(F.col("bronze_hours") > 0)


def pipeline_latency(log: DataFrame, bronze: DataFrame, silver: DataFrame, load_zone: str) -> DataFrame:
    """Per place and data date: first successful fetch, first bronze load, first silver merge.

    The place of a fetch is the one its document names. Bronze load times
    are wall clock of ``load_zone`` and are turned into instants.
    ``fetch_to_merge_hours`` is the time from the first successful fetch to
    the first merge; NULL when either is missing. One row per place and date
    that silver holds; each side is reduced to one row per key before the
    joins.
    """
    from stratus.functions.time import wall_clock_instant
    from stratus.operators.requests import body_document, distinct_responses, has_day_list

    key = ["city", "country", "date"]
    known = F.col("city").isNotNull() & F.col("country").isNotNull() & F.col("date").isNotNull()
    responses = distinct_responses(log).where(F.col("status_code") == 200)
    doc = body_document(F.col("body"))
    fetched = (responses.where(F.coalesce(has_day_list(doc), F.lit(False)))
               .select(F.try_variant_get(doc, "$.location.name", "string").alias("city"),
                       F.try_variant_get(doc, "$.location.country", "string").alias("country"),
                       F.col("target_date").alias("date"), "fetched_at")
               .where(known).groupBy(*key).agg(F.min("fetched_at").alias("fetched_at")))
    loaded = (flatten_days(bronze, keep=("load_ts",)).where(known)
              .groupBy(*key).agg(F.min("load_ts").alias("_load"))
              .select(*key, wall_clock_instant(F.col("_load"), load_zone).alias("loaded_at")))
    merged = silver.where(known).groupBy(*key).agg(F.min("updated_at").alias("merged_at"))
    out = merged.join(fetched, key, "left").join(loaded, key, "left")
    hours = (F.unix_micros("merged_at") - F.unix_micros("fetched_at")) / F.lit(3600 * 1000000)
    return out.select(*key, "fetched_at", "loaded_at", "merged_at", hours.alias("fetch_to_merge_hours"))
