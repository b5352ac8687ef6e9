"""History requests and the fetch log: plans, outcomes, validation, monitoring.

The fetch log has one row per HTTP attempt; a request has one or more
attempts, and some log rows were shipped twice. Copies are identical, so
jobs whose figures count rows first keep one row per ``response_id`` (one
shuffle, partial aggregation on the map side); jobs whose figures ignore
copies (minimum, maximum, distinct attempts) aggregate the log directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.json_docs import parse_whole
from stratus.functions.time import days_between, local_date


def distinct_responses(log: DataFrame) -> DataFrame:
    """One row per response_id."""
    return log.dropDuplicates(["response_id"])


def body_document(body: Column) -> Column:
    """The body parsed as JSON, or NULL when it is not a single JSON object.

    Truncated text and text after the object make it NULL.
    """
    v = parse_whole(body)
    return F.when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), v)


def has_day_list(doc: Column) -> Column:
    """``forecast.forecastday`` is a JSON array (possibly empty)."""
    return F.coalesce(F.try_variant_get(doc, "$.forecast.forecastday", "array<variant>").isNotNull(), F.lit(False))


def plan_requests(locations: DataFrame, start, end) -> DataFrame:
    """One request per active location and date in ``[start, end]``, query text as stored."""
    days = F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    return (locations.where(F.col("active"))
            .select("location_id", F.explode(days).alias("target_date"), "query"))


def request_outcomes(log: DataFrame) -> DataFrame:
    """Per request: attempts, status of the highest attempt, success and time span.

    A request succeeded when its highest attempt answered 200 with a JSON
    object whose ``forecast.forecastday`` is an array. Every figure ignores
    repeated log rows (distinct attempts, extremes, the highest attempt's
    status), so the log is aggregated without a separate de-duplication.
    """
    rows = log
    ok = (F.col("status_code") == 200) & has_day_list(body_document(F.col("body")))
    final = F.max_by(F.struct(F.col("status_code").alias("status"), F.coalesce(ok, F.lit(False)).alias("ok")),
                     F.col("attempt"))
    return (rows.groupBy("request_id")
            .agg(F.first("location_id").alias("location_id"), F.first("target_date").alias("target_date"),
                 F.countDistinct("attempt").cast("int").alias("attempts"), final.alias("_final"),
                 F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
            .select("request_id", "location_id", "target_date", "attempts",
                    F.col("_final.status").alias("final_status"), F.col("_final.ok").alias("succeeded"),
                    "first_fetch", "last_fetch"))


def validate_responses(log: DataFrame) -> DataFrame:
    """Each response accepted or rejected, with the first failing reason.

    Reasons in order: ``timeout``, ``http_<code>``, ``invalid_json``,
    ``bad_shape`` (no non-empty ``location.name`` text or no day array),
    else ``ok``. Every log column is kept, ``accepted`` and ``reason`` are added.
    """
    rows = distinct_responses(log)
    doc = body_document(F.col("body"))
    name = F.try_variant_get(doc, "$.location.name", "variant")
    name_ok = (F.schema_of_variant(name) == "STRING") & (F.try_variant_get(name, "$", "string") != "")
    reason = (
        F.when(F.col("status_code").isNull(), F.lit("timeout"))
        .when(F.col("status_code") != 200, F.concat(F.lit("http_"), F.col("status_code").cast("string")))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(~F.coalesce(name_ok, F.lit(False)) | ~has_day_list(doc), F.lit("bad_shape"))
        .otherwise(F.lit("ok"))
    )
    return rows.withColumn("reason", reason).withColumn("accepted", F.col("reason") == "ok")


def latest_successful_documents(log: DataFrame) -> DataFrame:
    """Per (location, target date) the document of the latest request, when it succeeded.

    The latest request has the greatest first-attempt fetch time, ties to the
    greater request id. Returns ``file_date, location_id, request_id, body,
    city, country``. Repeated log rows change none of the figures.
    """
    rows = log
    first_try = F.min(F.when(F.col("attempt") == 1, F.col("fetched_at")))
    final = F.max_by(F.struct("status_code", "body"), F.col("attempt"))
    per_request = rows.groupBy("request_id").agg(
        F.first("location_id").alias("location_id"), F.first("target_date").alias("target_date"),
        first_try.alias("_t1"), final.alias("_final"))
    latest = F.max_by(F.struct("request_id", "_final"), F.struct("_t1", "request_id"))
    per_day = per_request.groupBy("location_id", "target_date").agg(latest.alias("_l"))
    doc = body_document(F.col("_l._final.body"))
    ok = (F.col("_l._final.status_code") == 200) & has_day_list(doc)
    return per_day.where(F.coalesce(ok, F.lit(False))).select(
        F.col("target_date").alias("file_date"), "location_id", F.col("_l.request_id").alias("request_id"),
        F.col("_l._final.body").alias("body"),
        F.try_variant_get(doc, "$.location.name", "string").alias("city"),
        F.try_variant_get(doc, "$.location.country", "string").alias("country"))


def error_summary(log: DataFrame) -> DataFrame:
    """Attempts per UTC fetch date and status text (``timeout`` for none)."""
    rows = distinct_responses(log)
    status = F.coalesce(F.col("status_code").cast("string"), F.lit("timeout"))
    return (rows.select(local_date(F.col("fetched_at"), "UTC").alias("fetch_date"), status.alias("status"))
            .groupBy("fetch_date", "status").agg(F.count(F.lit(1)).alias("attempts")))


def latency_stats(log: DataFrame) -> DataFrame:
    """Per UTC fetch date: attempts and nearest-rank p50, p95 and max of elapsed ms.

    The nearest-rank percentile is the smallest value with at least q of the
    day's values at or below it: position ``ceil(q * n)`` in sorted order.
    ``percentile_disc`` computes exactly that, per day, on the executors.
    """
    rows = distinct_responses(log).select(local_date(F.col("fetched_at"), "UTC").alias("fetch_date"), "elapsed_ms")
    return rows.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY elapsed_ms)").cast("int").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY elapsed_ms)").cast("int").alias("p95_ms"),
        F.max("elapsed_ms").cast("int").alias("max_ms"))


def timeliness(log: DataFrame, zone: str = "+07:00") -> DataFrame:
    """Per request: first fetch, its date in the schedule's zone, and days after the target."""
    rows = log
    per_request = rows.groupBy("request_id").agg(
        F.first("location_id").alias("location_id"), F.first("target_date").alias("target_date"),
        F.min("fetched_at").alias("first_fetch"))
    run_date = local_date(F.col("first_fetch"), zone)
    return per_request.select("request_id", "location_id", "target_date", "first_fetch",
                              run_date.alias("run_date"),
                              days_between(run_date, F.col("target_date")).alias("lag_days"))


def resolution_mismatch(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Successful responses whose returned place differs from the configured one."""
    rows = distinct_responses(log).where(F.col("status_code") == 200)
    doc = body_document(F.col("body"))
    got = rows.where(doc.isNotNull()).select(
        "response_id", "location_id",
        F.try_variant_get(doc, "$.location.name", "string").alias("returned_name"),
        F.try_variant_get(doc, "$.location.country", "string").alias("returned_country"))
    conf = locations.select("location_id", F.col("name").alias("expected_name"),
                            F.col("country").alias("expected_country"))
    joined = got.join(conf, "location_id", "left")
    differs = (~F.col("expected_name").eqNullSafe(F.col("returned_name"))
               | ~F.col("expected_country").eqNullSafe(F.col("returned_country")))
    return joined.where(differs).select("response_id", "location_id", "expected_name", "expected_country",
                                        "returned_name", "returned_country")
