"""Request planning and fetch-log jobs: outcomes, validation and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import locations as loc
from stratus.operators import requests as req
from stratus.operators.forecasts import refetch_requests
from stratus.sources import landing
from stratus.sources.fetch import extract_day
from stratus.sources.recorded import fetch_recorded
from stratus.sources.tables import BRONZE, LANDED, LOCATIONS, RESPONSES, SILVER, read_table
from stratus.session import new_run_folder


def _log(spark, tables):
    return read_table(spark, tables, RESPONSES)


def request_plan(spark: SparkSession, tables: str, start="2024-12-01", end="2024-12-31") -> DataFrame:
    """One history request per active location and date in the range."""
    return req.plan_requests(read_table(spark, tables, LOCATIONS), start, end)


REQUEST_PLAN_SQL = """
SELECT location_id, unnest(generate_series(DATE '2024-12-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS target_date,
       query
FROM weather_locations WHERE active
"""

# One row per response_id of the fetch log.
_RESPONSES_SQL = "(SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1)"
# The body is one JSON object whose forecast.forecastday is an array.
_BODY_OK_SQL = ("(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
                "AND coalesce(json_type(body, '$.forecast.forecastday') = 'ARRAY', false) ELSE false END)")


def fetch_timeliness(spark: SparkSession, tables: str, zone: str = "+07:00") -> DataFrame:
    """Per request: first fetch, its date in the schedule's zone, and days late."""
    return req.timeliness(_log(spark, tables), zone)


FETCH_TIMELINESS_SQL = f"""
SELECT request_id, any_value(location_id) AS location_id, any_value(target_date) AS target_date,
       min(fetched_at) AS first_fetch,
       CAST(timezone('UTC', min(fetched_at)) + INTERVAL 7 HOUR AS DATE) AS run_date,
       (CAST(timezone('UTC', min(fetched_at)) + INTERVAL 7 HOUR AS DATE) - any_value(target_date))::INT AS lag_days
FROM {_RESPONSES_SQL} GROUP BY request_id
"""


def request_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Per request: attempts, final status, success and time span."""
    return req.request_outcomes(_log(spark, tables))


REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, any_value(location_id) AS location_id, any_value(target_date) AS target_date,
       count(DISTINCT attempt)::INT AS attempts, arg_max_null(status_code, attempt) AS final_status,
       coalesce(arg_max_null(status_code = 200 AND {_BODY_OK_SQL}, attempt), false) AS succeeded,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM {_RESPONSES_SQL} GROUP BY request_id
"""


def response_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Each response accepted or rejected, with a reason.

    The whole responses are written apart in one pass, as Parquet under a
    fresh folder (``accepted=true/`` and ``accepted=false/``), the accepted
    ones being what may be landed.
    """
    folder = new_run_folder(spark, "response_validation")
    responses = req.validate_responses(_log(spark, tables))
    responses.write.partitionBy("accepted").parquet(folder)
    return spark.read.schema(responses.schema).parquet(folder).select(
        "response_id", "request_id", "status_code", "accepted", "reason")


RESPONSE_VALIDATION_SQL = f"""
SELECT response_id, request_id, status_code, reason = 'ok' AS accepted, reason FROM (
  SELECT response_id, request_id, status_code,
    CASE WHEN status_code IS NULL THEN 'timeout'
         WHEN status_code <> 200 THEN 'http_' || status_code
         WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'invalid_json'
         WHEN coalesce(json_type(body, '$.location.name') = 'VARCHAR', false)
              AND coalesce(body ->> '$.location.name' <> '', false)
              AND coalesce(json_type(body, '$.forecast.forecastday') = 'ARRAY', false) THEN 'ok'
         ELSE 'bad_shape' END AS reason
  FROM {_RESPONSES_SQL})
"""


def api_error_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Fetch attempts per UTC day and status."""
    return req.error_summary(_log(spark, tables))


API_ERROR_SUMMARY_SQL = f"""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, coalesce(CAST(status_code AS VARCHAR), 'timeout') AS status,
       count(*) AS attempts
FROM {_RESPONSES_SQL} GROUP BY ALL
"""


def fetch_latency_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day: attempts and nearest-rank p50, p95 and max of elapsed ms."""
    return req.latency_stats(_log(spark, tables))


FETCH_LATENCY_STATS_SQL = f"""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS attempts,
       quantile_disc(elapsed_ms, 0.5)::INT AS p50_ms, quantile_disc(elapsed_ms, 0.95)::INT AS p95_ms,
       max(elapsed_ms)::INT AS max_ms
FROM {_RESPONSES_SQL} GROUP BY ALL
"""


def resolution_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Successful fetches that returned another place than the configured one."""
    return req.resolution_mismatch(_log(spark, tables), read_table(spark, tables, LOCATIONS))


RESOLUTION_MISMATCH_SQL = f"""
WITH ok AS (SELECT response_id, location_id, CASE WHEN json_valid(body) THEN body END AS doc
            FROM {_RESPONSES_SQL} WHERE status_code = 200),
r AS (SELECT response_id, location_id, doc ->> '$.location.name' AS returned_name,
             doc ->> '$.location.country' AS returned_country
      FROM ok WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT')
SELECT r.response_id, r.location_id, l.name AS expected_name, l.country AS expected_country,
       r.returned_name, r.returned_country
FROM r LEFT JOIN weather_locations l USING (location_id)
WHERE l.name IS DISTINCT FROM r.returned_name OR l.country IS DISTINCT FROM r.returned_country
"""


def stale_locations(spark: SparkSession, tables: str, as_of="2024-09-30") -> DataFrame:
    """Active locations whose place has no data in the 14 days before ``as_of``."""
    return loc.stale_locations(read_table(spark, tables, LOCATIONS), read_table(spark, tables, SILVER), as_of)


STALE_LOCATIONS_SQL = """
WITH last AS (SELECT city, country, max(date) AS last_date FROM silver_hourly
              WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT l.location_id, l.name, l.country, last.last_date, (DATE '2024-09-30' - last.last_date)::INT AS days_since
FROM weather_locations l LEFT JOIN last ON last.city = l.name AND last.country = l.country
WHERE l.active AND (last.last_date IS NULL OR last.last_date < DATE '2024-09-30' - INTERVAL 14 DAY)
"""


def backfill_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests for the days missing inside each active location's silver history."""
    return loc.backfill_requests(read_table(spark, tables, LOCATIONS), read_table(spark, tables, SILVER))


BACKFILL_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT city, country, date FROM silver_hourly
           WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL),
span AS (SELECT city, country, min(date) AS lo, max(date) AS hi FROM r GROUP BY ALL),
d AS (SELECT city, country, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
m AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.city = d.city AND r.country = d.country
                                        AND r.date = d.date))
SELECT l.location_id, l.query, m.date AS target_date
FROM weather_locations l JOIN m ON m.city = l.name AND m.country = l.country WHERE l.active
"""


def query_alias_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Configured locations grouped into the same place by transitive links."""
    return loc.alias_groups(read_table(spark, tables, LOCATIONS))


QUERY_ALIAS_GROUPS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT location_id, 'p' || chr(0) || name || chr(0) || country AS key FROM weather_locations
  UNION ALL SELECT location_id, 'q' || chr(0) || lower(trim(regexp_replace(query, '\s+', ' ', 'g')))
            FROM weather_locations
  UNION ALL SELECT location_id, 'c' || chr(0) || printf('%.2f,%.2f', round(lat, 2), round(lon, 2))
            FROM weather_locations WHERE lat IS NOT NULL AND lon IS NOT NULL),
e AS (SELECT DISTINCT a.location_id AS a, b.location_id AS b FROM k a JOIN k b USING (key)),
cc(location_id, label) AS (
  SELECT location_id, location_id FROM weather_locations
  UNION SELECT e.b, cc.label FROM cc JOIN e ON e.a = cc.location_id),
g AS (SELECT location_id, min(label) AS group_id FROM cc GROUP BY location_id)
SELECT location_id, group_id, count(*) OVER (PARTITION BY group_id)::INT AS group_size FROM g
"""


def land_fetched_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Land each location-day's latest successful document into its date folder.

    Writes JSON lines under ``date=YYYY-MM-DD`` of a fresh landing root and
    returns one row per landed document.
    """
    docs = req.latest_successful_documents(_log(spark, tables)).checkpoint(eager=True)
    root = new_run_folder(spark, "land_fetched_responses") + "/weather/raw"
    landing.write_documents(docs, root)
    return docs.select("file_date", "location_id", "request_id", "city", "country")


LAND_FETCHED_RESPONSES_SQL = f"""
WITH r AS {_RESPONSES_SQL},
per_request AS (
  SELECT request_id, any_value(location_id) AS location_id, any_value(target_date) AS target_date,
         min(fetched_at) FILTER (WHERE attempt = 1) AS t1,
         arg_max_null(status_code, attempt) AS status, arg_max_null(body, attempt) AS body
  FROM r GROUP BY request_id),
latest AS (SELECT * FROM per_request
           QUALIFY row_number() OVER (PARTITION BY location_id, target_date
                                      ORDER BY t1 DESC NULLS LAST, request_id DESC) = 1)
SELECT target_date AS file_date, location_id, request_id,
       body ->> '$.location.name' AS city, body ->> '$.location.country' AS country
FROM latest WHERE status = 200 AND {_BODY_OK_SQL.replace('body', 'latest.body')}
"""


def pipeline_latency(spark: SparkSession, tables: str, load_zone: str = "+07:00") -> DataFrame:
    """Per place and date in silver: when it was fetched, loaded and merged, and the hours in between."""
    from stratus.operators.bronze_audit import pipeline_latency as latency
    return latency(_log(spark, tables), read_table(spark, tables, BRONZE),
                   read_table(spark, tables, SILVER), load_zone)


PIPELINE_LATENCY_SQL = f"""
WITH r AS {_RESPONSES_SQL},
f AS (SELECT body ->> '$.location.name' AS city, body ->> '$.location.country' AS country, target_date AS date,
             min(fetched_at) AS fetched_at
      FROM r WHERE status_code = 200 AND {_BODY_OK_SQL} GROUP BY ALL),
b AS (SELECT b.payload.location.name AS city, b.payload.location.country AS country,
             try_cast(fd.date AS DATE) AS date, min(b.load_ts) AS load_ts
      FROM bronze_payloads b, unnest(b.payload.forecast.forecastday) AS t(fd) GROUP BY ALL),
s AS (SELECT city, country, date, min(updated_at) AS merged_at FROM silver_hourly
      WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT s.city, s.country, s.date, f.fetched_at, (b.load_ts - INTERVAL 7 HOUR) AT TIME ZONE 'UTC' AS loaded_at,
       s.merged_at, (epoch_us(s.merged_at) - epoch_us(f.fetched_at)) / 3600000000.0 AS fetch_to_merge_hours
FROM s LEFT JOIN f ON f.city = s.city AND f.country = s.country AND f.date = s.date
       LEFT JOIN b ON b.city = s.city AND b.country = s.country AND b.date = s.date
"""


def coordinate_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Places whose coordinates differ between configured locations, documents and silver."""
    return loc.coordinate_conflicts(read_table(spark, tables, LOCATIONS), read_table(spark, tables, BRONZE),
                                    read_table(spark, tables, SILVER))


COORDINATE_CONFLICTS_SQL = """
WITH p AS (
  SELECT name AS city, country, 'config' AS source, lat, lon FROM weather_locations
  UNION ALL SELECT payload.location.name, payload.location.country, 'document', payload.location.lat,
                   payload.location.lon FROM bronze_payloads
  UNION ALL SELECT city, country, 'silver', lat, lon FROM silver_hourly),
k AS (SELECT * FROM p WHERE city IS NOT NULL AND country IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
bad AS (SELECT city, country FROM k GROUP BY ALL HAVING count(DISTINCT (lat, lon)) > 1)
SELECT k.city, k.country, k.source, k.lat, k.lon, count(*) AS rows
FROM k JOIN bad USING (city, country) GROUP BY ALL
"""


def history_fetch(spark: SparkSession, tables: str, start="2024-12-01", end="2024-12-07") -> DataFrame:
    """Attempt log of fetching every active location for each date, answered from the recorded responses."""
    return fetch_recorded(request_plan(spark, tables, start, end), _log(spark, tables)).drop("response_id", "request_id")


def daily_extraction(spark: SparkSession, tables: str, run_at="2024-12-14 23:30:00", zone: str = "Asia/Bangkok") -> DataFrame:
    """A scheduled run over recorded responses: fetch its date for every active location, land the documents, return the manifest."""
    root = new_run_folder(spark, "daily_extraction") + "/weather/raw"
    return extract_day(read_table(spark, tables, LOCATIONS), run_at, zone, root, lambda r: fetch_recorded(r, _log(spark, tables)))


def refetch_unfinished_days(spark: SparkSession, tables: str) -> DataFrame:
    """Requests for days that were fetched before they were over, so that their last hours are forecasts."""
    return refetch_requests(read_table(spark, tables, LANDED), read_table(spark, tables, LOCATIONS))
