"""Bronze and silver jobs: inspection, flatten, merges, rebuild and audits.

The merge jobs write: they create a lake in a fresh folder under the shared
checkpoint folder, append what they insert to its silver table, and return
the inserted rows. The silver the merge checks against is the given silver
table together with the lake's own silver, so a replay inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.functions.casts import as_utc_timestamp
from stratus.operators import bronze_audit
from stratus.operators.flatten import flatten_days as _flatten_days
from stratus.operators.flatten import flatten_hours
from stratus.operators.merge import reference_new_rows
from stratus.sources import silver as silver_jobs
from stratus.sources.tables import BRONZE, SILVER, Lake, read_table

# Merge time used by the silver jobs unless given.
MERGE_AS_OF = "2024-12-02 18:00:00"


def _bronze(spark, tables):
    return read_table(spark, tables, BRONZE)


def _silver(spark, tables):
    return read_table(spark, tables, SILVER)


def bronze_inspection(spark: SparkSession, tables: str) -> DataFrame:
    """Each bronze document's place, day and hour counts and lineage."""
    return bronze_audit.inspect(_bronze(spark, tables))


BRONZE_INSPECTION_SQL = """
SELECT payload.location.name AS city, payload.location.country AS country,
       payload.location.lat AS lat, payload.location.lon AS lon,
       len(payload.forecast.forecastday)::INT AS days,
       CASE WHEN payload.forecast.forecastday IS NULL THEN NULL
            ELSE coalesce(list_sum(list_transform(payload.forecast.forecastday, lambda x: coalesce(len(x.hour), 0))), 0)
       END::INT AS hours,
       try_cast(payload.forecast.forecastday[1].date AS DATE) AS first_date,
       source_file, load_ts
FROM bronze_payloads
"""


def bronze_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Per source file: target date, rows, loads, first and last load."""
    return bronze_audit.lineage(_bronze(spark, tables))


BRONZE_LINEAGE_SQL = """
SELECT source_file, try_cast(regexp_extract(source_file, 'date=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
       count(*) AS rows, count(DISTINCT load_ts) AS loads, min(load_ts) AS first_load, max(load_ts) AS last_load
FROM bronze_payloads GROUP BY source_file
"""


def flatten_days(spark: SparkSession, tables: str) -> DataFrame:
    """One row per forecast day of every bronze document."""
    return _flatten_days(_bronze(spark, tables))


FLATTEN_DAYS_SQL = """
SELECT b.source_file, b.payload.location.name AS city, b.payload.location.country AS country,
       try_cast(fd.date AS DATE) AS date, fd.astro.sunrise AS sunrise, fd.astro.sunset AS sunset,
       fd.day.avgtemp_c AS avg_daily_temp, round(fd.day.avghumidity)::BIGINT AS avg_daily_humidity,
       fd.day.uv AS daily_uv, len(fd.hour)::INT AS hours
FROM bronze_payloads b, unnest(b.payload.forecast.forecastday) AS t(fd)
"""

# Hourly rows of every bronze document, with lineage; shared by the SQL below.
_FLAT_HOURS_SQL = """
SELECT b.load_ts, b.source_file,
       try_cast(fd.date AS DATE) AS date, try_cast(h.time AS TIMESTAMP) AS hour,
       b.payload.location.name AS city, b.payload.location.country AS country,
       b.payload.location.lat AS lat, b.payload.location.lon AS lon,
       fd.astro.sunrise AS sunrise, fd.astro.sunset AS sunset,
       fd.day.avgtemp_c AS avg_daily_temp, round(fd.day.avghumidity)::BIGINT AS avg_daily_humidity,
       fd.day.uv AS daily_uv, h.condition.text AS condition, h.temp_c AS hourly_temp,
       round(h.humidity)::BIGINT AS hourly_humidity,
       TIMESTAMPTZ '2024-12-02 18:00:00+00' AS updated_at
FROM bronze_payloads b, unnest(b.payload.forecast.forecastday) AS t(fd), unnest(fd.hour) AS u(h)
"""
_SILVER_COLS_SQL = ("date, hour, city, country, lat, lon, sunrise, sunset, avg_daily_temp, avg_daily_humidity, "
                    "daily_uv, condition, hourly_temp, hourly_humidity, updated_at")
_FIRST_PER_KEY_SQL = (
    "row_number() OVER (PARTITION BY city, country, date, hour ORDER BY load_ts, source_file, "
    "date NULLS FIRST, hour NULLS FIRST, city NULLS FIRST, country NULLS FIRST, lat NULLS FIRST, "
    "lon NULLS FIRST, sunrise NULLS FIRST, sunset NULLS FIRST, avg_daily_temp NULLS FIRST, "
    "avg_daily_humidity NULLS FIRST, daily_uv NULLS FIRST, condition NULLS FIRST, hourly_temp NULLS FIRST, "
    "hourly_humidity NULLS FIRST)")


def silver_flatten(spark: SparkSession, tables: str, as_of=MERGE_AS_OF) -> DataFrame:
    """Typed hourly silver rows of every bronze document, without merging."""
    return flatten_hours(_bronze(spark, tables), updated_at=as_utc_timestamp(as_of))


SILVER_FLATTEN_SQL = f"SELECT {_SILVER_COLS_SQL} FROM ({_FLAT_HOURS_SQL})"


def merge_reference_semantics(spark: SparkSession, tables: str, as_of=MERGE_AS_OF) -> DataFrame:
    """The single-city merge: ``(date, hour)`` key, plain equality, no de-duplication.

    Computes what that merge inserts into the given silver; nothing is written.
    """
    rows = flatten_hours(_bronze(spark, tables), updated_at=as_utc_timestamp(as_of))
    return reference_new_rows(_silver(spark, tables), rows)


MERGE_REFERENCE_SEMANTICS_SQL = f"""
SELECT {_SILVER_COLS_SQL} FROM ({_FLAT_HOURS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM silver_hourly s WHERE s.date = c.date AND s.hour = c.hour)
"""


def silver_merge(spark: SparkSession, tables: str, as_of=MERGE_AS_OF) -> DataFrame:
    """Insert bronze's new place-hour rows into silver; returns the inserted rows."""
    lake = Lake.for_run(spark, "silver_merge")
    target = _silver(spark, tables).unionByName(lake.read_silver())
    return silver_jobs.merge(lake, as_of, _bronze(spark, tables), target=target)


SILVER_MERGE_SQL = f"""
WITH c AS ({_FLAT_HOURS_SQL}),
r AS (SELECT *, {_FIRST_PER_KEY_SQL} AS rn FROM c)
SELECT {_SILVER_COLS_SQL} FROM r
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM silver_hourly s
  WHERE s.city IS NOT DISTINCT FROM r.city AND s.country IS NOT DISTINCT FROM r.country
    AND s.date IS NOT DISTINCT FROM r.date AND s.hour IS NOT DISTINCT FROM r.hour)
"""


def silver_rebuild(spark: SparkSession, tables: str, as_of=MERGE_AS_OF) -> DataFrame:
    """Empty silver and rebuild it from all of bronze; returns the rebuilt rows."""
    lake = Lake.for_run(spark, "silver_rebuild")
    rows = silver_jobs.rebuild(lake, as_of, _bronze(spark, tables))
    lake.reset_stream("silver_refresh")
    return rows


SILVER_REBUILD_SQL = f"""
WITH c AS ({_FLAT_HOURS_SQL}),
r AS (SELECT *, {_FIRST_PER_KEY_SQL} AS rn FROM c)
SELECT {_SILVER_COLS_SQL} FROM r WHERE rn = 1
"""


def silver_empty_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Create silver empty, typed by the flatten projection; returns the empty table."""
    lake = Lake.for_run(spark, "silver_empty_schema")
    lake.create_silver(replace=True)
    lake.append_silver(silver_jobs.candidates(MERGE_AS_OF, _bronze(spark, tables)).limit(0))
    return lake.read_silver()


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Places and first dates loaded into bronze more than once."""
    return bronze_audit.duplicate_documents(_bronze(spark, tables))


DUPLICATE_DOCUMENTS_SQL = """
SELECT payload.location.name AS city, payload.location.country AS country,
       try_cast(payload.forecast.forecastday[1].date AS DATE) AS first_date,
       count(*) AS rows, count(DISTINCT source_file) AS files, count(DISTINCT payload) AS versions
FROM bronze_payloads GROUP BY ALL HAVING count(*) > 1
"""


def ignored_late_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Incoming hourly temperatures the insert-only merge drops."""
    return bronze_audit.ignored_late_corrections(_bronze(spark, tables), _silver(spark, tables))


IGNORED_LATE_CORRECTIONS_SQL = f"""
WITH c AS (SELECT DISTINCT city, country, date, hour, source_file, hourly_temp AS incoming_temp
           FROM ({_FLAT_HOURS_SQL})
           WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
             AND hourly_temp IS NOT NULL),
s AS (SELECT city, country, date, hour, min(hourly_temp) AS silver_temp,
             list(hourly_temp) FILTER (WHERE hourly_temp IS NOT NULL) AS temps
      FROM silver_hourly GROUP BY ALL)
SELECT c.city, c.country, c.date, c.hour, c.source_file, c.incoming_temp, s.silver_temp
FROM c JOIN s USING (city, country, date, hour)
WHERE NOT list_contains(coalesce(s.temps, []), c.incoming_temp)
"""


def bronze_silver_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per place and day: hours in bronze documents versus hours in silver."""
    return bronze_audit.reconciliation(_bronze(spark, tables), _silver(spark, tables))


BRONZE_SILVER_RECONCILIATION_SQL = f"""
WITH b AS (SELECT DISTINCT city, country, date, hour FROM ({_FLAT_HOURS_SQL})
           WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL),
s AS (SELECT DISTINCT city, country, date, hour FROM silver_hourly
      WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL),
bs AS (SELECT city, country, date, count(*)::INT AS bronze_hours,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.city = b.city AND s.country = b.country
                                                  AND s.date = b.date AND s.hour = b.hour))::INT AS missing_in_silver
       FROM b GROUP BY ALL),
ss AS (SELECT city, country, date, count(*)::INT AS silver_hours FROM s GROUP BY ALL)
SELECT bs.city, bs.country, bs.date, bs.bronze_hours, coalesce(ss.silver_hours, 0)::INT AS silver_hours,
       bs.missing_in_silver
FROM bs LEFT JOIN ss USING (city, country, date)
"""


def load_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per bronze load run: files, documents, places, empty documents and dates covered."""
    return bronze_audit.load_runs(_bronze(spark, tables))


LOAD_RUN_SUMMARY_SQL = """
SELECT load_ts, count(DISTINCT source_file) AS files, count(*) AS documents,
       count(DISTINCT CASE WHEN payload.location.name IS NOT NULL AND payload.location.country IS NOT NULL
                           THEN {'c': payload.location.name, 'k': payload.location.country} END) AS places,
       count(*) FILTER (WHERE coalesce(len(payload.forecast.forecastday), 0) = 0) AS empty_documents,
       min(try_cast(payload.forecast.forecastday[1].date AS DATE)) AS first_date,
       max(try_cast(payload.forecast.forecastday[1].date AS DATE)) AS last_date
FROM bronze_payloads GROUP BY load_ts
"""


def daily_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    """Per place and day: precipitation total, wet hours and strongest wind, from bronze."""
    return bronze_audit.daily_precipitation(_bronze(spark, tables))


DAILY_PRECIPITATION_SQL = """
WITH c AS (
  SELECT b.load_ts, b.source_file, b.payload.location.name AS city, b.payload.location.country AS country,
         try_cast(fd.date AS DATE) AS date, try_cast(h.time AS TIMESTAMP) AS hour,
         h.precip_mm AS precip_mm, h.wind_kph AS wind_kph
  FROM bronze_payloads b, unnest(b.payload.forecast.forecastday) AS t(fd), unnest(fd.hour) AS u(h)),
k AS (SELECT * FROM c WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY city, country, date, hour
                                 ORDER BY load_ts, source_file, precip_mm NULLS FIRST, wind_kph NULLS FIRST) = 1)
SELECT city, country, date, count(*) AS hours, sum(precip_mm) AS precip_mm,
       count(*) FILTER (WHERE precip_mm > 0) AS wet_hours, max(wind_kph) AS max_wind_kph
FROM k GROUP BY ALL
"""


def condition_code_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Per condition code: hours, distinct condition texts and whether the code has one text."""
    return bronze_audit.condition_codes(_bronze(spark, tables))


CONDITION_CODE_CONSISTENCY_SQL = r"""
WITH h AS (
  SELECT h.condition.code AS code, lower(regexp_replace(h.condition.text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))
         AS text
  FROM bronze_payloads b, unnest(b.payload.forecast.forecastday) AS t(fd), unnest(fd.hour) AS u(h)
  WHERE h.condition.code IS NOT NULL),
c AS (SELECT code, text, count(*) AS n FROM h WHERE text IS NOT NULL GROUP BY ALL),
top AS (SELECT code, text FROM c QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, text) = 1),
agg AS (SELECT code, count(*) AS hours FROM h GROUP BY code),
k AS (SELECT code, count(*) AS texts FROM c GROUP BY code)
SELECT agg.code, agg.hours, coalesce(k.texts, 0) AS texts, top.text AS top_text, coalesce(k.texts, 0) = 1 AS consistent
FROM agg LEFT JOIN k USING (code) LEFT JOIN top USING (code)
"""


def bronze_field_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Field paths that appear or vanish between consecutive bronze load runs."""
    from stratus.operators.fields import drift_between_runs
    return drift_between_runs(_bronze(spark, tables))


BRONZE_FIELD_DRIFT_SQL = r"""
WITH t AS (
  SELECT b.load_ts, regexp_replace(regexp_replace(j.fullkey, '\[\d+\]', '[]', 'g'), '^\$\.?', '') AS path
  FROM bronze_payloads b, json_tree(to_json(b.payload)) AS j
  WHERE j.fullkey <> '$' AND j.type <> 'NULL'),
p AS (SELECT DISTINCT load_ts, path FROM t),
r AS (SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS previous_load_ts
      FROM (SELECT DISTINCT load_ts FROM bronze_payloads)),
r2 AS (SELECT * FROM r WHERE previous_load_ts IS NOT NULL)
SELECT r2.load_ts, r2.previous_load_ts, p.path, 'appeared' AS change
FROM r2 JOIN p ON p.load_ts = r2.load_ts
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.load_ts = r2.previous_load_ts AND q.path = p.path)
UNION ALL
SELECT r2.load_ts, r2.previous_load_ts, q.path, 'vanished' AS change
FROM r2 JOIN p q ON q.load_ts = r2.previous_load_ts
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.load_ts = r2.load_ts AND p.path = q.path)
"""
