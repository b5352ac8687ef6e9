"""Landing-zone jobs: inventory, shapes, quarantine, preview, loads and refresh.

The landing zone is given as a table of files (``file_path, content,
modified_at, size_bytes``); ``stratus.sources.landing.read_files`` gives the
same table for a folder of real files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.casts import as_wall_clock
from stratus.functions.json_docs import INVALID, explode_documents, explode_elements, with_documents
from stratus.operators import fields
from stratus.operators.flatten import flatten_hours
from stratus.sources import bronze as bronze_load_job
from stratus.sources import landing
from stratus.sources import silver as silver_jobs
from stratus.session import new_run_folder
from stratus.sources.tables import BRONZE, LANDED, SILVER, Lake, read_table

# Wall-clock time of the load run used unless given, and the matching merge instant (UTC).
LOAD_AS_OF = "2025-01-15 01:00:00"
REFRESH_MERGE_AS_OF = "2025-01-14 18:00:00"


def _files(spark, tables):
    return read_table(spark, tables, LANDED)


def landing_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Per date folder: files, files with data, bytes and last change."""
    return landing.inventory(_files(spark, tables))


LANDING_INVENTORY_SQL = """
SELECT try_cast(regexp_extract(file_path, 'date=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
       count(*) AS files, count(*) FILTER (WHERE size_bytes > 0) AS data_files,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM landed_files GROUP BY ALL
"""

# Files with their trimmed text, non-blank lines and shape; documents as JSON text.
_SHAPES_SQL = r"""
WITH f AS (SELECT file_path, size_bytes, modified_at, trim(content, ' ' || chr(9) || chr(10) || chr(13)) AS t
           FROM landed_files),
l AS (SELECT *, list_filter(string_split(t, chr(10)), lambda x: trim(x, ' ' || chr(9) || chr(13)) <> '') AS lines
      FROM f),
s AS (SELECT *,
        CASE WHEN t = '' THEN 'empty'
             WHEN json_valid(t) THEN CASE json_type(t) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
                                     ELSE 'lines' END
             WHEN len(lines) > 1 AND list_bool_and(list_transform(lines, lambda x: json_valid(x))) THEN 'lines'
             ELSE 'invalid' END AS shape
      FROM l),
d AS (SELECT *,
        CASE shape WHEN 'array' THEN CAST(json_extract(t, '$[*]') AS VARCHAR[])
                   WHEN 'object' THEN [t]
                   WHEN 'lines' THEN (CASE WHEN len(lines) = 1 THEN [t] ELSE lines END)
                   ELSE [] END AS docs
      FROM s)
"""


def landed_file_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Each landed file's shape and number of documents."""
    return landing.file_shapes(_files(spark, tables))


LANDED_FILE_SHAPES_SQL = _SHAPES_SQL + "SELECT file_path, shape, len(docs)::INT AS documents FROM d"


def landing_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files that cannot be loaded: not empty and not JSON in an accepted shape.

    The list is kept in the quarantine table of a new lake, as a load keeps it.
    """
    lake = Lake.for_run(spark, "landing_quarantine")
    lake.append(lake.quarantine, landing.quarantine(_files(spark, tables)).withColumn("load_ts", as_wall_clock(LOAD_AS_OF)))
    return lake.read(lake.quarantine).drop("load_ts")


LANDING_QUARANTINE_SQL = _SHAPES_SQL + "SELECT file_path, size_bytes, modified_at FROM d WHERE shape = 'invalid'"


def landing_preview(spark: SparkSession, tables: str, day="2024-10-03") -> DataFrame:
    """Documents of one date folder, read in place."""
    return landing.preview(_files(spark, tables), day)


LANDING_PREVIEW_SQL = _SHAPES_SQL + """,
x AS (SELECT file_path, unnest(docs) AS doc, unnest(range(len(docs))) AS doc_index FROM d
      WHERE file_path LIKE '%date=2024-10-03/%')
SELECT file_path, doc_index::INT AS doc_index, doc ->> '$.location.name' AS city,
       doc ->> '$.location.country' AS country,
       try_cast(doc ->> '$.forecast.forecastday[0].date' AS DATE) AS first_date
FROM x
"""

# One row per document of every parsable file, with its path relative to the raw prefix.
_DOCS_SQL = _SHAPES_SQL + """,
x AS (SELECT file_path, CASE WHEN starts_with(file_path, 'weather/raw/') THEN substr(file_path, 13)
                             ELSE file_path END AS source_file,
             unnest(docs) AS doc, unnest(range(len(docs))) AS doc_index FROM d)
"""
_SUMMARY_SQL = """
SELECT source_file, doc_index::INT AS doc_index, doc ->> '$.location.name' AS city,
       doc ->> '$.location.country' AS country,
       CASE WHEN json_type(doc, '$.forecast.forecastday') = 'ARRAY'
            THEN json_array_length(doc, '$.forecast.forecastday')::INT END AS n_days,
       TIMESTAMP '2025-01-15 01:00:00' AS load_ts
FROM x
"""


def bronze_load(spark: SparkSession, tables: str, as_of=LOAD_AS_OF) -> DataFrame:
    """Load the landed files bronze does not hold yet; one row per new document.

    Appends the documents whole to a bronze table of a new lake, records the
    loaded files and quarantines unparsable ones. Returns a summary of the
    new rows.
    """
    lake = Lake.for_run(spark, "bronze_load")
    given = read_table(spark, tables, BRONZE).select("source_file").distinct()
    rows = bronze_load_job.load(lake, _files(spark, tables), as_of, loaded_before=given)
    return bronze_load_job.summarize(rows)


BRONZE_LOAD_SQL = _DOCS_SQL + _SUMMARY_SQL + """
WHERE NOT EXISTS (SELECT 1 FROM bronze_payloads b WHERE b.source_file = x.source_file)
"""


def bronze_reload(spark: SparkSession, tables: str, as_of=LOAD_AS_OF) -> DataFrame:
    """Empty bronze and its load records, then load every landed file again."""
    lake = Lake.for_run(spark, "bronze_reload")
    lake.truncate(lake.bronze)
    lake.truncate(lake.ingested)
    lake.truncate(lake.quarantine)
    lake.reset_stream("bronze_ingest")
    lake.reset_stream("silver_refresh")
    rows = bronze_load_job.load(lake, _files(spark, tables), as_of)
    return bronze_load_job.summarize(rows)


BRONZE_RELOAD_SQL = _DOCS_SQL + _SUMMARY_SQL


def lenient_json_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly rows straight from raw landed JSON; values that do not cast become NULL.

    Files that parse in no accepted shape give no rows; their paths are
    written apart, as Parquet under a fresh folder (``unparsable/``).
    """
    shaped = with_documents(_files(spark, tables).select("file_path", "content", "size_bytes")).drop("content").checkpoint(eager=True)
    shaped.where(F.col("shape") == INVALID).select("file_path").write.parquet(
        new_run_folder(spark, "lenient_json_flatten") + "/unparsable")
    docs = explode_elements(shaped, F.col("docs"), "doc_index", "doc", "file_path")
    return flatten_hours(docs.withColumnRenamed("file_path", "source_file"), payload="doc", keep=("source_file",))


LENIENT_JSON_FLATTEN_SQL = _DOCS_SQL + r""",
days AS (SELECT file_path, doc, unnest(CAST(json_extract(doc, '$.forecast.forecastday[*]') AS VARCHAR[])) AS fd
         FROM x WHERE json_type(doc, '$.forecast.forecastday') = 'ARRAY'),
hours AS (SELECT *, unnest(CAST(json_extract(fd, '$.hour[*]') AS VARCHAR[])) AS h
          FROM days WHERE json_type(fd, '$.hour') = 'ARRAY')
SELECT file_path AS source_file, try_cast(fd ->> '$.date' AS DATE) AS date,
       try_cast(h ->> '$.time' AS TIMESTAMP) AS hour,
       doc ->> '$.location.name' AS city, doc ->> '$.location.country' AS country,
       try_cast(doc ->> '$.location.lat' AS DOUBLE) AS lat, try_cast(doc ->> '$.location.lon' AS DOUBLE) AS lon,
       fd ->> '$.astro.sunrise' AS sunrise, fd ->> '$.astro.sunset' AS sunset,
       try_cast(fd ->> '$.day.avgtemp_c' AS DOUBLE) AS avg_daily_temp,
       round(try_cast(fd ->> '$.day.avghumidity' AS DOUBLE))::BIGINT AS avg_daily_humidity,
       try_cast(fd ->> '$.day.uv' AS DOUBLE) AS daily_uv, h ->> '$.condition.text' AS condition,
       try_cast(h ->> '$.temp_c' AS DOUBLE) AS hourly_temp,
       round(try_cast(h ->> '$.humidity' AS DOUBLE))::BIGINT AS hourly_humidity
FROM hours
"""


def payload_field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every field path of the landed documents, with document counts and JSON types."""
    docs = explode_documents(_files(spark, tables).select("file_path", "content", "size_bytes"))
    ids = docs.select(F.concat_ws("#", "file_path", F.col("doc_index").cast("string")).alias("doc_id"), "doc")
    return fields.inventory(fields.field_paths(ids))


PAYLOAD_FIELD_INVENTORY_SQL = _DOCS_SQL + r""",
t AS (SELECT x.file_path || '#' || x.doc_index AS doc_id,
             regexp_replace(regexp_replace(j.fullkey, '\[\d+\]', '[]', 'g'), '^\$\.?', '') AS path,
             CASE j.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
      FROM x, json_tree(x.doc) AS j WHERE j.fullkey <> '$')
SELECT path, count(DISTINCT doc_id) AS documents, array_to_string(list_sort(list_distinct(list(json_type))), ',')
       AS json_types
FROM t GROUP BY path
"""


def load_and_merge_refresh(spark: SparkSession, tables: str, as_of=LOAD_AS_OF,
                           merge_as_of=REFRESH_MERGE_AS_OF) -> DataFrame:
    """One scheduled refresh: load new landed files, then merge all unconsumed bronze.

    Returns the rows inserted into silver.
    """
    lake = Lake.for_run(spark, "load_and_merge_refresh")
    given_bronze = read_table(spark, tables, BRONZE)
    new_rows = bronze_load_job.load(lake, _files(spark, tables), as_of,
                                    loaded_before=given_bronze.select("source_file").distinct())
    target = read_table(spark, tables, SILVER).unionByName(lake.read_silver())
    return silver_jobs.merge(lake, merge_as_of, given_bronze, new_rows, target=target)


LOAD_AND_MERGE_REFRESH_SQL = _DOCS_SQL + r""",
new_docs AS (SELECT * FROM x WHERE NOT EXISTS (SELECT 1 FROM bronze_payloads b WHERE b.source_file = x.source_file)),
days AS (SELECT source_file, doc, unnest(CAST(json_extract(doc, '$.forecast.forecastday[*]') AS VARCHAR[])) AS fd
         FROM new_docs WHERE json_type(doc, '$.forecast.forecastday') = 'ARRAY'),
hours AS (SELECT *, unnest(CAST(json_extract(fd, '$.hour[*]') AS VARCHAR[])) AS h
          FROM days WHERE json_type(fd, '$.hour') = 'ARRAY'),
c AS (
  SELECT TIMESTAMP '2025-01-15 01:00:00' AS load_ts, source_file,
         try_cast(fd ->> '$.date' AS DATE) AS date, try_cast(h ->> '$.time' AS TIMESTAMP) AS hour,
         doc ->> '$.location.name' AS city, doc ->> '$.location.country' AS country,
         try_cast(doc ->> '$.location.lat' AS DOUBLE) AS lat, try_cast(doc ->> '$.location.lon' AS DOUBLE) AS lon,
         fd ->> '$.astro.sunrise' AS sunrise, fd ->> '$.astro.sunset' AS sunset,
         try_cast(fd ->> '$.day.avgtemp_c' AS DOUBLE) AS avg_daily_temp,
         round(try_cast(fd ->> '$.day.avghumidity' AS DOUBLE))::BIGINT AS avg_daily_humidity,
         try_cast(fd ->> '$.day.uv' AS DOUBLE) AS daily_uv, h ->> '$.condition.text' AS condition,
         try_cast(h ->> '$.temp_c' AS DOUBLE) AS hourly_temp,
         round(try_cast(h ->> '$.humidity' AS DOUBLE))::BIGINT AS hourly_humidity,
         TIMESTAMPTZ '2025-01-14 18:00:00+00' AS updated_at
  FROM hours
  UNION ALL
  SELECT b.load_ts, b.source_file,
         try_cast(fd.date AS DATE), try_cast(h.time AS TIMESTAMP),
         b.payload.location.name, b.payload.location.country, b.payload.location.lat, b.payload.location.lon,
         fd.astro.sunrise, fd.astro.sunset, fd.day.avgtemp_c, round(fd.day.avghumidity)::BIGINT, fd.day.uv,
         h.condition.text, h.temp_c, round(h.humidity)::BIGINT, TIMESTAMPTZ '2025-01-14 18:00:00+00'
  FROM bronze_payloads b, unnest(b.payload.forecast.forecastday) AS t(fd), unnest(fd.hour) AS u(h)),
r AS (SELECT *, row_number() OVER (PARTITION BY city, country, date, hour ORDER BY load_ts, source_file,
        date NULLS FIRST, hour NULLS FIRST, city NULLS FIRST, country NULLS FIRST, lat NULLS FIRST,
        lon NULLS FIRST, sunrise NULLS FIRST, sunset NULLS FIRST, avg_daily_temp NULLS FIRST,
        avg_daily_humidity NULLS FIRST, daily_uv NULLS FIRST, condition NULLS FIRST, hourly_temp NULLS FIRST,
        hourly_humidity NULLS FIRST) AS rn FROM c)
SELECT date, hour, city, country, lat, lon, sunrise, sunset, avg_daily_temp, avg_daily_humidity, daily_uv,
       condition, hourly_temp, hourly_humidity, updated_at
FROM r WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM silver_hourly s
  WHERE s.city IS NOT DISTINCT FROM r.city AND s.country IS NOT DISTINCT FROM r.country
    AND s.date IS NOT DISTINCT FROM r.date AND s.hour IS NOT DISTINCT FROM r.hour)
"""
