"""Dashboard jobs: date bounds, overview figures, KPI text and panels.

Date parameters are inclusive; without them the range is the whole table
(every non-null date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import dashboard as dash
from stratus.sources.tables import SILVER, read_table


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, SILVER)


def date_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Smallest and largest date in silver: the dashboard's default range."""
    return dash.date_bounds(_silver(spark, tables))


DATE_BOUNDS_SQL = "SELECT min(date) AS min_date, max(date) AS max_date FROM silver_hourly"


def dashboard_overview(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Mean daily temperature, humidity and UV over hourly rows, and the top condition."""
    return dash.overview(_silver(spark, tables), start, end)


DASHBOARD_OVERVIEW_SQL = """
WITH r AS (SELECT * FROM silver_hourly WHERE date IS NOT NULL),
top AS (
  SELECT condition FROM (SELECT condition, count(*) AS n FROM r WHERE condition IS NOT NULL GROUP BY condition)
  ORDER BY n DESC, condition ASC LIMIT 1)
SELECT avg(avg_daily_temp) AS avg_temp, avg(avg_daily_humidity) AS avg_humidity, avg(daily_uv) AS avg_uv,
       (SELECT condition FROM top) AS top_condition
FROM r
"""


def kpi_text(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """The four KPI strings shown on the dashboard."""
    return dash.kpi_text(_silver(spark, tables), start, end)


def dominant_condition(spark: SparkSession, tables: str, start="2024-03-01", end="2024-03-31") -> DataFrame:
    """Most frequent condition in a date range and its row count."""
    return dash.dominant_condition(_silver(spark, tables), start, end)


DOMINANT_CONDITION_SQL = """
WITH c AS (
  SELECT condition, count(*) AS n FROM silver_hourly
  WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND condition IS NOT NULL GROUP BY condition),
t AS (SELECT condition, n FROM c ORDER BY n DESC, condition ASC LIMIT 1)
SELECT (SELECT condition FROM t) AS condition, coalesce((SELECT n FROM t), 0)::BIGINT AS rows
"""


def dashboard_slice(spark: SparkSession, tables: str, start="2024-06-01", end="2024-06-07") -> DataFrame:
    """Silver rows of the range without place columns, in hour order."""
    return dash.dashboard_slice(_silver(spark, tables), start, end)


DASHBOARD_SLICE_SQL = """
SELECT date, hour, lat, lon, sunrise, sunset, avg_daily_temp, avg_daily_humidity, daily_uv, condition,
       hourly_temp, hourly_humidity, updated_at
FROM silver_hourly WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-06-07'
ORDER BY hour ASC NULLS LAST
"""


def hourly_temp_series(spark: SparkSession, tables: str, start="2024-06-01", end="2024-06-07") -> DataFrame:
    """Hourly temperature per place over the range, as plotted."""
    return dash.hourly_series(_silver(spark, tables), "hourly_temp", start, end)


HOURLY_TEMP_SERIES_SQL = """
SELECT city, country, hour, hourly_temp FROM silver_hourly
WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-06-07'
ORDER BY city, country, hour ASC NULLS LAST
"""


def hourly_humidity_series(spark: SparkSession, tables: str, start="2024-06-01", end="2024-06-07") -> DataFrame:
    """Hourly humidity per place over the range, as plotted."""
    return dash.hourly_series(_silver(spark, tables), "hourly_humidity", start, end)


HOURLY_HUMIDITY_SERIES_SQL = """
SELECT city, country, hour, hourly_humidity FROM silver_hourly
WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-06-07'
ORDER BY city, country, hour ASC NULLS LAST
"""


def sun_cycle(spark: SparkSession, tables: str, start="2024-06-01", end="2024-06-30") -> DataFrame:
    """Sunrise and sunset text per place and day over the range."""
    return dash.sun_cycle(_silver(spark, tables), start, end)


SUN_CYCLE_SQL = """
SELECT DISTINCT city, country, date, sunrise, sunset FROM silver_hourly
WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
ORDER BY date ASC NULLS LAST
"""


def map_coordinates(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Distinct coordinates of the places with data in the range."""
    return dash.map_coordinates(_silver(spark, tables), start, end)


MAP_COORDINATES_SQL = "SELECT DISTINCT lat, lon FROM silver_hourly WHERE date IS NOT NULL"


def data_freshness(spark: SparkSession, tables: str, start="2024-06-01", end="2024-06-30") -> DataFrame:
    """Latest merge time of the rows shown for the range."""
    return dash.freshness(_silver(spark, tables), start, end)


DATA_FRESHNESS_SQL = """
SELECT max(updated_at) AS latest_update FROM silver_hourly
WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""


KPI_TEXT_SQL = """
WITH r AS (SELECT * FROM silver_hourly WHERE date IS NOT NULL),
top AS (
  SELECT condition FROM (SELECT condition, count(*) AS n FROM r WHERE condition IS NOT NULL GROUP BY condition)
  ORDER BY n DESC, condition ASC LIMIT 1)
SELECT printf('%.1f', avg(avg_daily_temp)) AS temp_text, printf('%.0f', avg(avg_daily_humidity)) AS humidity_text,
       printf('%.1f', avg(daily_uv)) AS uv_text, (SELECT condition FROM top) AS condition_text
FROM r
"""
