"""Per-place climate jobs over silver: trends, summaries, profiles and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import approx, climate
from stratus.sources.tables import SILVER, read_table


def _silver(spark, tables):
    return read_table(spark, tables, SILVER)


# Condition text with surrounding white space (no-break space included) removed, lower-cased.
_NORM_SQL = r"lower(regexp_replace(condition, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))"
# Most frequent condition per place and day, ties to the smallest text.
_TOP_BY_SQL = """
SELECT {keys}, condition AS top_condition FROM (
  SELECT {keys}, condition, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, condition) AS rn
  FROM (SELECT {keys}, condition, count(*) AS n FROM {src} WHERE condition IS NOT NULL GROUP BY ALL))
WHERE rn = 1
"""


def daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per place and day: hours, mean hourly temperature and humidity, top condition."""
    return climate.daily_trend(_silver(spark, tables))


DAILY_TREND_SQL = f"""
WITH s AS (SELECT city, country, date, count(*) AS hours, avg(hourly_temp) AS avg_temp,
                  avg(hourly_humidity) AS avg_humidity FROM silver_hourly GROUP BY ALL),
t AS ({_TOP_BY_SQL.format(keys="city, country, date", src="silver_hourly")})
SELECT s.city, s.country, s.date, s.hours, s.avg_temp, s.avg_humidity, t.top_condition
FROM s LEFT JOIN t ON s.city IS NOT DISTINCT FROM t.city AND s.country IS NOT DISTINCT FROM t.country
                  AND s.date IS NOT DISTINCT FROM t.date
"""


def location_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per place and coordinates: date span, rows and hourly temperature range."""
    return climate.location_summary(_silver(spark, tables))


LOCATION_SUMMARY_SQL = """
SELECT city, country, lat, lon, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       min(hourly_temp) AS min_temp, max(hourly_temp) AS max_temp, avg(hourly_temp) AS avg_temp
FROM silver_hourly GROUP BY city, country, lat, lon
"""


def location_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard's overview figures for every place over the whole range."""
    return climate.location_kpis(_silver(spark, tables))


LOCATION_KPIS_SQL = f"""
WITH r AS (SELECT * FROM silver_hourly WHERE date IS NOT NULL),
s AS (SELECT city, country, count(*) AS rows, avg(avg_daily_temp) AS avg_temp,
             avg(avg_daily_humidity) AS avg_humidity, avg(daily_uv) AS avg_uv FROM r GROUP BY ALL),
t AS ({_TOP_BY_SQL.format(keys="city, country", src="r")})
SELECT s.city, s.country, s.rows, s.avg_temp, s.avg_humidity, s.avg_uv, t.top_condition
FROM s LEFT JOIN t ON s.city IS NOT DISTINCT FROM t.city AND s.country IS NOT DISTINCT FROM t.country
"""


def country_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Per country: rows, places and hourly temperature and humidity figures."""
    return climate.country_kpis(_silver(spark, tables))


COUNTRY_KPIS_SQL = """
SELECT country, count(*) AS rows, count(DISTINCT city) AS places, avg(hourly_temp) AS avg_temp,
       min(hourly_temp) AS min_temp, max(hourly_temp) AS max_temp, avg(hourly_humidity) AS avg_humidity
FROM silver_hourly GROUP BY country
"""


def condition_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Hours per place and normalised condition, and their share."""
    return climate.condition_frequency(_silver(spark, tables))


CONDITION_FREQUENCY_SQL = f"""
WITH c AS (SELECT city, country, {_NORM_SQL} AS condition, count(*) AS hours
           FROM silver_hourly WHERE condition IS NOT NULL GROUP BY ALL)
SELECT city, country, condition, hours, hours / sum(hours) OVER (PARTITION BY city, country) AS share FROM c
"""


def hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per place and local hour of day: rows and mean temperature and humidity."""
    return climate.hourly_profile(_silver(spark, tables))


HOURLY_PROFILE_SQL = """
SELECT city, country, hour(hour)::INT AS hour_of_day, count(*) AS rows, avg(hourly_temp) AS avg_temp,
       avg(hourly_humidity) AS avg_humidity
FROM silver_hourly WHERE hour IS NOT NULL GROUP BY ALL
"""


def monthly_climate(spark: SparkSession, tables: str) -> DataFrame:
    """Per place and month: days, rows, temperature, humidity and rainy hours."""
    return climate.monthly_climate(_silver(spark, tables))


MONTHLY_CLIMATE_SQL = f"""
SELECT city, country, date_trunc('month', date)::DATE AS month, count(DISTINCT date) AS days, count(*) AS rows,
       avg(hourly_temp) AS avg_temp, min(hourly_temp) AS min_temp, max(hourly_temp) AS max_temp,
       avg(hourly_humidity) AS avg_humidity,
       count(*) FILTER (WHERE {_NORM_SQL} LIKE '%rain%' OR {_NORM_SQL} LIKE '%drizzle%') AS rainy_hours
FROM silver_hourly WHERE date IS NOT NULL GROUP BY ALL
"""


def coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per place and calendar day of its span: hours held and missing."""
    return climate.coverage_report(_silver(spark, tables))


COVERAGE_REPORT_SQL = """
WITH r AS (SELECT * FROM silver_hourly WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL),
span AS (SELECT city, country, min(date) AS lo, max(date) AS hi FROM r GROUP BY ALL),
days AS (SELECT city, country, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
h AS (SELECT city, country, date, count(DISTINCT hour) AS hours FROM r GROUP BY ALL)
SELECT d.city, d.country, d.date, coalesce(h.hours, 0)::INT AS hours,
       greatest(24 - coalesce(h.hours, 0), 0)::INT AS missing_hours
FROM days d LEFT JOIN h USING (city, country, date)
"""


def daily_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per date: places with data, places with all 24 hours, and the complete share."""
    return climate.daily_completeness(_silver(spark, tables))


DAILY_COMPLETENESS_SQL = """
WITH p AS (SELECT city, country, date, count(DISTINCT hour) AS h FROM silver_hourly
           WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT date, count(*) AS places, count(*) FILTER (WHERE h >= 24) AS complete_places,
       count(*) FILTER (WHERE h >= 24) / count(*) AS complete_share
FROM p GROUP BY date
"""


def silver_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Place-hour keys held more than once, with distinct value sets."""
    return climate.silver_duplicate_keys(_silver(spark, tables))


SILVER_DUPLICATE_KEYS_SQL = """
SELECT city, country, date, hour, count(*) AS rows,
       count(DISTINCT {'t': hourly_temp, 'h': hourly_humidity, 'c': condition, 'a': avg_daily_temp}) AS versions
FROM silver_hourly GROUP BY city, country, date, hour HAVING count(*) > 1
"""


def day_hour_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Daily average temperature against the mean of the hourly values."""
    return climate.day_hour_consistency(_silver(spark, tables))


DAY_HOUR_CONSISTENCY_SQL = """
SELECT city, country, date, count(DISTINCT avg_daily_temp) AS daily_values, min(avg_daily_temp) AS daily_temp,
       avg(hourly_temp) AS hourly_mean, min(avg_daily_temp) - avg(hourly_temp) AS diff,
       abs(min(avg_daily_temp) - avg(hourly_temp)) > 1.0 AS flagged
FROM silver_hourly WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL
GROUP BY ALL HAVING min(avg_daily_temp) IS NOT NULL AND avg(hourly_temp) IS NOT NULL
"""

# Per place and day: highest and mean hourly temperature.
_DAILY_SQL = """
SELECT city, country, date, max(hourly_temp) AS max_temp, avg(hourly_temp) AS day_mean
FROM silver_hourly WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""


def hottest_days(spark: SparkSession, tables: str) -> DataFrame:
    """The three hottest days per place."""
    return climate.hottest_days(_silver(spark, tables))


HOTTEST_DAYS_SQL = f"""
SELECT city, country, rank, date, max_temp FROM (
  SELECT city, country, date, max_temp,
         row_number() OVER (PARTITION BY city, country ORDER BY max_temp DESC, date)::INT AS rank
  FROM ({_DAILY_SQL}) WHERE max_temp IS NOT NULL)
WHERE rank <= 3
"""


def rolling_week_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Seven-day moving average of the daily mean temperature per place."""
    return climate.rolling_week_temperature(_silver(spark, tables))


ROLLING_WEEK_TEMPERATURE_SQL = f"""
SELECT city, country, date, day_mean,
       count(day_mean) OVER w::INT AS window_days, avg(day_mean) OVER w AS week_mean
FROM ({_DAILY_SQL}) WHERE day_mean IS NOT NULL
WINDOW w AS (PARTITION BY city, country ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def heat_wave_runs(spark: SparkSession, tables: str, threshold: float = 30.0) -> DataFrame:
    """Runs of three or more consecutive days reaching the threshold, per place."""
    return climate.heat_wave_runs(_silver(spark, tables), threshold)


HEAT_WAVE_RUNS_SQL = f"""
WITH hot AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city, country ORDER BY date) AS INT) AS grp
             FROM ({_DAILY_SQL}) WHERE max_temp >= 30.0)
SELECT city, country, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       max(max_temp) AS peak_temp
FROM hot GROUP BY city, country, grp HAVING count(*) >= 3
"""


def daylight_length(spark: SparkSession, tables: str) -> DataFrame:
    """Minutes of daylight per place and day from the sunrise and sunset text."""
    return climate.daylight_length(_silver(spark, tables))


# Minutes after midnight of 'hh:mm AM' text, NULL when the text has another form.
_CLOCK_SQL = r"""(CASE WHEN regexp_matches({c}, '^\s*(\d{{1,2}}):(\d{{2}})\s*([AaPp][Mm])\s*$')
      AND CAST(regexp_extract({c}, '^\s*(\d{{1,2}}):', 1) AS INT) BETWEEN 1 AND 12
      AND CAST(regexp_extract({c}, ':(\d{{2}})', 1) AS INT) <= 59
 THEN (CAST(regexp_extract({c}, '^\s*(\d{{1,2}}):', 1) AS INT) % 12
       + CASE WHEN upper(regexp_extract({c}, '([AaPp][Mm])\s*$', 1)) = 'PM' THEN 12 ELSE 0 END) * 60
      + CAST(regexp_extract({c}, ':(\d{{2}})', 1) AS INT) END)"""

DAYLIGHT_LENGTH_SQL = f"""
SELECT city, country, date, sunrise, sunset,
       ({_CLOCK_SQL.format(c="sunset")} - {_CLOCK_SQL.format(c="sunrise")})::INT AS daylight_minutes
FROM (SELECT DISTINCT city, country, date, sunrise, sunset FROM silver_hourly
      WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL)
"""


def temperature_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Days whose mean temperature is 2.5 deviations or more from the place's mean."""
    return climate.temperature_anomalies(_silver(spark, tables))


TEMPERATURE_ANOMALIES_SQL = f"""
WITH d AS (SELECT * FROM ({_DAILY_SQL}) WHERE day_mean IS NOT NULL),
s AS (SELECT *, avg(day_mean) OVER (PARTITION BY city, country) AS mu,
             stddev_pop(day_mean) OVER (PARTITION BY city, country) AS sigma FROM d)
SELECT city, country, date, day_mean, (day_mean - mu) / sigma AS z FROM s
WHERE sigma > 0 AND abs((day_mean - mu) / sigma) >= 2.5
"""


def location_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Per place: rows, latest data date and latest merge time."""
    return climate.location_freshness(_silver(spark, tables))


LOCATION_FRESHNESS_SQL = """
SELECT city, country, count(*) AS rows, max(date) AS last_date, max(updated_at) AS last_update
FROM silver_hourly WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per place: rows merged more than two days after their date, and the worst lag."""
    return climate.late_arrival_report(_silver(spark, tables))


LATE_ARRIVAL_REPORT_SQL = """
SELECT city, country, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', updated_at) AS DATE) - date > 2) AS late_rows,
       max(CAST(timezone('UTC', updated_at) AS DATE) - date)::INT AS max_lag_days
FROM silver_hourly WHERE date IS NOT NULL GROUP BY ALL
"""


def diurnal_temperature_model(spark: SparkSession, tables: str) -> DataFrame:
    """Per place and hour of day: offset of hourly from daily temperature, and its RMSE."""
    return climate.diurnal_temperature_model(_silver(spark, tables))


DIURNAL_TEMPERATURE_MODEL_SQL = """
SELECT city, country, hour(hour)::INT AS hour_of_day, count(*) AS rows,
       avg(hourly_temp - avg_daily_temp) AS offset, stddev_pop(hourly_temp - avg_daily_temp) AS rmse
FROM silver_hourly
WHERE city IS NOT NULL AND country IS NOT NULL AND hour IS NOT NULL AND hourly_temp IS NOT NULL
  AND avg_daily_temp IS NOT NULL
GROUP BY ALL
"""


def hour_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Missing whole hours inside a place's day, filled by linear interpolation."""
    return climate.hour_gap_fill(_silver(spark, tables))


HOUR_GAP_FILL_SQL = """
WITH p AS (SELECT city, country, date, hour, avg(hourly_temp) AS t FROM silver_hourly
           WHERE city IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
             AND hourly_temp IS NOT NULL GROUP BY ALL),
pairs AS (SELECT *, lead(hour) OVER w AS b, lead(t) OVER w AS tb FROM p
          WINDOW w AS (PARTITION BY city, country, date ORDER BY hour)),
g AS (SELECT city, country, date, hour AS a, t AS ta, b, tb,
             unnest(generate_series(date_trunc('hour', hour) + INTERVAL 1 HOUR,
                                    date_trunc('hour', b - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h
      FROM pairs WHERE b IS NOT NULL)
SELECT city, country, date, h AS hour,
       ta + (tb - ta) * epoch(h - a) / epoch(b - a) AS filled_temp
FROM g WHERE h > a AND CAST(h AS DATE) = date
"""


def approx_country_temp_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly temperature per country."""
    return approx.country_temp_quantiles(_silver(spark, tables))


def approx_daily_location_count(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate number of distinct places with data per day."""
    return approx.daily_location_count(_silver(spark, tables))


def approx_top_conditions(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent conditions per country with their approximate share of hours."""
    return approx.top_conditions(_silver(spark, tables))
