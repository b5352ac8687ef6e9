"""The dashboard's panels as Spark aggregates over silver.

Every panel takes silver and an inclusive date range. The range defaults to
the table's bounds. A NULL date never falls in a range. Means count each
hourly row as one vote, so days with more rows weigh more, as the dashboard
has always shown them. Nothing is collected: each panel is a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.rank import most_frequent

# Columns of the dashboard's raw slice: silver without the place.
SLICE_COLUMNS = [
    "date", "hour", "lat", "lon", "sunrise", "sunset", "avg_daily_temp", "avg_daily_humidity",
    "daily_uv", "condition", "hourly_temp", "hourly_humidity", "updated_at",
]


def _as_date(value) -> Column:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def date_bounds(silver: DataFrame) -> DataFrame:
    """Smallest and largest non-null date of silver (one row)."""
    return silver.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def in_range(silver: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose date lies in ``[start, end]``.

    A missing end means the table's bound on that side, which excludes
    nothing but NULL dates, so no bounds query is needed. Literal dates reach
    the Parquet scan as partition or row-group filters.
    """
    cond = F.col("date").isNotNull()
    lo, hi = _as_date(start), _as_date(end)
    if lo is not None:
        cond = cond & (F.col("date") >= lo)
    if hi is not None:
        cond = cond & (F.col("date") <= hi)
    return silver.where(cond)


def per_condition_figures(rows: DataFrame, by: list[str], means: dict[str, str],
                          top_name: str = "top_condition") -> DataFrame:
    """Row count, means and most frequent condition per ``by`` group, in one scan.

    The rows are first reduced per (``by``, condition) to counts and sums,
    with map-side combine, so the shuffle carries one row per condition and
    task. The second aggregation over that small table gives the means
    (``means`` maps output name to column) and the most frequent non-null
    condition, ties to the smallest text.
    """
    sums = []
    for out, col in means.items():
        sums += [F.sum(F.col(col).cast("double")).alias(f"_s_{out}"), F.count(col).alias(f"_n_{out}")]
    parts = rows.groupBy(*by, "condition").agg(F.count(F.lit(1)).alias("_n"), *sums)
    top = F.min(F.when(F.col("condition").isNotNull(),
                       F.struct((-F.col("_n")).alias("neg"), F.col("condition").alias("c"))))
    figures = [(F.sum(f"_s_{out}") / F.sum(f"_n_{out}")).alias(out) for out in means]
    return parts.groupBy(*by).agg(F.sum("_n").alias("rows"), *figures, top.alias("_top")).select(
        *by, "rows", *means, F.col("_top.c").alias(top_name))


def overview(silver: DataFrame, start=None, end=None, by: list[str] = ()) -> DataFrame:
    """Mean daily temperature, humidity and UV over hourly rows, and the top condition.

    One scan and one small shuffle (see ``per_condition_figures``). With
    ``by=()`` the result is one row, of NULLs when the range is empty.
    """
    by = list(by)
    means = {"avg_temp": "avg_daily_temp", "avg_humidity": "avg_daily_humidity", "avg_uv": "daily_uv"}
    return per_condition_figures(in_range(silver, start, end), by, means).drop("rows")


def kpi_text(silver: DataFrame, start=None, end=None) -> DataFrame:
    """The four KPI strings: temperature and UV to 1 decimal, humidity to 0.

    ``format_number`` with a pattern rounds the exact binary value half to
    even (72.5 -> '72', 0.35 -> '0.3'), the way the dashboard prints them.
    """
    o = overview(silver, start, end)
    return o.select(
        F.expr("format_number(avg_temp, '0.0')").alias("temp_text"),
        F.expr("format_number(avg_humidity, '0')").alias("humidity_text"),
        F.expr("format_number(avg_uv, '0.0')").alias("uv_text"),
        F.col("top_condition").alias("condition_text"),
    )


def dominant_condition(silver: DataFrame, start=None, end=None) -> DataFrame:
    """The most frequent condition and its row count; NULL and 0 when none."""
    top = most_frequent(in_range(silver, start, end), [], "condition", "condition", "rows")
    return top.select("condition", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def dashboard_slice(silver: DataFrame, start=None, end=None) -> DataFrame:
    """Silver rows in range with 13 columns, in hour order (NULL hours last)."""
    return in_range(silver, start, end).select(*SLICE_COLUMNS).orderBy(F.asc_nulls_last("hour"))


def hourly_series(silver: DataFrame, value: str, start=None, end=None,
                  by: list[str] = ("city", "country")) -> DataFrame:
    """One value per silver row in range, ordered by place then hour; no gap filling."""
    by = list(by)
    return (in_range(silver, start, end).select(*by, "hour", value)
            .orderBy(*[F.asc(c) for c in by], F.asc_nulls_last("hour")))


def sun_cycle(silver: DataFrame, start=None, end=None, by: list[str] = ("city", "country")) -> DataFrame:
    """Distinct sunrise and sunset text per place and day, ordered by date."""
    by = list(by)
    return (in_range(silver, start, end).select(*by, "date", "sunrise", "sunset").distinct()
            .orderBy(F.asc_nulls_last("date")))


def map_coordinates(silver: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct (lat, lon) pairs of rows in range."""
    return in_range(silver, start, end).select("lat", "lon").distinct()


def freshness(silver: DataFrame, start=None, end=None) -> DataFrame:
    """Latest ``updated_at`` among the rows in range (one row)."""
    return in_range(silver, start, end).agg(F.max("updated_at").alias("latest_update"))
