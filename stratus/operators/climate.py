"""Per-place climate statistics over silver's hourly rows.

A place is ``(city, country)``. Unless stated otherwise NULL values form
their own group (Spark's grouping treats NULLs as equal) and repeated rows
count each time. All statistics are single-pass aggregates with map-side
partial aggregation; windows run per place over at most one row per day, so
the largest window partition is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.text import clock12_minutes, normalize_condition, tidy
from stratus.functions.time import day_number, days_between, from_wall_clock_seconds, wall_clock_seconds
from stratus.operators.dashboard import per_condition_figures

PLACE = ["city", "country"]


def _known_place(df: DataFrame) -> DataFrame:
    return df.where(F.col("city").isNotNull() & F.col("country").isNotNull())


def daily_trend(silver: DataFrame) -> DataFrame:
    """Per place and day: rows, mean hourly temperature and humidity, top condition."""
    keys = ["city", "country", "date"]
    out = per_condition_figures(silver, keys, {"avg_temp": "hourly_temp", "avg_humidity": "hourly_humidity"})
    return out.select(*keys, F.col("rows").alias("hours"), "avg_temp", "avg_humidity", "top_condition")


def location_summary(silver: DataFrame) -> DataFrame:
    """Per (city, country, lat, lon): date span, rows and hourly temperature range."""
    return silver.groupBy("city", "country", "lat", "lon").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.min("hourly_temp").alias("min_temp"),
        F.max("hourly_temp").alias("max_temp"),
        F.avg("hourly_temp").alias("avg_temp"),
    )


def location_kpis(silver: DataFrame) -> DataFrame:
    """The dashboard's overview figures for every place at once (non-null dates)."""
    rows = silver.where(F.col("date").isNotNull())
    means = {"avg_temp": "avg_daily_temp", "avg_humidity": "avg_daily_humidity", "avg_uv": "daily_uv"}
    return per_condition_figures(rows, PLACE, means)


def country_kpis(silver: DataFrame) -> DataFrame:
    """Per country over all rows: rows, distinct places and hourly figures."""
    return silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("city").alias("places"),
        F.avg("hourly_temp").alias("avg_temp"),
        F.min("hourly_temp").alias("min_temp"),
        F.max("hourly_temp").alias("max_temp"),
        F.avg("hourly_humidity").alias("avg_humidity"),
    )


def condition_frequency(silver: DataFrame) -> DataFrame:
    """Hours per place and normalised condition, and their share of the place's hours."""
    rows = silver.where(F.col("condition").isNotNull()).select(*PLACE, normalize_condition(F.col("condition")).alias("condition"))
    counts = rows.groupBy(*PLACE, "condition").agg(F.count(F.lit(1)).alias("hours"))
    place_total = F.sum("hours").over(Window.partitionBy(*PLACE))
    return counts.withColumn("share", F.col("hours") / place_total)


def hourly_profile(silver: DataFrame) -> DataFrame:
    """Per place and local hour of day: rows and mean temperature and humidity."""
    rows = silver.where(F.col("hour").isNotNull()).withColumn("hour_of_day", F.hour("hour").cast("int"))
    return rows.groupBy(*PLACE, "hour_of_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("hourly_temp").alias("avg_temp"),
        F.avg("hourly_humidity").alias("avg_humidity"),
    )


def monthly_climate(silver: DataFrame) -> DataFrame:
    """Per place and month: days, rows, temperature, humidity and rainy hours."""
    rows = silver.where(F.col("date").isNotNull()).withColumn("month", F.trunc("date", "month"))
    cond = normalize_condition(F.col("condition"))
    rainy = F.coalesce(cond.contains("rain") | cond.contains("drizzle"), F.lit(False))
    return rows.groupBy(*PLACE, "month").agg(
        F.countDistinct("date").alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("hourly_temp").alias("avg_temp"),
        F.min("hourly_temp").alias("min_temp"),
        F.max("hourly_temp").alias("max_temp"),
        F.avg("hourly_humidity").alias("avg_humidity"),
        F.sum(rainy.cast("bigint")).alias("rainy_hours"),
    )


def coverage_report(silver: DataFrame) -> DataFrame:
    """Per place and calendar day of its span: hours held and hours missing of 24.

    Silver is scanned once: each day held also stands for the missing days up
    to the place's next one.
    """
    rows = _known_place(silver).where(F.col("date").isNotNull())
    per_day = rows.groupBy(*PLACE, "date").agg(F.countDistinct("hour").alias("hours"))
    following = F.lead("date").over(Window.partitionBy(*PLACE).orderBy("date"))
    last = F.coalesce(F.date_sub(following, 1), F.col("date"))
    days = per_day.select(*PLACE, F.col("date").alias("held"), "hours", last.alias("last")).select(
        *PLACE, "held", "hours", F.explode(F.sequence("held", "last")).alias("date"))
    hours = F.when(F.col("date") == F.col("held"), F.col("hours")).otherwise(0).cast("int")
    return days.select(*PLACE, "date", hours.alias("hours"),
                      F.greatest(F.lit(24) - hours, F.lit(0)).cast("int").alias("missing_hours"))


def daily_completeness(silver: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Per date: places with rows, places with every hour, and their share.

    A place is complete on a date when it holds ``hours_per_day`` distinct
    hours there; the share watches the feed's health over time.
    """
    rows = _known_place(silver).where(F.col("date").isNotNull())
    per_place = rows.groupBy(*PLACE, "date").agg(F.countDistinct("hour").alias("_h"))
    return per_place.groupBy("date").agg(
        F.count(F.lit(1)).alias("places"),
        F.sum((F.col("_h") >= hours_per_day).cast("bigint")).alias("complete_places"),
    ).withColumn("complete_share", F.col("complete_places") / F.col("places"))


def silver_duplicate_keys(silver: DataFrame) -> DataFrame:
    """Place-hour keys held more than once, with the number of distinct value sets."""
    values = F.struct("hourly_temp", "hourly_humidity", "condition", "avg_daily_temp")
    # count(DISTINCT struct) skips a NULL struct only; a struct of NULLs counts.
    return (silver.groupBy("city", "country", "date", "hour")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(values).alias("versions"))
            .where(F.col("rows") > 1))


def day_hour_consistency(silver: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """The service's daily mean against the mean of the hours, per place and day."""
    rows = _known_place(silver).where(F.col("date").isNotNull())
    stats = rows.groupBy(*PLACE, "date").agg(
        F.countDistinct("avg_daily_temp").alias("daily_values"),
        F.min("avg_daily_temp").alias("daily_temp"),
        F.avg("hourly_temp").alias("hourly_mean"),
    ).where(F.col("daily_temp").isNotNull() & F.col("hourly_mean").isNotNull())
    diff = F.col("daily_temp") - F.col("hourly_mean")
    return stats.withColumn("diff", diff).withColumn("flagged", F.abs(F.col("diff")) > F.lit(tolerance))


def _daily_temps(silver: DataFrame) -> DataFrame:
    rows = _known_place(silver).where(F.col("date").isNotNull())
    return rows.groupBy(*PLACE, "date").agg(
        F.max("hourly_temp").alias("max_temp"), F.avg("hourly_temp").alias("day_mean"))


def hottest_days(silver: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` days per place by highest hourly temperature, ties to the earlier date."""
    days = _daily_temps(silver).where(F.col("max_temp").isNotNull())
    w = Window.partitionBy(*PLACE).orderBy(F.desc("max_temp"), F.asc("date"))
    return (days.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select(*PLACE, "rank", "date", "max_temp"))


def rolling_week_temperature(silver: DataFrame, days: int = 7) -> DataFrame:
    """Moving average over ``days`` calendar days of the daily mean temperature."""
    daily = _daily_temps(silver).where(F.col("day_mean").isNotNull()).withColumn("_d", day_number(F.col("date")))
    w = Window.partitionBy(*PLACE).orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(*PLACE, "date", "day_mean",
                        F.count("day_mean").over(w).cast("int").alias("window_days"),
                        F.avg("day_mean").over(w).alias("week_mean"))


def heat_wave_runs(silver: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive hot days per place.

    Gaps and islands: among hot days, ``day_number - row_number`` is constant
    exactly along a run of consecutive dates.
    """
    hot = _daily_temps(silver).where(F.col("max_temp") >= F.lit(threshold))
    w = Window.partitionBy(*PLACE).orderBy("date")
    runs = hot.withColumn("_run", day_number(F.col("date")) - F.row_number().over(w))
    return (runs.groupBy(*PLACE, "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.max("max_temp").alias("peak_temp"))
            .where(F.col("days") >= min_days).drop("_run"))


def daylight_length(silver: DataFrame) -> DataFrame:
    """Minutes from sunrise to sunset per place and day, from the 12-hour clock text."""
    rows = _known_place(silver).where(F.col("date").isNotNull())
    distinct = rows.select(*PLACE, "date", "sunrise", "sunset").distinct()
    minutes = clock12_minutes(F.col("sunset")) - clock12_minutes(F.col("sunrise"))
    return distinct.withColumn("daylight_minutes", minutes.cast("int"))


def temperature_anomalies(silver: DataFrame, z_limit: float = 2.5) -> DataFrame:
    """Days whose mean temperature lies ``z_limit`` population deviations from the place's mean."""
    daily = _daily_temps(silver).where(F.col("day_mean").isNotNull())
    w = Window.partitionBy(*PLACE)
    scored = (daily.withColumn("_mu", F.avg("day_mean").over(w))
              .withColumn("_sigma", F.stddev_pop("day_mean").over(w)))
    z = (F.col("day_mean") - F.col("_mu")) / F.col("_sigma")
    return (scored.where(F.col("_sigma") > 0).withColumn("z", z)
            .where(F.abs(F.col("z")) >= F.lit(z_limit)).select(*PLACE, "date", "day_mean", "z"))


def location_freshness(silver: DataFrame) -> DataFrame:
    """Per place: rows, latest data date and latest merge time."""
    return _known_place(silver).groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("rows"), F.max("date").alias("last_date"), F.max("updated_at").alias("last_update"))


def late_arrival_report(silver: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per place: rows, rows merged more than ``late_after_days`` after their date, worst lag."""
    from stratus.functions.time import local_date
    rows = silver.where(F.col("date").isNotNull())
    lag = days_between(local_date(F.col("updated_at"), "UTC"), F.col("date"))
    return rows.withColumn("_lag", lag).groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("_lag") > late_after_days).cast("bigint")).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def diurnal_temperature_model(silver: DataFrame) -> DataFrame:
    """Least-squares offset of hourly temperature from the day's average, per place and hour.

    For the model ``hourly = daily + offset(hour_of_day)`` the fit is the mean
    residual, and the RMSE is the population deviation of the residuals.
    """
    rows = _known_place(silver).where(
        F.col("hour").isNotNull() & F.col("hourly_temp").isNotNull() & F.col("avg_daily_temp").isNotNull())
    r = F.col("hourly_temp") - F.col("avg_daily_temp")
    return (rows.withColumn("hour_of_day", F.hour("hour").cast("int")).withColumn("_r", r)
            .groupBy(*PLACE, "hour_of_day")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("_r").alias("offset"), F.stddev_pop("_r").alias("rmse")))


def hour_gap_fill(silver: DataFrame) -> DataFrame:
    """Linearly interpolated temperature for whole hours missing inside a place's day.

    Present hours hold the mean temperature of their rows. Between two
    neighbouring present hours ``a < b`` each whole hour strictly inside gets
    ``t_a + (t_b - t_a) * (h - a) / (b - a)``. No extrapolation. A row's hour
    may lie on another day than its date; only hours of the date are filled.
    """
    rows = _known_place(silver).where(
        F.col("date").isNotNull() & F.col("hour").isNotNull() & F.col("hourly_temp").isNotNull())
    present = rows.groupBy(*PLACE, "date", "hour").agg(F.avg("hourly_temp").alias("t"))
    w = Window.partitionBy(*PLACE, "date").orderBy("hour")
    pairs = (present.withColumn("b", F.lead("hour").over(w)).withColumn("tb", F.lead("t").over(w))
             .where(F.col("b").isNotNull()))
    a_s = wall_clock_seconds(F.col("hour"))
    b_s = wall_clock_seconds(F.col("b"))
    midnight = F.unix_date("date").cast("bigint") * 86400
    first = F.greatest((F.floor(a_s / 3600) + 1) * 3600, midnight)
    last = F.least(F.floor((b_s - 1) / 3600) * 3600, midnight + 23 * 3600)
    gaps = pairs.select(*PLACE, "date", a_s.alias("a"), b_s.alias("b_s"), F.col("t").alias("ta"), "tb",
                        first.alias("_first"), last.alias("_last"))
    gaps = gaps.where(F.col("_first") <= F.col("_last")).select(
        *PLACE, "date", "a", "b_s", "ta", "tb",
        F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(3600).cast("bigint"))).alias("h"))
    filled = F.col("ta") + (F.col("tb") - F.col("ta")) * (F.col("h") - F.col("a")) / (F.col("b_s") - F.col("a"))
    return gaps.select(*PLACE, "date", from_wall_clock_seconds(F.col("h")).alias("hour"), filled.alias("filled_temp"))


def condition_map(silver: DataFrame) -> DataFrame:
    """Each raw condition text with the tidy spelling that most rows of the same condition have, and its rows.

    Texts are the same condition if they differ in white space and case alone.
    """
    raw = silver.where(F.col("condition").isNotNull()).groupBy(F.col("condition").alias("raw_condition")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("_tidy", tidy(F.col("raw_condition")))
    spellings = raw.groupBy(F.lower("_tidy").alias("_same"), "_tidy").agg(F.sum("rows").alias("n"))
    chosen = spellings.groupBy("_same").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("_tidy").alias("t")))["t"].alias("condition"))
    return raw.join(chosen, F.lower("_tidy") == F.col("_same")).select("raw_condition", "condition", "rows")
