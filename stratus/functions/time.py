"""Calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_date(instant: Column, zone: str) -> Column:
    """Calendar date of an instant (TIMESTAMP) on the wall clock of ``zone``.

    ``zone`` is a region id (``Asia/Bangkok``) or a fixed offset (``+07:00``).
    The instant is read on the session's wall clock and converted from there,
    so the result is the same under any session time zone.
    """
    return F.to_date(F.convert_timezone(None, F.lit(zone), instant))


def day_number(day: Column) -> Column:
    """Days since 1970-01-01, for range windows over dates."""
    return F.unix_date(day)


def days_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in days, as INT."""
    return F.datediff(later, earlier).cast("int")


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds of a wall-clock time (TIMESTAMP_NTZ) since 1970-01-01 00:00, as BIGINT.

    Built from the date and the clock fields, so no time zone (and no
    daylight-saving gap of the session's zone) takes part.
    """
    return (F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.second(ts))


def from_wall_clock_seconds(seconds: Column) -> Column:
    """The wall-clock time (TIMESTAMP_NTZ) of a whole number of seconds since 1970-01-01 00:00."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    rest = seconds - F.floor(seconds / 86400) * 86400
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.floor(rest / 3600).cast("int"),
                                F.floor((rest % 3600) / 60).cast("int"), (rest % 60).cast("decimal(8,6)"))


def known_zone(zone: Column) -> Column:
    """The time zone's name if Spark knows it, else NULL."""
    name = F.btrim(zone)
    return F.when((name != "") & F.concat(F.lit("2000-01-01 00:00:00 "), name).try_cast("timestamp").isNotNull(), name)


def wall_clock_instant(ts: Column, zone: str | Column) -> Column:
    """The instant (TIMESTAMP) of a wall-clock time (TIMESTAMP_NTZ) read in ``zone``.

    The wall clock is moved to UTC and turned into microseconds since the
    epoch from its fields, so no session time zone takes part.
    """
    utc = F.convert_timezone(zone if isinstance(zone, Column) else F.lit(zone), F.lit("UTC"), ts)
    micros = ((F.unix_date(F.to_date(utc)).cast("bigint") * 86400 + F.hour(utc) * 3600 + F.minute(utc) * 60)
              * 1000000 + (F.date_part(F.lit("SECOND"), utc) * 1000000).cast("bigint"))
    return F.timestamp_micros(micros)
