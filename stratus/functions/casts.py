"""Typed casts of weather values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock text of an hour and a day as the weather service sends them.
HOUR_FORMAT = "yyyy-MM-dd HH:mm"
DAY_FORMAT = "yyyy-MM-dd"


def whole_number(value: Column) -> Column:
    """Round half away from zero to a BIGINT (74.5 -> 75, -74.5 -> -75).

    The value goes through DECIMAL first, so the rounding works on the
    decimal text of the number and never truncates (a plain cast of 74.6
    would give 74).
    """
    return F.round(value.try_cast("decimal(38,10)"), 0).try_cast("bigint")


def to_date_text(text: Column, strict: bool = False) -> Column:
    """Parse ``YYYY-MM-DD`` text; unparsable text is NULL unless ``strict``."""
    return text.cast("date") if strict else text.try_cast("date")


def to_local_hour(text: Column, strict: bool = False) -> Column:
    """Parse ``YYYY-MM-DD HH:mm`` wall-clock text to TIMESTAMP_NTZ."""
    return text.cast("timestamp_ntz") if strict else text.try_cast("timestamp_ntz")


def as_utc_timestamp(value) -> Column:
    """A literal instant from UTC wall-clock text (or an aware datetime).

    Text without an offset is read as UTC whatever the session time zone.
    """
    if isinstance(value, Column):
        return value.cast("timestamp")
    if hasattr(value, "isoformat"):
        value = value.isoformat()
    text = str(value).strip()
    has_offset = text.endswith("Z") or (len(text) > 19 and text[19:20] in "+-") or text[-6:-5] in "+-"
    return F.lit(text if has_offset else text + "+00:00").cast("timestamp")


def as_wall_clock(value) -> Column:
    """A literal wall-clock time (TIMESTAMP_NTZ)."""
    return F.lit(str(value)).cast("timestamp_ntz")
