"""Text normalisation of condition names, clock times and query texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around condition text: ASCII white space and the
# no-break space U+00A0.
_EDGE_SPACE = r"^[\s\x{00A0}]+|[\s\x{00A0}]+$"


def normalize_condition(text: Column) -> Column:
    """Condition text without surrounding white space (NBSP included), lower-cased."""
    return F.lower(F.regexp_replace(text, _EDGE_SPACE, ""))


def tidy(text: Column) -> Column:
    """Text without white space around it and with one space for each run of it inside; all of Unicode's white space counts."""
    # Java's class lacks none of the characters that have the property White_Space.
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), "^ | $", "")


def normalize_query(text: Column) -> Column:
    """Query text trimmed, inner runs of white space made one space, lower-cased."""
    squeezed = F.regexp_replace(text, r"\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))


def clock12_minutes(text: Column) -> Column:
    """Minutes after midnight of ``hh:mm AM``/``hh:mm PM`` text, else NULL.

    12:xx AM is just after midnight and 12:xx PM just after noon. Surrounding
    spaces and the case of the suffix do not matter.
    """
    pattern = r"^\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*$"
    hh = F.regexp_extract(text, pattern, 1)
    mm = F.regexp_extract(text, pattern, 2)
    ampm = F.upper(F.regexp_extract(text, pattern, 3))
    matched = text.rlike(pattern)
    h = hh.try_cast("int")
    m = mm.try_cast("int")
    valid = matched & (h >= 1) & (h <= 12) & (m <= 59)
    hour24 = (h % 12) + F.when(ampm == "PM", F.lit(12)).otherwise(F.lit(0))
    return F.when(valid, hour24 * 60 + m).cast("int")
