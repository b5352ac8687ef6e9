"""Paths of the landing zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the landing zone under the storage root; bronze names files
# relative to it.
RAW_PREFIX = "weather/raw/"


def folder_date(path: Column) -> Column:
    """The date of the ``date=YYYY-MM-DD`` folder in a path, else NULL."""
    text = F.regexp_extract(path, r"date=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", text).try_cast("date")


def relative_to_raw(path: Column, prefix: str = RAW_PREFIX) -> Column:
    """A landing path with the leading raw prefix removed (as bronze names it)."""
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def relative_to(path: Column, root: str) -> Column:
    """A file URI (as Spark reports it) relative to the folder ``root``.

    ``root`` may be a plain path or start with any file system; only its path
    part is matched, so ``file:/x`` and ``/x`` or ``s3a://b/x`` all work.
    Spark reports paths percent-encoded; they are decoded here.
    """
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, F.locate(root_path, decoded) + len(root_path), F.length(decoded))
