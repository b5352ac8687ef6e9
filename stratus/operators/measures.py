"""Hourly measures beyond silver's own columns: wind, gusts, rain, pressure and cloud.

The documents carry them and silver leaves them out. A widened silver has them
as further columns, filled from the documents its rows came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratus.functions.json_docs import explode_documents, json_type
from stratus.operators.corrections import with_source
from stratus.operators.flatten import SILVER_NAMES, flatten_hours

MEASURES = ["wind_kph", "gust_kph", "precip_mm", "pressure_mb", "cloud"]
# A number as JSON writes it.
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def number(value: Column) -> Column:
    """A JSON number, also one written as a string, as DOUBLE; NULL for anything else."""
    kind = json_type(value)
    written = (kind == "string") & F.try_variant_get(value, "$", "string").rlike(_NUMBER)
    return F.when((kind == "number") | written, F.try_variant_get(value, "$", "double"))


def hours_with_measures(documents: DataFrame, measures: list[str], payload: str = "payload", **options) -> DataFrame:
    """The hours of ``flatten_hours`` with ``measures`` as further columns.

    Documents stored as structs have the fields of their type; measures outside it are NULL.
    """
    if not measures:
        return flatten_hours(documents, payload=payload, **options)
    dtype = documents.schema[payload].dataType
    if isinstance(dtype, StructType):
        held = dtype["forecast"].dataType["forecastday"].dataType.elementType["hour"].dataType.elementType.names
        hours = flatten_hours(documents, payload=payload, hour_fields={m: (m, "double") for m in measures if m in held}, **options)
        return hours.withColumns({m: F.lit(None).cast("double") for m in measures if m not in held})
    hours = flatten_hours(documents, payload=payload, hour_fields={m: (m, "variant") for m in measures}, **options)
    return hours.withColumns({m: number(F.col(m)) for m in measures})


def widened(silver: DataFrame, files: DataFrame) -> DataFrame:
    """Every silver row with the measures of the landed hour it came from.

    That hour equals the row in all values, so a later correction never
    lends its wind to the reading before it. Of several, the one in the file
    changed first counts, then the smallest path, then the smallest measures.
    Rows that no file explains have NULLs.
    """
    documents = explode_documents(files.select("file_path", "content", "size_bytes", "modified_at"))
    hours = hours_with_measures(documents, MEASURES, payload="doc", keep=("modified_at", "file_path"))
    rows = with_source(silver, hours, ["modified_at", "file_path", *MEASURES])
    return rows.select(*SILVER_NAMES, *(F.col(f"_source.{m}").alias(m) for m in MEASURES))
