"""Typed access to weather documents, stored as structs or as variants.

Bronze tables keep each document whole. A table written by Spark from typed
data holds it as a STRUCT; a table loaded from raw JSON holds it as a VARIANT.
``Doc`` reads the same paths from either, so the flatten and the checks are
written once. Struct access keeps nested-column pruning at the Parquet scan;
variant access reads shredded fields where the writer shredded them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType


class Doc:
    """Path access on a document column of either representation."""

    def __init__(self, col: Column, is_variant: bool, strict: bool = False):
        self.col = col
        self.is_variant = is_variant
        self.strict = strict

    @staticmethod
    def of(df, name: str = "payload", strict: bool = False) -> "Doc":
        dtype = df.schema[name].dataType
        if not isinstance(dtype, (StructType, VariantType)):
            raise TypeError(f"column {name} must be a struct or a variant, not {dtype.simpleString()}")
        return Doc(F.col(name), isinstance(dtype, VariantType), strict)

    def wrap(self, col: Column) -> "Doc":
        return Doc(col, self.is_variant, self.strict)

    def get(self, path: str, dtype: str) -> Column:
        """The value at a dotted path, cast to ``dtype``; NULL when absent.

        Variant values that do not cast give NULL (``try_variant_get``) unless
        the accessor is strict. Keys are case-sensitive in both forms.
        """
        if self.is_variant:
            fn = F.variant_get if self.strict else F.try_variant_get
            return fn(self.col, "$." + path, dtype)
        value = self.col
        for part in path.split("."):
            value = value.getField(part)
        return value.cast(dtype) if self.strict else value.try_cast(dtype)

    def array(self, path: str) -> Column:
        """The array at a path (array of structs or of variants), NULL if not an array."""
        if self.is_variant:
            return F.try_variant_get(self.col, "$." + path, "array<variant>")
        value = self.col
        for part in path.split("."):
            value = value.getField(part)
        return value
