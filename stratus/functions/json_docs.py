"""Shapes of landed JSON text and the documents it holds.

A landed file is one JSON document, one top-level array of documents, or
JSON lines (one value per line). Text is JSON lines when each of several
non-blank lines parses on its own. Spark's JSON parser stops after the first
complete value, so every text is parsed inside an array that ends in a marker:
only text that is one value to its very end gives two elements.

Parsing stays in JVM expressions on variants. Only arrays too long to be one
value are cut into shorter ones first, which are then parsed in parallel. A key that a
document repeats holds its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.json_arrays import array_pieces

EMPTY, ARRAY, OBJECT, LINES, INVALID = "empty", "array", "object", "lines", "invalid"

_EDGE_SPACE = r"^\s+|\s+$"
_END = "end-of-text"
#: Longer texts are cut if they are arrays.
LONG_TEXT = 16_000_000


def parse_whole(text: Column) -> Column:
    """The one JSON value that ``text`` holds from start to end, else NULL."""
    inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{_END}"]'))), "$", "array<variant>")
    # A one-element array binds the parsed value, so it is parsed once.
    return F.transform(F.array(inside), lambda v: F.when(
        (F.size(v) == 2) & (F.try_variant_get(F.get(v, F.lit(1)), "$", "string") == _END), F.get(v, F.lit(0))))[0]


def _is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def cut_long_arrays(df: DataFrame, content: str, long_text: int) -> DataFrame:
    """Rows whose text is a long JSON array become several with shorter ones.

    ``first_doc`` is the position of a row's first element in its file. Without
    long texts, rows stay where they are.
    """
    size = F.octet_length(content)
    listed = F.col("size_bytes") if "size_bytes" in df.columns else size
    if df.where(listed > long_text).isEmpty():
        return df.withColumn("first_doc", F.lit(0).cast("long"))
    pieces = df.withColumn("_pieces", array_pieces(F.when(size > long_text, F.col(content))))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col(content).alias("text")))
    rows = pieces.withColumn("_piece", F.explode(F.coalesce("_pieces", whole)))
    # The pieces of a file come from one task and are parsed by many.
    return rows.withColumns({content: F.col("_piece.text"), "first_doc": F.col("_piece.first")}).drop("_pieces", "_piece").repartition(
        2 * df.sparkSession.sparkContext.defaultParallelism)


def with_documents(df: DataFrame, content: str = "content", long_text: int = LONG_TEXT) -> DataFrame:
    """Add ``shape`` (string), ``docs`` (array<variant>) and ``first_doc`` for a text column.

    ``docs`` holds the file's documents in order: the elements of an outer
    array, the one object, or the value of each non-blank line. It is empty
    for empty and invalid files. An array longer than ``long_text`` bytes gives several rows;
    ``first_doc`` says where in the file each one's documents begin.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = cut_long_arrays(df, content, long_text)
    text = F.regexp_replace(F.col(content), _EDGE_SPACE, "")
    staged = (
        df.withColumn("_text", text)
        .withColumn(
            "_lines",
            F.filter(F.split(F.col("_text"), "\n"), lambda l: F.regexp_replace(l, _EDGE_SPACE, "") != ""),
        )
        .withColumn("_n", F.size("_lines"))
        # One parse of the whole text, used when it is a single line or when
        # its lines do not all parse.
        .withColumn("_line_vals", F.when(F.col("_n") > 1, F.transform("_lines", parse_whole)))
        .withColumn("_lines_ok", F.when(F.col("_n") > 1, F.forall("_line_vals", lambda v: v.isNotNull())))
        .withColumn(
            "_whole",
            F.when((F.col("_n") == 1) | ~F.col("_lines_ok"), parse_whole(F.col("_text"))),
        )
    )
    whole = F.col("_whole")
    shape = (
        F.when(F.col("_n") == 0, F.lit(EMPTY))
        .when(whole.isNotNull() & _is_array(whole), F.lit(ARRAY))
        .when(whole.isNotNull() & _is_object(whole), F.lit(OBJECT))
        .when((F.col("_n") == 1) & whole.isNotNull(), F.lit(LINES))
        .when(F.col("_lines_ok"), F.lit(LINES))
        .otherwise(F.lit(INVALID))
    )
    empty_docs = F.array().cast("array<variant>")
    docs = (
        F.when(F.col("shape") == ARRAY, F.try_variant_get(whole, "$", "array<variant>"))
        .when(F.col("shape") == OBJECT, F.array(whole))
        .when((F.col("shape") == LINES) & (F.col("_n") == 1), F.array(whole))
        .when(F.col("shape") == LINES, F.col("_line_vals"))
        .otherwise(empty_docs)
    )
    return (
        staged.withColumn("shape", shape)
        .withColumn("docs", docs)
        .drop("_text", "_lines", "_n", "_line_vals", "_lines_ok", "_whole")
    )


def explode_elements(df: DataFrame, array, pos: str, value: str, *keep) -> DataFrame:
    """One row per element of ``array`` (position and value); no row for NULL or empty.

    ``posexplode_outer`` followed by a filter on the position: a plain
    ``explode`` makes the optimizer infer a ``size(array) > 0`` filter and
    push it below the projections that build the array, which evaluates
    (and parses) everything twice.
    """
    cols = list(keep) or ["*"]
    out = df.select(*cols, F.posexplode_outer(array).alias(pos, value))
    return out.where(F.col(pos).isNotNull())


def explode_documents(df: DataFrame, content: str = "content") -> DataFrame:
    """One row per document with ``doc_index`` (0-based) and ``doc`` (variant)."""
    docs = explode_elements(with_documents(df, content), F.col("docs"), "doc_index", "doc").drop("docs")
    return docs.withColumn("doc_index", F.col("doc_index") + F.col("first_doc")).drop("first_doc")


def count_documents(shaped: DataFrame, *file: str) -> DataFrame:
    """Shape and number of ``documents`` of each ``file`` in the rows of ``with_documents``."""
    return shaped.groupBy(*file).agg(F.max("shape").alias("shape"), F.sum(F.size("docs")).cast("int").alias("documents"))


def json_type(v: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object, string."""
    sch = F.schema_of_variant(v)
    return (
        F.when(sch.startswith("OBJECT"), F.lit("object"))
        .when(sch.startswith("ARRAY"), F.lit("array"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .when(sch == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )
