"""Inventory of the field paths of JSON documents.

Documents are walked level by level with ``explode``: objects through their
key-value pairs and arrays through their elements. Each level is one narrow
stage and is checkpointed, so the plan does not grow with the nesting depth;
the number of levels is the deepest nesting, a property of the feed and not
of its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.json_docs import explode_elements, json_type

def field_paths(docs: DataFrame, doc_id: str = "doc_id", doc: str = "doc") -> DataFrame:
    """One row per value below each document's root: ``doc_id, path, json_type``.

    Object keys are joined with ``.``; the elements of an array at ``a.b``
    are at ``a.b[]``.
    """
    level = docs.select(F.col(doc_id).alias("doc_id"), F.lit("").alias("path"), F.col(doc).alias("v"))
    child = "struct<path:string,v:variant>"
    found = []
    # Documents are finite, so the walk ends after the deepest nesting level.
    while True:
        path, v = F.col("path"), F.col("v")
        entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
        of_object = F.transform(entries, lambda e: F.struct(
            F.when(path == "", e["key"]).otherwise(F.concat(path, F.lit("."), e["key"])).alias("path"),
            e["value"].alias("v")))
        of_array = F.transform(F.try_variant_get(v, "$", "array<variant>"),
                               lambda x: F.struct(F.concat(path, F.lit("[]")).alias("path"), x.alias("v")))
        empty = F.array().cast(f"array<{child}>")
        children = F.concat(F.coalesce(of_object, empty), F.coalesce(of_array, empty))
        # One generator per level keeps the partition count of the parents.
        level = (explode_elements(level.where(v.isNotNull()), children, "_i", "_c", "doc_id")
                 .select("doc_id", "_c.path", "_c.v").checkpoint(eager=True))
        if level.isEmpty():
            break
        found.append(level.select("doc_id", "path", json_type(F.col("v")).alias("json_type")))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id string, path string, json_type string")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def inventory(paths: DataFrame) -> DataFrame:
    """Per path: documents carrying it and its sorted JSON types.

    Documents and types are counted apart, so no group ever holds more than
    one row per document (documents) or per type (at most six).
    """
    docs = paths.select("path", "doc_id").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("documents"))
    types = (paths.select("path", "json_type").distinct().groupBy("path")
             .agg(F.array_join(F.array_sort(F.collect_list("json_type")), ",").alias("json_types")))
    return docs.join(types, "path")


def drift_between_runs(bronze: DataFrame, payload: str = "payload") -> DataFrame:
    """Field paths that appear or vanish from one load run to the next.

    A path is present in a run when some document of the run holds a
    non-null value there. Each run is compared with the run loaded just
    before it (load runs are few, one per schedule slot, so ordering them is
    cheap); the first run has nothing to compare with.
    """
    from pyspark.sql import Window
    from pyspark.sql.types import VariantType

    col = F.col(payload)
    doc = col if isinstance(bronze.schema[payload].dataType, VariantType) else F.to_variant_object(col)
    docs = bronze.select(F.col("load_ts").alias("doc_id"), doc.alias("doc"))
    present = (field_paths(docs).where(F.col("json_type") != "null")
               .select(F.col("doc_id").alias("load_ts"), "path").distinct())
    runs = bronze.select("load_ts").distinct()
    runs = runs.withColumn("previous_load_ts", F.lag("load_ts").over(Window.orderBy("load_ts"))).where(
        F.col("previous_load_ts").isNotNull())
    now = present.join(runs, "load_ts")
    before = present.withColumnRenamed("load_ts", "previous_load_ts").join(runs, "previous_load_ts")
    appeared = now.join(present.withColumnRenamed("load_ts", "previous_load_ts"), ["previous_load_ts", "path"],
                        "left_anti").withColumn("change", F.lit("appeared"))
    vanished = before.join(present, ["load_ts", "path"], "left_anti").withColumn("change", F.lit("vanished"))
    cols = ["load_ts", "previous_load_ts", "path", "change"]
    return appeared.select(*cols).unionByName(vanished.select(*cols))
