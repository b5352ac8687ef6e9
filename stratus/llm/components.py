"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``; the label is the smallest node of its component.

    Each round every node takes the smallest label among its neighbours and
    then that label's own label, so chains shorten by half and more. Only
    sums and minima cross the shuffle, never a node's list of neighbours.
    """
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("label"), F.lit(True).alias("changed")), "labels")
    while not labels.where("changed").isEmpty():
        known = labels.select(F.col("node").alias("of"), F.col("label").alias("its"))
        near = both.join(known, both["b"] == known["of"]).groupBy("a").agg(F.min("its").alias("near"))
        hooked = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        labels = stage(hooked.join(known, hooked["label"] == known["of"]).select(
            "node", F.least("label", "its").alias("label"), (F.least("label", "its") != F.col("old")).alias("changed")),
            "labels")
    return labels.drop("changed")
