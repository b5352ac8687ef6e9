"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables)`` and returns documents with the same
columns, the last one the packed pieces. Stages are written before the next one
reads them, so a lost executor or a stopped run costs at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from stratus.llm import mixing, near_copies, packing, quality_rules, secret_scan
from stratus.llm.staging import stage
from stratus.sources.tables import read_table


def reject_poor_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return near_copies.keep_one_per_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return packing.pack_documents(docs, packing.default_ranks_file())


STAGES = [
    ("quality rules", reject_poor_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
