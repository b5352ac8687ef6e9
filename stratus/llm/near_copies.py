"""Near copies by a chosen-path join on five-word shingles.

Texts are sets of shingles. A run splits them on a sampled shingle, each part
on the next one, and so on: texts that still share a part after PATH splits may
be similar. A similar pair stays together in one run with a known chance at
least, so runs are repeated until the recall asked for is reached. Texts that ever
met, directly or through others, form a group. Within groups all sets are compared
exactly, in tasks of bounded size that return counts and classes, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.staging import stage, with_lookup
from stratus.llm.words import run_codes, word_codes
from stratus.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
PATH = 6
SHORT = 64
TEXTS_PER_SIDE = 768
COLUMNS_AT_ONCE = 4096
ROWS_AT_ONCE = 250


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, an empty one none."""
    tokens, _ = word_codes(text)
    return _distinct(run_codes(tokens, min(words, max(1, len(tokens))))) if len(tokens) else np.empty(0, dtype="int32")


def _distinct(codes: np.ndarray) -> np.ndarray:
    codes = np.sort((codes >> 32).astype("int32"))
    return codes[np.append(True, codes[1:] != codes[:-1])] if len(codes) else codes


def runs_for(recall: float, threshold: float = THRESHOLD, path: int = PATH) -> int:
    """How many runs find a pair at the threshold with the chance ``recall``."""
    return ceil(log(1 - recall) / log(1 - threshold ** path))


def _ranks(tokens: np.ndarray, odd: np.ndarray) -> np.ndarray:
    """A random rank of every shingle for each of the ``odd`` numbers."""
    rank = tokens.view("uint32").astype("uint64")[:, None] * odd[None, :]
    rank ^= rank >> np.uint64(32)
    return rank


def chosen_paths(tokens: np.ndarray, runs: int, path: int = PATH) -> np.ndarray:
    """The code of the path that a set takes in each run.

    A run gives every shingle a random rank and splits on the lowest one of a set, then on
    the next, so the path is the set of its lowest ones. In short sets the next ones depend on those
    before, which parts similar sets more often. They get new ranks for each split. Sets
    of middling size take both kinds of paths, since a similar set may be short or long.
    """
    odd = np.random.default_rng(runs).integers(0, 1 << 63, runs * path, dtype="uint64") * np.uint64(2) + np.uint64(1)
    chosen = []
    if len(tokens) > SHORT:
        chosen.append(np.partition(_ranks(tokens, odd[:runs]), path - 1, axis=0)[:path])
    if 0 < len(tokens) <= SHORT / THRESHOLD:
        chosen.append(_ranks(tokens, odd).min(axis=0).reshape(path, runs) + np.arange(1, path + 1, dtype="uint64")[:, None])
    for lowest in chosen:
        lowest *= np.uint64(0x9E3779B97F4A7C15)
        lowest ^= lowest >> np.uint64(29)
    codes = [lowest.sum(axis=0, dtype="uint64") * odd[:runs] for lowest in chosen]
    return np.concatenate(codes).view("int64") if codes else np.empty(0, "int64")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that a worker holds the Python objects of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _sets(docs: DataFrame, runs: int) -> DataFrame:
    """Every document with the key of its exact text, its shingles and the paths they take."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            tokens = [shingles(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "node": batch["node"], "tokens": pa.array(tokens, pa.list_(pa.int32())),
                "paths": pa.array([chosen_paths(t, runs) for t in tokens], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), text_key(docs).alias("node"), "text").mapInArrow(
        run, "doc_id long, node long, tokens array<int>, paths array<long>").withColumn("row", F.monotonically_increasing_id())


def text_key(docs: DataFrame):
    """A 64-bit key of the exact text; NULL counts as empty."""
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))


def _groups(texts: DataFrame) -> DataFrame:
    """``(node, label, size)`` of texts that share a path with others, directly or through them."""
    paths = texts.select("node", F.explode("paths").alias("path"))
    # Each part is joined through its first text, so a large part gives as many links as it has texts.
    shared = paths.groupBy("path").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    parts = stage(shared.select(F.col("path").alias("_path"), "first"), "join-parts")
    links = with_lookup(paths, parts, {"path": "_path"}, 1_000_000).where("node != first").select(
        F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    groups = stage(connected_components(links), "join-groups")
    sizes = groups.groupBy(F.col("label").alias("_label")).agg(F.count("*").alias("size"))
    return stage(groups.join(sizes, F.col("label") == F.col("_label")).select("node", "label", "size"), "join-members")


def similar_matrix(left: list[np.ndarray], right: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """For each set of ``left`` and each of ``right``, whether they are similar."""
    sizes = [np.array([len(t) for t in side]) for side in (left, right)]
    flat = [np.concatenate(side) for side in (left, right)]
    owner = [np.repeat(np.arange(len(n)), n) for n in sizes]
    held = np.sort(np.concatenate(flat[:1] if left is right else flat))
    shared = np.unique(held[1:][held[1:] == held[:-1]])
    common = np.zeros((len(left), len(right)), "float32")
    for start in range(0, len(shared), COLUMNS_AT_ONCE):
        some = shared[start:start + COLUMNS_AT_ONCE]
        holds = []
        for tokens, of, n in zip(flat, owner, sizes):
            at = np.minimum(np.searchsorted(some, tokens), len(some) - 1)
            hit = some[at] == tokens
            matrix = np.zeros((len(n), len(some)), "float32")
            matrix[of[hit], at[hit]] = 1
            holds.append(matrix)
        common += holds[0] @ holds[1].T
    common = common.astype("float64")
    return common >= threshold * (sizes[0][:, None] + sizes[1][None, :] - common)


def linked_texts(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text of a symmetric matrix its number of links and the first text of its class."""
    label, before = np.arange(len(similar)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(similar, label[None, :], len(similar)).min(axis=1))
        label = label[label]
    return similar.sum(axis=1), label


def _compare(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Per text with links its number ``n`` and another text ``b`` of its class, or itself, from each task that found some.

    Small groups share a task. The texts of a large one are dealt into sides, and each two sides
    meet in a task.
    """
    def run(table: pa.Table) -> pa.Table:
        node, label, right = (table[c].to_numpy() for c in ("node", "label", "right"))
        tokens, found = table["tokens"].to_numpy(), []
        order = np.lexsort((right, label))
        for part in np.split(order, np.flatnonzero(np.diff(label[order])) + 1):
            cut, sets = int((~right[part]).sum()), tokens[part]
            similar = np.zeros((len(part), len(part)), bool)
            if cut == len(part):
                similar = similar_matrix(sets, sets, threshold)
                np.fill_diagonal(similar, False)
            elif cut:
                similar[:cut, cut:] = similar_matrix(sets[:cut], sets[cut:], threshold)
                similar |= similar.T
            n, first = linked_texts(similar)
            found.append((node[part][n > 0], node[part][first[n > 0]], n[n > 0].astype("int64")))
        return pa.table(dict(zip("abn", map(np.concatenate, zip(*found)))))

    small = F.col("size") <= TEXTS_PER_SIDE
    tasks = max(1, members.where(small).count() // TEXTS_PER_SIDE)
    sides = F.when(small, 1).otherwise(F.ceil(F.col("size") / TEXTS_PER_SIDE)).cast("int")
    dealt = members.select(F.col("node").alias("_node"), "label", sides.alias("sides"), F.when(
        small, F.pmod(F.xxhash64("label"), F.lit(tasks))).otherwise(F.col("label")).alias("task"), small.alias("small"))
    placed = with_lookup(texts.select("node", "tokens"), stage(dealt, "join-tasks"), {"node": "_node"}, 1_000_000).where("label is not null")
    own = F.pmod(F.xxhash64("node"), "sides").cast("int")
    met = placed.select("node", "tokens", "label", "task", "small", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("sides") - 1)).alias("other"))
    return met.select("node", "tokens", "label", (F.col("other") < F.col("own")).alias("right"), F.struct(
        "small", "task", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("pair")).groupBy(
        "pair").applyInArrow(run, "a long, b long, n long")


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(documents, degrees, links)``: documents with their text's key, similar texts per text, and links that join each class."""
    rows = stage(_sets(docs, runs_for(recall, threshold)), "join-sets")
    copies = rows.groupBy(F.col("node").alias("_node")).agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    texts = with_lookup(rows, stage(copies.drop("n"), "join-copies"), {"node": "_node"}, max_rows=1_000_000).where(
        "first is null or first = row")
    found = stage(_compare(_groups(texts), texts, threshold), "join-found")
    degrees = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    return rows.select("doc_id", "node"), degrees, found.where("a != b").select("a", "b").distinct()


def near_copy_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every document with its class: texts linked directly or through others, and exact copies.

    ``class_id`` is the smallest ``doc_id`` of the class, ``n_links`` the number
    of different texts similar to this one.
    NULL texts count as empty; all empty texts are copies of each other.
    ``node`` is the key of the exact text, ``label`` that of the whole class.
    """
    rows, degrees, links = similar_texts(docs, threshold)
    linked = connected_components(links).join(degrees, "node")
    texts = rows.groupBy("node").agg(F.min("doc_id").alias("first")).join(linked, "node", "left").select(
        "node", "first", F.coalesce("label", "node").alias("label"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    texts = stage(texts, "join-texts")
    classes = texts.groupBy("label").agg(F.min("first").alias("class_id"))
    named = texts.join(classes, "label").select(
        F.col("node").alias("_node"), "class_id", "n_links", "label")
    return rows.join(named, rows["node"] == named["_node"]).select("doc_id", "class_id", "n_links", "node", "label")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near copies: the one with the smallest id."""
    classes = near_copy_classes(docs)
    first = F.col("doc_id").eqNullSafe(F.col("class_id"))
    keepers = classes.where(first).groupBy("label", F.col("class_id").alias("id")).agg(F.min("node").alias("text")).select(
        F.struct("id", F.coalesce("text", F.lit(0)).alias("text")).alias("key"))
    # One key of one type (a text's key is never NULL) serves both steps, so whole documents cross the shuffle once.
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.struct(
        docs["doc_id"].cast("long").alias("id"), text_key(docs).alias("text")).alias("key"))
    return keyed.join(keepers, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_copy_classes(read_table(spark, tables, "documents")).drop("node", "label")
