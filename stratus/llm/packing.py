"""Packing tokenised documents into fixed-length sequences by best-two-fit.

A bin is filled greedily with the longest pieces that fit. If a gap is left,
the bin's smallest piece is exchanged for two unpacked ones that fill the
expanded gap more tightly. Bins depend only on how many pieces of each length
are left, so the plan is made on the histogram of lengths (at most one entry
per length up to the capacity, whatever the number of documents) and each
filled bin is repeated as often as the histogram allows. The pieces then look
up their places in parallel by their rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.staging import stage, with_lookup
from stratus.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 2
#: The one string that the vocabulary's tokenizer takes for a token of its own wherever it stands in a text.
CONTROL = "<|endoftext|>"
EXCHANGED_GAPS = (1, 2, 4, 8, 16, 32, 64, 128)
# How the vocabulary splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def load_encoding(ranks_file: str):
    """The byte-level BPE of ``ranks_file`` (lines of base64 bytes and rank); the control string takes the id after them."""
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={CONTROL: len(ranks)})


def cut(n_tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((s, capacity) for s in range(first, n_tokens, capacity))]


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``text`` (NULL: empty), end each document with its own token, and cut it into pieces.

    One row per piece, with a checksum of its ids (and the ids themselves if
    ``keep_ids``). ``task`` and ``nth`` number the pieces of equal length
    within the task that made them.
    """
    ids_type = ", ids array<int>" if keep_ids else ""
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long" + ids_type)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, task, seen = load_encoding(ranks_file), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END_OF_TEXT).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    part = ids[start:start + length]
                    row = (doc_id, piece, start, length, zlib.crc32(part.tobytes()), task, seen[length])
                    rows.append((*row, part.astype("int32")) if keep_ids else row)
                    seen[length] += 1
            made = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
            made["doc_id"] = made["doc_id"].astype("Int64")
            yield made

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)


def best_two_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Bins as ``(piece lengths, how many such bins)`` that together take every counted piece.

    Exchanges for the sake of tiny gaps use up short pieces that later bins
    need. The plan is therefore made for several least gaps worth an exchange,
    and the one with the fewest bins is taken.
    """
    plans = (_fill_bins(counts, capacity, least_gap) for least_gap in EXCHANGED_GAPS)
    return min(plans, key=lambda bins: sum(times for _, times in bins))


def _fill_bins(counts: dict[int, int], capacity: int, least_gap: int) -> list[tuple[list[int], int]]:
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    bins = []
    while lengths:
        filled, gap = Counter(), capacity
        spare = lambda length: left[length] - filled[length]
        at = len(lengths)
        while (at := bisect_right(lengths, gap, 0, at)) > 0:
            length = lengths[at - 1]
            if take := min(spare(length), gap // length):
                filled[length] += take
                gap -= take * length
            at -= 1
        while gap >= least_gap and (pair := _tighter_pair(lengths, spare, min(filled), gap)):
            smallest = min(filled)
            filled[smallest] -= 1
            filled += Counter(pair)
            gap += smallest - sum(pair)
        times = min(left[length] // n for length, n in filled.items())
        bins.append((sorted(filled.elements(), reverse=True), times))
        for length, n in filled.items():
            left[length] -= n * times
        lengths = [length for length in lengths if left[length]]
    return bins


def _tighter_pair(lengths: list[int], spare, smallest: int, gap: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum above ``smallest`` that fits into ``gap + smallest``."""
    room, best, pair = gap + smallest, smallest, None
    low, high = 0, bisect_right(lengths, room) - 1
    while low <= high and best < room:
        a, b = lengths[low], lengths[high]
        if a + b > room or spare(b) < 1:
            high -= 1
        elif spare(a) < 1 + (a == b):
            low += 1
        else:
            if a + b > best:
                best, pair = a + b, (a, b)
            low += 1
    return pair


def places(bins: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows ``(first rank, first sequence, offset)`` sorted by rank: which pieces go where."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequence = Counter(), 0
    for lengths, times in bins:
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, dtype="int64") for length, rows in slots.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``. ``pieces`` come from ``token_pieces``, staged."""
    totals = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(totals.select(F.col("length").alias("_length"), F.col("task").alias("_task"), "n",
                                 F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "packing-ranks")
    counts = {r["_length"]: r["n"] for r in starts.groupBy("_length").agg(F.sum("n").alias("n")).collect()}
    plan = places(best_two_fit(counts, capacity))
    ranked = with_lookup(pieces, starts.drop("n"), {"length": "_length", "task": "_task"}, max_rows=300_000)
    ranked = ranked.withColumn("rank", F.col("first") + F.col("nth")).drop("first", "nth", "task")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        out = np.empty((len(ranks), 2), dtype="int64")
        for value in np.unique(lengths):
            of = lengths == value
            slots = plan[value]
            slot = slots[np.searchsorted(slots[:, 0], ranks[of], side="right") - 1]
            out[of, 0], out[of, 1] = slot[:, 1] + ranks[of] - slot[:, 0], slot[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(*(c for c in ranked.columns if c != "rank"), "place.sequence_id", "place.offset")


def assemble(packed: DataFrame) -> DataFrame:
    """One row per sequence with its token ids in order; ``packed`` kept its ids."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(ordered.alias("p")).select(
        "sequence_id", F.col("p.doc_id").alias("doc_ids"), F.flatten("p.ids").alias("ids"))


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece with its place. No documents, no rows."""
    return pack(stage(token_pieces(docs, ranks_file, capacity), "packing-pieces"), capacity)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with the vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, tables, "documents"), default_ranks_file())


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
