"""Repeated passages: every document written as pieces of earlier ones (relative Lempel-Ziv).

A document is factored greedily against indexed reference blocks: from each
place the longest stretch that the block also holds. Factors of 13 words and
more are repeats. A block that shares no passage with a document can
contribute none, so documents only visit blocks with which they share an
anchor: in every 13 words, the five words in a row with the smallest code. The
block of an anchor is the first document that holds it. A repeat may cross the
edge of a factor and come from another document than that first one. The windows
at the edges are therefore checked once more, against each other. No repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratus.llm.staging import stage
from stratus.llm.words import run_codes, window_anchors, word_codes
from stratus.sources.tables import read_table

WINDOW, ANCHOR = 13, 5
ROWS_AT_ONCE = 250
VISITS_PER_BLOCK = 500
BROADCAST_ITEMS = 2_000_000
LAST = (1 << 63) - 1


class Block:
    """An indexed reference block: the words of one document, or of several that share an id."""

    def __init__(self, texts: list[np.ndarray], window: int = WINDOW):
        self.window = window
        self.words = np.concatenate(texts)
        starts = np.cumsum([0, *map(len, texts)])
        codes = [run_codes(t, window) for t in texts]
        places = np.concatenate([np.arange(len(c)) + s for c, s in zip(codes, starts)])
        codes = np.concatenate(codes)
        order = np.argsort(codes, kind="stable")
        self.codes, self.places = codes[order], places[order]
        self.ends = np.repeat(starts[1:], [len(t) for t in texts])
        self.anchors = np.sort(np.concatenate([run_codes(t, ANCHOR) for t in texts]))

    def factors(self, words: np.ndarray, codes: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Greedy factors ``(start, end)`` of at least a window, and for each window (of these ``codes``) whether one covers it."""
        at = _places(self.codes, codes)
        held = at >= 0
        hits, place = np.flatnonzero(held), self.places[at[held]]
        found, covered, at = [], np.zeros(len(codes), bool), 0
        while (k := np.searchsorted(hits, at)) < len(hits):
            start, there = int(hits[k]), int(place[k])
            most = min(len(words) - start, int(self.ends[there]) - there)
            differ = words[start:start + most] != self.words[there:there + most]
            length = int(differ.argmax()) if differ.any() else most
            if length >= self.window:
                found.append((start, start + length))
                covered[start:start + length - self.window + 1] = True
            # The next factor may begin inside this one, so that windows across its edge are checked too.
            at = start + max(1, length - self.window + 1)
        return found, covered


def _places(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value first stands in ``ordered``, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def _keyed(docs: DataFrame) -> DataFrame:
    """``text`` with the order of its document (rows without an id come last) and a code that tells rows of one id apart."""
    order, row = _order_and_row(docs)
    return docs.select(order.alias("id"), row.alias("row"), docs["text"].alias("text"))


def _order_and_row(docs: DataFrame) -> tuple[Column, Column]:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST)), F.xxhash64(docs["text"])


def _anchors(keyed: DataFrame, window: int) -> DataFrame:
    """The anchors of every text with their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                words, counts = word_codes(*part["text"].to_pylist())
                _, places, codes = window_anchors(words, counts, window, ANCHOR)
                ends = np.cumsum(counts)
                text = np.searchsorted(ends, places, side="right")
                yield pa.RecordBatch.from_pydict({
                    "anchor": codes, "id": part["id"].to_numpy()[text], "row": part["row"].to_numpy()[text],
                    "at": (places - ends[text] + counts[text]).astype("int32")})

    return keyed.where("text is not null").mapInArrow(run, "anchor long, id long, row long, at int")


def _visits(keyed: DataFrame, window: int) -> DataFrame:
    """Which part of which text visits which block: ``(id, row, block, share, low, high)``.

    The visits of a block are divided into shares of bounded size, each of which gets a copy of the block.
    """
    first = _anchors(keyed, window).groupBy("anchor").agg(F.min("id").alias("block"), F.max("id").alias("last")).where(
        "block < last").select(F.col("anchor").alias("_anchor"), "block")
    first = stage(first, "passage-anchors")
    anchors = _anchors(keyed, window)
    visits = stage(anchors.join(first, (anchors["anchor"] == first["_anchor"]) & (anchors["id"] > first["block"])).groupBy(
        "id", "row", "block").agg(F.min("at").alias("low"), F.max("at").alias("high")), "passage-visits")
    shares = visits.groupBy(F.col("block").alias("_block")).agg(F.ceil(F.count("*") / VISITS_PER_BLOCK).alias("shares"))
    return visits.join(shares, visits["block"] == shares["_block"]).select(
        "id", "row", "block", F.pmod(F.xxhash64("id", "row"), "shares").alias("share"), "shares",
        (F.col("low") - (window - ANCHOR)).alias("low"), (F.col("high") + window).alias("high"))


def _joined(left: DataFrame, right: DataFrame, keys: list[str], items: int) -> DataFrame:
    """``left`` with the columns of ``right``, which is broadcast if it holds few enough items."""
    return left.join(F.broadcast(right) if items <= BROADCAST_ITEMS else right, keys, "left")


def _dealt_words(keyed: DataFrame, visits: DataFrame) -> DataFrame:
    """The words of blocks (``row`` is NULL) and of the parts that visit them, by block and share."""
    n = visits.count()
    per_text = visits.groupBy("id", "row").agg(F.collect_list(F.struct("block", "share", "low", "high")).alias("visits"))
    blocks = visits.groupBy(F.col("block").alias("id")).agg(F.first("shares").alias("shares"))
    wanted = _joined(_joined(keyed, per_text, ["id", "row"], n), blocks, ["id"], n).where("visits is not null or shares is not null")
    schema = pa.schema([("block", pa.int64()), ("share", pa.int64()), ("id", pa.int64()), ("row", pa.int64()),
                        ("start", pa.int32()), ("words", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, rows = batch.slice(start, ROWS_AT_ONCE), []
                all_words, counts = word_codes(*part["text"].to_pylist())
                for r, words in zip(part.drop_columns("text").to_pylist(), np.split(all_words, np.cumsum(counts)[:-1])):
                    rows += [(r["id"], share, None, None, 0, words.tobytes()) for share in range(r["shares"] or 0)]
                    for v in r["visits"] or ():
                        low = max(0, v["low"])
                        rows.append((v["block"], v["share"], r["id"], r["row"], low, words[low:v["high"]].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return wanted.mapInArrow(run, "block long, share long, id long, row long, start int, words binary")


def _factored(dealt: DataFrame, window: int) -> DataFrame:
    """Factors ``(id, row, start, end)``, and with their ``code`` the windows that no factor covers but another block may."""
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield from batch.slice(start, ROWS_AT_ONCE).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple[np.ndarray, ...]] = []

        def written() -> pa.RecordBatch:
            row_id, row, start, end, code, is_factor = (np.concatenate(c) for c in zip(*made))
            made.clear()
            return pa.RecordBatch.from_pydict({
                "id": row_id, "row": row, "start": start.astype("int32"), "end": end.astype("int32"),
                "code": pa.array(code, mask=is_factor)})

        for _, rows in groupby(rows_of(batches), key=itemgetter("block", "share")):
            texts, block = [], None
            for r in rows:
                words = np.frombuffer(r["words"], dtype="uint32")
                if r["row"] is None:
                    texts.append(words)
                    continue
                block = block or Block(texts, window)
                codes = run_codes(words, window)
                factors, covered = block.factors(words, codes)
                open_ = np.flatnonzero(~covered)
                if len(open_):
                    anchors = window_anchors(words, np.array([len(words)]), window, ANCHOR)[0]
                    open_ = open_[_places(block.anchors, anchors[open_]) >= 0]
                spans = np.array(factors, dtype="int64").reshape(-1, 2)
                start = np.concatenate([spans[:, 0], open_])
                n = len(start)
                made.append((np.full(n, r["id"]), np.full(n, r["row"]), start + r["start"],
                             np.concatenate([spans[:, 1], open_ + window]) + r["start"],
                             np.concatenate([np.zeros(len(spans), "int64"), codes[open_]]),
                             np.arange(n) < len(spans)))
                if len(made) >= ROWS_AT_ONCE:
                    yield written()
        if made:
            yield written()

    # A fixed number of partitions: Spark would merge small ones, though they take long.
    parts = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = dealt.repartition(parts, "block", "share").sortWithinPartitions("block", "share", F.col("row").asc_nulls_first())
    return together.mapInArrow(run, "id long, row long, start int, end int, code long")


def repeated_spans(keyed: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(id, row, spans)``: the word spans of each text that stand in a document with a smaller id."""
    visits = stage(_visits(keyed, window), "passage-visits")
    found = stage(_factored(_dealt_words(keyed, visits), window), "passage-factors")
    edges = found.where("code is not null")
    again = edges.groupBy(F.col("code").alias("_code")).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    crossing = edges.join(again, (F.col("code") == F.col("_code")) & (F.col("id") > F.col("first")))
    spans = found.where("code is null").select("id", "row", "start", "end").unionByName(crossing.select("id", "row", "start", "end"))
    return spans.groupBy("id", "row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


@F.pandas_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())]))
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Words of each text, how many of them lie in its spans, and the others joined by single spaces."""
    made = []
    for text, edges in zip(texts, spans):
        words = (text or "").encode().split()
        kept, at = [], 0
        for start, end in () if edges is None else edges.reshape(-1, 2):
            kept += words[at:start]
            at = max(at, end)
        kept += words[at:]
        made.append((len(words), len(words) - len(kept), None if text is None else b" ".join(kept).decode()))
    return pd.DataFrame(made, columns=["n_words", "n_removed", "text"])


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document as ``doc`` with ``cut``: its words, those in repeated passages, and the text of the others.

    A passage is repeated if ``window`` words in a row also stand in a
    document with a smaller ``doc_id``. All passages are judged on the texts
    as given. NULL texts have no words and stay NULL. Rows that share a ``doc_id`` are one
    document and not held against each other; rows without one come after all others.
    """
    spans = stage(repeated_spans(_keyed(docs), window), "passage-spans")
    items = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    edges = F.flatten(F.transform("spans", lambda s: F.array(s["start"], s["end"])))
    order, row = _order_and_row(docs)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), order.alias("id"), row.alias("row"))
    return _joined(rows, spans.select("id", "row", edges.alias("spans")), ["id", "row"], items).select(
        "doc", without_spans("doc.text", "spans").alias("cut"))


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` whose ``text`` keeps only the words outside repeated passages."""
    return cut_repeats(docs, window).select(*(F.col("cut.text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns))


def passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, how many stand in repeated passages, and a digest of what is kept."""
    return cut_repeats(read_table(spark, tables, "documents")).select(
        "doc.doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.coalesce("cut.text", F.lit("")), 256).alias("kept_sha256"))
