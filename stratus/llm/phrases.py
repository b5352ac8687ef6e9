"""Collocations: phrases of two to four words that occur more often than their parts suggest.

Phrases are counted level by level. One can only be frequent if its first and its last
words are, as phrases one word shorter. Those are broadcast as a double-array
trie. numpy moves the states of all text positions through it at once, word by
word. What is accepted at a position and at the next one is a candidate
together with the word that follows; every task counts its candidates, and
Spark sums the counts. A trie has a bounded size: if there are more frequent
phrases, they are dealt over several tries, and the texts are read once for each.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.staging import stage
from stratus.llm.words import coded_words, joined_bytes, marked
from stratus.sources.tables import read_table

MIN_COUNT, LONGEST, TOP = 30, 4, 2000
PHRASES_PER_TRIE = 4_000_000
ROWS_AT_ONCE, PARTIAL_COUNTS, POSITIONS_AT_ONCE = 250, 500_000, 2_000_000
UNKNOWN_LANGUAGE = "und"

PIECE_ENDS = b".,;:!?\n\v\f\r"
_ENDS, _BREAKS = marked(PIECE_ENDS), marked(PIECE_ENDS + b" \t")
_TO_SPACE = bytes.maketrans(PIECE_ENDS + b"\t", b" " * (len(PIECE_ENDS) + 1))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")


def word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, word, code, n)`` for every word, lower-cased (A-Z only)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                words = list(found)
                _, codes = coded_words(joined_bytes(words, b"\n")[0], _BREAKS)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(words), pa.string()), "word": pa.array([w.decode() for w in words], pa.string()),
                    "code": codes.view("int64"), "n": pa.array(found.values(), pa.int64())})
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts[lang].update(text.as_py().encode().lower().translate(_TO_SPACE).split())
            if sum(map(len, counts.values())) > PARTIAL_COUNTS:
                yield from counted()
        yield from counted()

    return _texts(docs).mapInArrow(run, "lang string, word string, code long, n long").groupBy("lang", "word", "code").agg(
        F.sum("n").alias("n"))


class DoubleArrayTrie:
    """Phrases of equal length, each a row of word codes, below a root for each language.

    A word is spelled in digits of one byte. The state after digit ``d`` in
    state ``s`` is the slot ``base[s] + d``, if ``owner`` of that slot is ``s``.
    """

    def __init__(self, langs: np.ndarray, phrases: np.ndarray, ids: np.ndarray):
        self.words = np.unique(phrases)
        self.digits = range(max(1, (len(self.words).bit_length() + 7) // 8))
        self.roots = {lang: i for i, lang in enumerate(np.unique(langs))}
        self.base, self.owner = np.zeros(len(self.roots), "int64"), np.full(len(self.roots), 1 << 40)
        labels = np.searchsorted(self.words, phrases) + 1
        state = np.array([self.roots[lang] for lang in langs], dtype="int64")
        for word in range(phrases.shape[1]):
            for digit in self.digits:
                state = self._add(state, labels[:, word] >> 8 * digit & 255)
        self.ids = np.full(len(self.base), -1)
        self.ids[state] = ids

    def _add(self, states: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Place the distinct transitions of one step; return the new state of each phrase.

        States with many transitions get 256 slots of their own. The others try
        places by chance, all at once, until none collides.
        """
        arcs, of = np.unique((states << 8) + digits, return_inverse=True)
        digit = arcs & 255
        parents, parent, n = np.unique(arcs >> 8, return_inverse=True, return_counts=True)
        base = np.zeros(len(parents), "int64")
        wide = n > 32
        base[wide] = len(self.owner) + 256 * np.arange(wide.sum())
        self._grow(256 * int(wide.sum()))
        own = wide[parent]
        self.owner[base[parent[own]] + digit[own]] = parents[parent[own]]
        self._grow(256 + 3 * int((~own).sum()))
        draw, open_ = np.random.default_rng(0), np.flatnonzero(~own)
        while len(open_):
            base[parent[open_]] = draw.integers(0, len(self.owner) - 255, len(parents))[parent[open_]]
            slot = base[parent[open_]] + digit[open_]
            _, same, times = np.unique(slot, return_inverse=True, return_counts=True)
            collides = np.zeros(len(parents), bool)
            collides[parent[open_[(self.owner[slot] >= 0) | (times[same] > 1)]]] = True
            fits = ~collides[parent[open_]]
            self.owner[slot[fits]] = parents[parent[open_[fits]]]
            open_ = open_[~fits]
        self.base[parents] = base
        return (base[parent] + digit)[of]

    def _grow(self, more: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(more, "int64")])
        self.owner = np.concatenate([self.owner, np.full(more, -1)])

    def accept(self, roots: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
        """The id of the phrase that starts at each word, or -1; all positions move on together."""
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        labels = np.where(self.words[at] == codes, at + 1, 0)
        live = np.flatnonzero((roots >= 0) & (labels > 0))
        live = live[live <= len(codes) - length]
        state = roots[live]
        for word in range(length):
            for digit in self.digits:
                slot = self.base[state] + (labels[live + word] >> 8 * digit & 255)
                fits = self.owner[slot] == state
                live, state = live[fits], slot[fits]
        ids = np.full(len(codes), -1)
        ids[live] = self.ids[state]
        return ids


def _extensions(texts: DataFrame, trie, length: int, complete: bool) -> DataFrame:
    """``(id, next, n)``: how often each phrase of the trie (``length`` words) is followed by each word.

    If the trie is ``complete``, the last words must be one of its phrases too.
    """
    def positions(batch: pa.RecordBatch, t: DoubleArrayTrie) -> tuple[np.ndarray, np.ndarray]:
        data, ends = joined_bytes([x.encode().lower() for x in batch["text"].to_pylist()], b"\n")
        starts, codes = coded_words(data, _BREAKS)
        piece = np.cumsum(_ENDS[data])[starts] if len(starts) else starts
        codes = codes.view("int64")
        root = np.array([t.roots.get(lang, -1) for lang in batch["lang"].to_pylist()])
        ids = t.accept(root[np.searchsorted(ends, starts, side="right")], codes, length)
        # The phrase and the word after it lie in one piece.
        n = max(0, len(codes) - length)
        found = (ids[:n] >= 0) & (piece[:n] == piece[length:])
        if complete:
            found &= ids[1:n + 1] >= 0
        found = np.flatnonzero(found)
        return ids[found], codes[found + length]

    def counted(made: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, following = (np.concatenate(c) for c in zip(*made))
        phrase, a = np.unique(ids, return_inverse=True)
        word, b = np.unique(following, return_inverse=True)
        accepted, state = np.unique(a * len(word) + b, return_inverse=True)
        return pa.RecordBatch.from_pydict({
            "id": phrase[accepted // max(1, len(word))], "next": word[accepted % max(1, len(word))],
            "n": np.bincount(state, minlength=len(accepted)).astype("int64")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                made.append(positions(batch.slice(start, ROWS_AT_ONCE), trie.value))
                if sum(len(ids) for ids, _ in made) > POSITIONS_AT_ONCE:
                    yield counted(made)
                    made = []
        if made:
            yield counted(made)

    return texts.mapInArrow(run, "id long, next long, n long")


def _tries(level: DataFrame, per_trie: int) -> Iterator[tuple[DoubleArrayTrie, bool]]:
    """Tries of at most about ``per_trie`` phrases that together hold the whole level, and whether one alone does."""
    parts = max(1, -(-level.count() // per_trie))
    for part in range(parts):
        rows = level.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "lang", "codes").toArrow()
        if rows.num_rows:
            codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
            yield DoubleArrayTrie(rows["lang"].to_numpy().astype(str), codes, rows["id"].to_numpy()), parts == 1


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST,
                     per_trie: int = PHRASES_PER_TRIE) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, size, f)`` of all phrases of up to ``longest`` words with ``min_count`` occurrences, and ``(lang, n)``."""
    spark, texts = docs.sparkSession, _texts(docs)
    counts = stage(word_counts(docs), "phrase-words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    number = F.monotonically_increasing_id().alias("id")
    level = stage(counts.where(F.col("n") >= min_count).select(
        number, "lang", F.col("word").alias("phrase"), F.array("code").alias("codes"), F.col("n").alias("f")), "phrases-1")
    words = level.select(F.col("lang").alias("_lang"), F.col("codes")[0].alias("_code"), F.col("phrase").alias("word"))
    levels = [level]
    for size in range(2, longest + 1):
        held = []
        for trie, complete in _tries(level, per_trie):
            shared = spark.sparkContext.broadcast(trie)
            held.append(stage(_extensions(texts, shared, size - 1, complete).groupBy("id", "next").agg(
                F.sum("n").alias("n")).where(F.col("n") >= min_count), f"phrases-{size}-counts"))
            shared.destroy()
        if not held:
            break
        longer = reduce(DataFrame.unionByName, held).join(level, "id").join(words, (F.col("lang") == F.col("_lang")) & (F.col("next") == F.col("_code")))
        level = stage(longer.select(number, "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat(
            "codes", F.array("next")).alias("codes"), F.col("n").alias("f")), f"phrases-{size}")
        levels.append(level)
    sized = [level.select("lang", "phrase", F.lit(size).alias("size"), "f") for size, level in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, sized), totals


def _part(phrase: str, start: Column, size: Column) -> Column:
    """``size`` words of a phrase from word ``start`` (1-based) on."""
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP,
                 per_trie: int = PHRASES_PER_TRIE) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    A phrase scores twice the share of its occurrences ``a`` among those of its two parts ``l`` and
    ``r``, in millionths, at the cut where that is least. Phrases that mostly (80%) occur inside
    a longer one are left out. NULL texts count as empty, NULL languages as ``und``;
    repeated rows count each time; other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, min_count, longest, per_trie)
    candidates = phrases.where("size > 1")
    cuts = candidates.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": _part("phrase", F.lit(1), F.col("cut")), "right": _part("phrase", F.col("cut") + 1, F.col("size"))})
    for side, name in (("left", "l"), ("right", "r")):
        parts = phrases.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("f").alias(name))
        cuts = cuts.join(parts, (F.col("lang") == F.col("_lang")) & (F.col(side) == F.col("_part"))).drop("_lang", "_part")
    score = F.expr("(2000000BD * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("c"))

    inner = candidates.where("size > 2").select("lang", "phrase", "size", "f", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part")).select(
        "lang", "phrase", "f", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("at"))
    around = inner.groupBy(F.col("lang").alias("_lang"), _part("phrase", F.col("at"), F.col("part")).alias("_inner")).agg(F.max("f").alias("longer"))
    free = scored.join(around, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_inner")), "left").where(
        "longer is null or 100 * longer < 80 * a")
    rows = free.select("lang", "phrase", "a", "c.l", "c.r", "c.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each share of a language is cut to its best first, so that no task sorts all its phrases.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, tables: str) -> DataFrame:
    """The best 2000 collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables, "documents"))
