"""Quality rules whose limits follow the data: quantile sketches per language and source.

Fixed cutoffs reject whole languages (long words in German) and whole sources
(short forum posts). Here each measure of a document is held against the
spread of that measure among the documents of its own language and source,
taken from mergeable KLL sketches. The limits of a group are blended with those of
its language, and these with those of all documents, by the number of documents
behind them. So a small group leans on the larger ones and no verdict turns at a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.staging import stage, with_lookup
from stratus.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50

# Measures with a limit, and the least spread each one is given. In a group
# whose documents all measure 0, a single stray character is no outlier.
MEASURES = {"word_length": 0.2, "symbol_share": 0.02, "dup_line_share": 0.08, "repeat_share": 0.08}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeat_words(words: Column) -> Column:
    """Words covered by 3-word windows that the text holds at least twice.

    Windows are hashed and sorted with their positions; equal neighbours are
    repeats. Sorting keeps long repetitive texts at n log n.
    """
    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, x: total + x)

    def repeated(windows: Column) -> Column:
        flagged = F.transform(windows, lambda w, i: F.when(
            (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"]), w["at"]))
        return _let(F.sort_array(F.filter(flagged, lambda p: p.isNotNull())), covered)

    def with_positions(hashes: Column) -> Column:
        located = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(located), repeated))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_let(hashes, with_positions))


def text_stats(text: Column) -> dict[str, Column]:
    """Counts of a text: words, their characters, symbols, repeated lines and repeated words (NULL: all 0)."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACE) != "")
    counted = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeat_words(w).cast("long").alias("r")))
    return {
        "_words": counted,
        "word_chars": F.length(_without(text, SPACE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "_lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
    }


def measure(docs: DataFrame, keep_text: bool) -> DataFrame:
    """Documents with their counts, shares and the base verdict, under ``q`` so that no column clashes."""
    text = docs["text"]
    stats = docs.select(
        F.struct(*(docs[c] for c in docs.columns if keep_text or c != "text")).alias("doc"),
        F.struct(*(c.alias(n) for n, c in text_stats(text).items())).alias("s"),
    )
    n, r = F.col("s._words.n"), F.col("s._words.r")
    dup = (F.col("s._lines.n") - F.col("s._lines.distinct")).cast("long")
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    return stats.select("doc", F.struct(
        n.alias("n_words"), F.col("s.word_chars"), F.col("s.n_symbols"), dup.alias("n_dup_lines"),
        r.alias("n_repeat_words"), ((n < MIN_WORDS) | (100 * r > 50 * n)).alias("base_failed"),
        share(F.col("s.word_chars"), n).alias("word_length"),
        share(F.col("s.n_symbols"), F.col("s.word_chars")).alias("symbol_share"),
        share(dup, F.col("s._lines.n")).alias("dup_line_share"), share(r, n).alias("repeat_share"),
    ).alias("q"))


def adaptive_limits(measured: DataFrame, width: float, even_at: int, sketch_k: int) -> DataFrame:
    """Low and high limit of every measure per (lang, source), from merged quantile sketches.

    Limits lie ``width`` interquartile ranges outside the quartiles. A group of
    ``even_at`` documents weighs as much as the larger one it belongs to. Only
    documents that pass the base rules are sketched.
    """
    base = measured.where(~F.col("q.base_failed")).select(
        F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"), "q.*")
    groups = stage(base.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, sketch_k).alias(m) for m in MEASURES)), "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m, sketch_k).alias(m) for m in MEASURES)]
    by_lang = groups.groupBy("lang").agg(*merged)
    overall = groups.agg(*merged)
    g, l, o = groups.alias("g"), by_lang.alias("l"), overall.alias("o")
    joined = g.join(l, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(o), F.lit(True))

    def bounds(sketch: Column, spread: float) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = width * F.greatest(high - low, F.lit(spread))
        return low - reach, high + reach

    def limits(name: str, spread: float) -> Column:
        blended = bounds(F.col(f"o.{name}"), spread)
        for level in ("l", "g"):
            weight = F.col(f"{level}.n") / (F.col(f"{level}.n") + even_at)
            blended = [weight * own + (1 - weight) * wider for own, wider in zip(bounds(F.col(f"{level}.{name}"), spread), blended)]
        return F.struct(blended[0].alias("low"), blended[1].alias("high")).alias(name)

    return joined.select(F.col("g.lang").alias("_lang"), F.col("g.source").alias("_source"),
                         F.struct(*(limits(m, s) for m, s in MEASURES.items())).alias("limits"))


def judge(docs: DataFrame, keep_text: bool = False, width: float = 5.0, even_at: int = 200,
          sketch_k: int = 800) -> DataFrame:
    """Each document as ``doc`` with its counts ``q`` and the verdict ``kept``.

    A document is kept if it passes the base rules (50 words, at most half of
    them in repeated 3-word windows) and all its measures lie within the
    limits of its language and source. NULL texts have no words and fail; NULL
    languages and sources are groups of their own; repeated rows are judged
    alike; other columns pass through untouched inside ``doc``.
    """
    measured = stage(measure(docs, keep_text), "quality-measures")
    limits = stage(adaptive_limits(measured, width, even_at, sketch_k), "quality-limits")
    keyed = measured.select("*", F.col("doc.lang").alias("_l"), F.col("doc.source").alias("_s"))
    judged = with_lookup(keyed, limits, {"_l": "_lang", "_s": "_source"})
    inside = F.lit(True)
    for name in MEASURES:
        inside = inside & F.col(f"q.{name}").between(F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high"))
    return judged.select("doc", "q", (~F.col("q.base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs, keep_text=True).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(read_table(spark, tables, "documents")).select(
        "doc.doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words",
        "q.base_failed", "kept", "q.word_length", "q.symbol_share", "q.dup_line_share", "q.repeat_share")
