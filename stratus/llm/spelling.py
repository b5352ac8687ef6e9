"""Spelling variants: words one edit apart, each led to the spelling that prevails.

The vocabulary is a minimised acceptor: a machine that accepts its words and
in which equal endings share their states. Composed with a transducer that
makes one edit, and with itself again, it accepts pairs of words one edit
apart. Words can only differ by one edit if they share the first half or the
second, so the acceptor is cut into parts that each begin with one such half.
Spark deals the parts to tasks; no task holds the whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.staging import stage

# Letters of Latin-1, with the two signs that stand between them.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS, MIN_COUNT, PREVAILS = 5, 3, 2
WORDS_AT_ONCE, PARTIAL_COUNTS = 200_000, 500_000
PAIRS_AT_ONCE = 1_000_000


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def vocabulary(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: lower-cased (A-Z only) runs of letters in ``text`` and how often they occur. NULL texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in kept], pa.string()),
                                               "n": pa.array([n for _, n in kept], pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                counts.update(RUN.findall(lower_ascii(text.as_py() or "")))
                if len(counts) > PARTIAL_COUNTS:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The minimised acceptor of sorted words, as arrays.

    ``words`` holds character codes, one row per word, 0 after its end; the
    first column is the part that the word belongs to. Every state knows how many
    words lie behind it, so a path through the machine also gives the row of its word.
    """

    def __init__(self, words: np.ndarray):
        n, width = words.shape
        length = (words != 0).sum(axis=1)
        same = np.vstack([np.zeros((1, width), bool), words[1:] == words[:-1]])
        shared = np.where(same.all(axis=1), width, np.argmin(same, axis=1))
        codes, firsts, parents, labels, begins, finals, sizes = [], [], [], [], [], [], []
        below = None  # the level under this one: first words, codes, labels
        for depth in range(width, 0, -1):
            inside = length >= depth
            first = np.flatnonzero(inside & (shared < depth))
            final = length[first] == depth
            code = final.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
            if below is not None and len(below[0]):
                owner = np.searchsorted(first, below[0], side="right") - 1
                with np.errstate(over="ignore"):
                    step = _mixed(below[1] + below[2].astype("uint64") * np.uint64(0xC2B2AE3D27D4EB4F))
                    np.add.at(code, owner, step)
                parents.append(owner)
                labels.append(below[2])
                begins.append(below[0] - first[owner])
            else:
                parents.append(np.empty(0, "int64"))
                labels.append(np.empty(0, words.dtype))
                begins.append(np.empty(0, "int64"))
            code = _mixed(code)
            codes.append(code)
            firsts.append(first)
            finals.append(final)
            sizes.append(np.bincount(np.searchsorted(first, np.flatnonzero(inside), side="right") - 1, minlength=len(first)))
            below = (first, code, words[first, depth - 1])
        # Equal codes are one state: what follows them is the same.
        _, one, state = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
        edges = np.cumsum([0, *map(len, codes)])
        self.final = np.concatenate(finals)[one]
        self.size = np.concatenate(sizes)[one]
        #: State and first word of every node, level by level from the longest words to the parts.
        self.levels = [(state[a:b], first) for a, b, first in zip(edges, edges[1:], firsts)]
        chosen = np.zeros(len(state), bool)
        chosen[one] = True
        source, label, target, skip = [], [], [], []
        for i in range(1, len(codes)):
            node = edges[i] + parents[i]
            take = chosen[node]
            source.append(state[node][take])
            label.append(labels[i][take])
            target.append(state[edges[i - 1]:edges[i]][take])
            skip.append(begins[i][take])
        source, label, target, skip = (np.concatenate(x) if x else np.empty(0, "int64") for x in (source, label, target, skip))
        order = np.lexsort((label, source))
        self.source, self.label, self.target, self.skip = (x[order].astype("int64") for x in (source, label, target, skip))
        self.key = (self.source << 32) + self.label
        self.out = np.searchsorted(self.source, np.arange(len(one) + 1))

    def arcs(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All transitions out of ``states``: the place of the state in ``states``, and the transition."""
        n = self.out[states + 1] - self.out[states]
        at = np.repeat(np.arange(len(states)), n)
        return at, np.repeat(self.out[states] - np.cumsum(n) + n, n) + np.arange(n.sum())

    def step(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The transition of each state under each label, and whether there is one."""
        key = (states << 32) + labels
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1) if len(self.key) else np.zeros(len(key), "int64")
        return at, (self.key[at] == key if len(self.key) else np.zeros(len(key), bool))


def _mixed(code: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        code = (code ^ (code >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        code = (code ^ (code >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


def _same_endings(m: Acceptor, a, b, i, j) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words behind the states ``a`` and ``b`` that end alike; ``i`` and ``j`` are the first words behind them."""
    while len(a):
        equal = a == b
        n = m.size[a[equal]]
        steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(i[equal], n) + steps, np.repeat(j[equal], n) + steps
        a, b, i, j = a[~equal], b[~equal], i[~equal], j[~equal]
        both = m.final[a] & m.final[b]
        yield i[both], j[both]
        at, x = m.arcs(a)
        y, found = m.step(b[at], m.label[x])
        at, x, y = at[found], x[found], y[found]
        a, b, i, j = m.target[x], m.target[y], i[at] + m.skip[x], j[at] + m.skip[y]


def _replaced(m: Acceptor, states: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words that part at one of these nodes by one replaced character."""
    at, x = m.arcs(states)
    left = m.out[states + 1][at] - x - 1
    one = np.repeat(np.arange(len(x)), left)
    other = x[one] + 1 + np.arange(left.sum()) - np.repeat(np.cumsum(left) - left, left)
    i = first[at[one]]
    for s in range(0, len(one), PAIRS_AT_ONCE):
        p, q, w = x[one[s:s + PAIRS_AT_ONCE]], other[s:s + PAIRS_AT_ONCE], i[s:s + PAIRS_AT_ONCE]
        yield from _same_endings(m, m.target[p], m.target[q], w + m.skip[p], w + m.skip[q])


def _inserted(m: Acceptor, a, b, i, j) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a word behind ``a`` and one behind ``b`` that has one character more.

    The character counts as inserted where the words first differ, so each pair is found once.
    """
    while len(a):
        at, y = m.arcs(b)
        longer, k = m.target[y], j[at] + m.skip[y]
        ends = m.final[a[at]] & m.final[longer]
        yield i[at][ends], k[ends]
        back, x = m.arcs(a[at])
        differ = m.label[x] != m.label[y[back]]
        back, x = back[differ], x[differ]
        z, found = m.step(longer[back], m.label[x])
        back, x, z = back[found], x[found], z[found]
        yield from _same_endings(m, m.target[x], m.target[z], i[at[back]] + m.skip[x], k[back] + m.skip[z])
        at, x = m.arcs(a)
        y, found = m.step(b[at], m.label[x])
        at, x, y = at[found], x[found], y[found]
        a, b, i, j = m.target[x], m.target[y], i[at] + m.skip[x], j[at] + m.skip[y]


def one_edit_pairs(part: np.ndarray, longer: np.ndarray, rest: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one ``part`` whose ``rest`` differ by one edit, each once.

    Within a part, ``longer`` rows are one character longer than the others.
    Two longer rows are not paired; they meet in the part of their own length.
    """
    width = max(map(len, rest), default=0)
    codes = np.array(rest, dtype=f"U{max(1, width)}").view("uint32").reshape(len(rest), -1).astype("int64")
    words = np.column_stack([2 * part + longer + 1, codes])
    order = np.lexsort(words.T[::-1])
    m = Acceptor(words[order])
    states, first = m.levels[-1]
    roots = words[order][first, 0] - 1
    found = []
    for nodes, firsts in m.levels:
        short = words[order[firsts], 0] % 2 == 1
        found += _replaced(m, nodes[short], firsts[short])
    _, s, t = np.intersect1d(roots[roots % 2 == 0], roots[roots % 2 == 1] - 1, return_indices=True)
    s, t = np.flatnonzero(roots % 2 == 0)[s], np.flatnonzero(roots % 2 == 1)[t]
    found += _inserted(m, states[s], states[t], first[s], first[t])
    i, j = (np.concatenate([f[k] for f in found]) if found else np.empty(0, "int64") for k in (0, 1))
    return order[i], order[j]


def _parts(words: DataFrame, min_letters: int) -> DataFrame:
    """Each word in the parts where its one-edit neighbours lie: by its first and by its second half.

    ``half`` letters come first in words of the shorter length of a pair.
    """
    size = F.length("word")

    def placed(shorter: Column, longer: bool, at_end: bool) -> Column:
        half = F.floor(shorter / 2).cast("int")
        tail = shorter - half
        shared = F.substring("word", size - tail + 1, tail) if at_end else F.substring("word", F.lit(1), half)
        rest = F.substring("word", F.lit(1), size - tail) if at_end else F.substring("word", half + 1, size)
        return F.when(shorter >= min_letters, F.struct(
            F.concat_ws(":", F.lit(int(at_end)), shorter.cast("string"), shared).alias("part"),
            F.lit(longer).alias("longer"), F.lit(at_end).alias("at_end"), rest.alias("rest")))

    each = F.array(*(placed(size - int(longer), longer, at_end) for longer in (False, True) for at_end in (False, True)))
    return words.select("word", "n", F.explode(F.filter(each, lambda p: p.isNotNull())).alias("p")).select("word", "n", "p.*")


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Per word of ``(word, n)`` with neighbours one edit away: how many, and the most frequent (ties: the smallest)."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        _, part = np.unique(rows["part"].to_numpy(), return_inverse=True)
        word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        rest, longer, at_end = rows["rest"].to_pylist(), rows["longer"].to_numpy(), rows["at_end"].to_numpy()
        i, j = one_edit_pairs(part, longer, rest)
        # Pairs that also share their first half were found there: the longer one has its extra character last.
        doubled = np.array([at_end[a] and longer[b] and rest[b].startswith(rest[a]) for a, b in zip(i, j)], bool)
        i, j = i[~doubled], j[~doubled]
        i, j = np.concatenate([i, j]), np.concatenate([j, i])
        rank = np.argsort(np.argsort(word.astype(str)))
        order = np.lexsort((rank[j], -n[j], i))
        i, j = i[order], j[order]
        own, first, times = np.unique(i, return_index=True, return_counts=True)
        best = j[first]
        return pa.RecordBatch.from_pydict({
            "word": pa.array(word[own], pa.string()), "n_near": pa.array(times, pa.int64()),
            "best_n": pa.array(n[best], pa.int64()), "best": pa.array(word[best], pa.string())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= WORDS_AT_ONCE:
                rows = pa.Table.from_batches(waiting)
                # Rows come sorted by part; the last part may go on in the next batch.
                part = rows["part"].combine_chunks()
                whole = int(np.flatnonzero(part.to_numpy(False) != part[-1].as_py())[-1:].sum() + 1) if part[0] != part[-1] else 0
                if whole:
                    yield compared(rows.slice(0, whole))
                    waiting = rows.slice(whole).to_batches()
        if waiting:
            yield compared(pa.Table.from_batches(waiting))

    dealt = _parts(words, min_letters).repartition("part").sortWithinPartitions("part")
    found = dealt.mapInArrow(run, "word string, n_near long, best_n long, best string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(
        (-F.col("best_n")).alias("n"), "best")).alias("b")).select("word", "n_near", F.col("b.best").alias("best"), (-F.col("b.n")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(_word, root)`` for each ``(word, form)``: the last form reached. Every round doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "spelling-roots")
    while not roots.where("open").isEmpty():
        ahead = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        roots = stage(roots.join(ahead, roots["root"] == ahead["_word"], "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("open")), "spelling-roots")
    return roots.select(F.col("word").alias("_word"), "root")


def spelling_groups(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                    prevails: float = PREVAILS) -> DataFrame:
    """Every frequent word of ``text`` with its prevailing ``form`` and the ``root`` that forms lead to.

    The form is the most frequent neighbour (one letter inserted, deleted or
    replaced) if it occurs at least ``prevails`` times as often, else NULL; a
    word without form is its own root. Repeated rows count each time; other
    columns are ignored; no documents give no rows.
    """
    words = stage(vocabulary(docs, min_letters, min_count), "spelling-words")
    near = near_words(words, min_letters).withColumnRenamed("word", "_near")
    joined = words.join(near, words["word"] == near["_near"], "left")
    strong = F.col("best_n") >= prevails * F.col("n")
    formed = stage(joined.select("word", F.when(strong, F.col("best")).alias("form"), "n", F.coalesce(
        "n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("best_n")).alias("form_n")), "spelling-forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, formed["word"] == roots["_word"], "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
