"""Document fingerprints from spot signatures.

Common words (the, der, les ...) run through all prose but not through menus
and advertisements. Each one anchors a short chain of the content words that
follow it. Long stretches without common words (tables, code, other languages)
are cut at words chosen by their hash, and each piece counts as a chain, so
every word there has an effect. The set of all chains is the fingerprint. Two
fingerprints are compared by Jaccard similarity. Sets whose lengths lie too far
apart cannot be similar, so lengths are divided into partitions of which only
equal and neighbouring ones are compared, and a comparison ends as soon as the
least similarity asked for is out of reach.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Most common words of English, French, German and Spanish.
ANCHORS = frozenset("""
    a an and are as at be by for from has have he in is it of on or that the this to was were which with
    au aux ce dans de des du elle en est et il la le les ou par pas pour que qui sur un une
    als auch auf aus das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu
    al como con de del el ella en es la las lo los más no para por que se su un una y
""".split())
CHAIN = 2
LONG_STRETCH = 8
WORD = re.compile(r"\w+")
BLOCKS = 4


def _pieces(words: list[str], hashes: np.ndarray) -> list[int]:
    """Hashes of the pieces of a stretch; a quarter of all words begin one, wherever they stand."""
    cuts = [0, *(np.flatnonzero(hashes[1:] % 4 == 0) + 1).tolist(), len(words)]
    return [zlib.crc32(" ".join(words[a:b]).encode()) for a, b in zip(cuts, cuts[1:])]


def signatures(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the anchored chains of a text; equal texts give equal sets.

    The start of a text counts as an anchor, so that a text without common
    words has a signature too. NULL and empty texts have none.
    """
    if not text:
        return np.empty(0, dtype="uint32")
    content, anchors, starts = [], [0], [0]
    for word in WORD.findall(text.lower()):
        if word in ANCHORS:
            anchors.append(zlib.crc32(word.encode()))
            starts.append(len(content))
        else:
            content.append(word)
    if not content:
        return np.array([zlib.crc32(text.encode())], dtype="uint32")
    hashes = np.fromiter((zlib.crc32(w.encode()) for w in content), "uint64", len(content))
    ends = [*starts[1:], len(content)]
    pieces = [p for a, b in zip(starts, ends) if b - a >= LONG_STRETCH or b - a == len(content)
              for p in _pieces(content[a:b], hashes[a:b])]
    hashes = np.append(hashes, np.zeros(CHAIN, "uint64"))
    spots = np.array(starts)
    mixed = np.array(anchors, dtype="uint64")
    for i in range(CHAIN):
        mixed = (mixed ^ hashes[spots + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    chains = (mixed[spots < len(content)] >> np.uint64(32)).astype("uint32")
    return np.unique(np.concatenate([chains, np.array(pieces, dtype="uint32")]))


def length_partition(length: int, at_least: float) -> int:
    """Partition of a set's length: similar sets lie in the same or in neighbouring partitions."""
    return int(log(length) / -log(at_least)) if length else -2


def likeness(a: np.ndarray, b: np.ndarray, at_least: float) -> float:
    """Jaccard similarity of two sets of signatures, or 0 if it is below ``at_least``. Two empty sets are alike."""
    if not len(a) and not len(b):
        return 1.0
    if at_least and abs(length_partition(len(a), at_least) - length_partition(len(b), at_least)) > 1:
        return 0.0
    common = 0
    # Hashes spread evenly, so each block of their range holds like parts of both sets.
    edges = np.linspace(0, 2**32, BLOCKS + 1)[1:].astype("uint64")
    i = j = 0
    for to_a, to_b in zip(np.searchsorted(a, edges), np.searchsorted(b, edges)):
        common += len(np.intersect1d(a[i:to_a], b[j:to_b], assume_unique=True))
        i, j = to_a, to_b
        reachable = common + min(len(a) - i, len(b) - j)
        if reachable < at_least * (len(a) + len(b) - reachable):
            return 0.0
    return common / (len(a) + len(b) - common)


def compare(rows: DataFrame, text: str, others: list[str], at_least: float = 0.0) -> DataFrame:
    """``rows`` with the fingerprint of ``text`` and, for each other text column, its fingerprint and likeness.

    New columns are ``fingerprint``, ``<other>_fingerprint`` and
    ``near_<other>``, which replace columns of these names; the texts
    themselves are dropped. A likeness below ``at_least`` is given as 0.
    """
    made = {"fingerprint", *(n for o in others for n in (f"{o}_fingerprint", f"near_{o}"))}
    kept = [c for c in rows.columns if c not in (text, *others) and c not in made]
    new = "".join(f", {o}_fingerprint string, near_{o} double" for o in others)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Neighbouring rows often share a text, for example as each other's successor.
        of = lru_cache(maxsize=4)(signatures)
        for batch in batches:
            out = batch[kept].copy()
            made = []
            for texts in zip(batch[text], *(batch[o] for o in others)):
                own = of(texts[0])
                row = [own.tobytes().hex()]
                for other in map(of, texts[1:]):
                    row += [other.tobytes().hex(), likeness(own, other, at_least)]
                made.append(row)
            names = ["fingerprint", *(n for o in others for n in (f"{o}_fingerprint", f"near_{o}"))]
            out[names] = pd.DataFrame(made, columns=names, index=out.index)
            yield out

    return rows.mapInPandas(run, f"{schema}, fingerprint string{new}")
