"""Secrets in texts: known formats by pattern, unknown ones by sliding-window entropy.

Random keys use the characters of their alphabet almost evenly, words do not.
Every candidate string is scanned with a window whose Shannon entropy is kept
up to date from character counts: moving on by one character changes two
counts, so a scan is linear in the string. Strings on the allow-list
(placeholders, alphabets, identifiers that are public by design) are left out.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from stratus.sources.tables import read_table

MASK = "[secret]"
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings of one alphabet and the entropy, in bits a character, that marks a key."""

    candidates: re.Pattern
    parts: tuple[re.Pattern, ...]  # a key of this class holds each of these
    window: int
    bits: float
    changes: float = 0.0  # least share of neighbours of different kinds (digit, lower case, upper case); words have few


CLASSES = (
    CharacterClass(re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{20,}(?![0-9A-Za-z])"),
                   (re.compile("[0-9]"), re.compile("[A-Fa-f]")), 20, 3.0),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{20,}"),
                   (re.compile("[0-9]"), re.compile("[a-z]"), re.compile("[A-Z]")), 20, 3.8, 0.35),
    # Smaller alphabets repeat characters sooner, so their keys reach less.
    CharacterClass(re.compile(r"(?<![0-9A-Za-z])[0-9a-z]{20,}(?![0-9A-Za-z])"),
                   (re.compile("[0-9]"), re.compile("[a-z]")), 20, 3.5, 0.2),
    CharacterClass(re.compile(r"(?<![0-9A-Za-z])[0-9A-Z]{20,}(?![0-9A-Za-z])"),
                   (re.compile("[0-9]"), re.compile("[A-Z]")), 20, 3.4, 0.12),
)

# Strings that look random and are no secrets. Only they are left out, not what is joined to them by / = _ or -.
ALLOWED = (
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",  # the sample key of public manuals
    r"(?<![0-9A-Za-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9A-Za-z])",  # UUID
    # Integrity digest of a public file
    r"(?<![0-9A-Za-z])sha(?:1-[0-9A-Za-z+/]{27}=|256-[0-9A-Za-z+/]{43}=|384-[0-9A-Za-z+/]{64}|512-[0-9A-Za-z+/]{86}==)",
    r"(?i:[0-9a-z]*(?:example|placeholder|changeme|your[_-]?key|xxxxxx|0123456789|abcdefghij)[0-9a-z]*)",
)


def entropic_spans(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Joined windows of ``text`` whose Shannon entropy reaches ``bits``."""
    weight = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, c in enumerate(text):
        if i >= window:
            gone = text[i - window]
            n = counts[gone]
            counts[gone] = n - 1
            total += weight[n - 1] - weight[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += weight[n + 1] - weight[n]
        if i + 1 >= window and log2(window) - total / window >= bits:
            if start < 0 or i + 1 - window > end:
                if start >= 0:
                    yield start, end
                start = i + 1 - window
            end = i + 1
    if start >= 0:
        yield start, end


_NEIGHBOURS = re.compile("(?=[0-9A-Za-z]{2})")
_CHANGES = re.compile("(?=[0-9][A-Za-z]|[a-z][0-9A-Z]|[A-Z][0-9a-z])")


def kind_changes(text: str) -> float:
    """The share of neighbouring letters and digits that are of different kinds."""
    return len(_CHANGES.findall(text)) / max(1, len(_NEIGHBOURS.findall(text)))


def _parts_between(allowed: re.Pattern, text: str) -> Iterator[tuple[int, str]]:
    """What ``text`` holds outside its allowed strings, with the place of each part."""
    at = 0
    for m in allowed.finditer(text):
        yield at, text[at:m.start()]
        at = m.end()
    yield at, text[at:]


def find_secrets(text: str | None, allowed: re.Pattern = re.compile("|".join(f"(?:{a})" for a in ALLOWED))
                 ) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind index, end)`` in code points, by start and kind; NULL and empty texts have none.

    The known formats come first: an assignment to a name such as ``token``,
    an access key id, a long hexadecimal run. Entropy adds only spans that lie
    in none of those.
    """
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for kind in CLASSES:
        # Of the spans so far that begin up to a place, how far the longest reaches.
        starts = sorted((s, e) for s, _, e in spans)
        reach = list(accumulate((e for _, e in starts), max))
        starts = [s for s, _ in starts]

        def known(a: int, b: int) -> bool:
            before = bisect_right(starts, a)
            return before > 0 and reach[before - 1] >= b

        for m in kind.candidates.finditer(text):
            if not all(p.search(m.group()) for p in kind.parts):
                continue
            for at, found in _parts_between(allowed, m.group()):
                if known(m.start() + at, m.start() + at + len(found)) or not all(p.search(found) for p in kind.parts):
                    continue
                for a, b in entropic_spans(found, kind.window, kind.bits):
                    a, b = a + m.start() + at, b + m.start() + at
                    if not known(a, b) and kind_changes(text[a:b]) >= kind.changes:
                        spans.append((a, 3, b))
    return sorted(spans)


SPANS = ArrayType(StructType([StructField(c, IntegerType()) for c in ("start", "kind", "end")]))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"start": a, "kind": k, "end": b} for a, k, b in find_secrets(t)])


@F.pandas_udf(StringType())
def without_secrets(texts: pd.Series) -> pd.Series:
    """Texts with every secret replaced by a mask; NULL stays NULL."""
    def masked(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in find_secrets(text):
            if start >= at:
                out += [text[at:start], MASK]
            at = max(at, end)
        return "".join(out) + text[at:] if at else text

    return texts.map(masked)


def redact(docs: DataFrame) -> DataFrame:
    """Documents whose secrets are masked, with ``n_chars`` counted anew; none is dropped."""
    changed = docs.withColumn("text", without_secrets(docs["text"]))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: secrets of each known format, a digest of their spans, and all spans as text."""
    docs = read_table(spark, tables, "documents").select("doc_id", secret_spans("text").alias("spans"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("entropy"))
    return docs.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
                       F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
