"""Long JSON arrays, cut between their elements.

A JSON value in Spark has a size limit, and one task parses a text from start
to end. An array of any length can be loaded all the same, since only its
elements must be values. The borders between them are commas outside strings
and at depth one. They are found in blocks: whether a place lies inside a
string and how deep it is nested follow from sums over the characters before it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

BLOCK, PIECE = 1 << 22, 1 << 22
_QUOTE, _BACKSLASH, _COMMA = b'"'[0], b"\\"[0], b","[0]
_STEP = np.zeros(256, "int8")
_STEP[list(b"[{")], _STEP[list(b"]}")] = 1, -1
_SPACE = b" \t\n\r"


def _element_borders(data: np.ndarray, block: int) -> Iterator[tuple[np.ndarray, bool]]:
    """Per block, the places of the commas between the elements of an array, and whether the array ended in it."""
    inside, depth, start = 0, 0, 0
    while start < len(data):
        end = min(len(data), start + block)
        # A block must not part a backslash from what it escapes.
        while end < len(data) and data[end - 1] == _BACKSLASH:
            end += 1
        part = data[start:end]
        quote = part == _QUOTE
        slash = part == _BACKSLASH
        if slash.any():
            at = np.arange(len(part))
            run = at - np.maximum.accumulate(np.where(slash, -1, at))
            # A quote is escaped by an odd number of backslashes before it.
            quote[1:] &= run[:-1] % 2 == 0
        strings = (np.cumsum(quote, dtype="int32") + inside) % 2
        steps = np.where(strings == 0, _STEP[part], 0)
        depths = np.cumsum(steps, dtype="int32") + depth
        yield np.flatnonzero((part == _COMMA) & (strings == 0) & (depths == 1)) + start, bool(
            len(closed := np.flatnonzero((depths == 0) & (steps < 0))) and start + closed[0] < len(data) - 1)
        inside, depth, start = int(strings[-1]), int(depths[-1]), end


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


def cut_array(text: str, piece: int = PIECE, block: int = BLOCK) -> list[tuple[int, str]] | None:
    """A JSON array as shorter arrays of about ``piece`` bytes, each with the position of its first element.

    Together they hold the elements of ``text`` in order. ``None`` if ``text`` as a whole is no valid JSON array.
    """
    data = text.encode().strip(_SPACE)
    if data[:1] != b"[" or data[-1:] != b"]":
        return None
    pieces, start, first, seen = [], 1, 0, 0
    cuts = []
    for commas, early_end in _element_borders(np.frombuffer(data, "uint8"), block):
        if early_end:
            return None
        at = 0
        while (at := at + int(np.searchsorted(commas[at:], start + piece))) < len(commas):
            cuts.append((int(commas[at]), seen + at + 1))
            start = cuts[-1][0] + 1
        seen += len(commas)
    start = 1
    for end, following in [*cuts, (len(data) - 1, seen + 1)]:
        elements = data[start:end]
        if cuts and not elements.strip(_SPACE):
            return None
        pieces.append((first, f"[{elements.decode()}]"))
        try:
            json.loads(pieces[-1][1], parse_constant=_no_constant)
        except ValueError:
            return None
        start, first = end + 1, following
    return pieces


@F.pandas_udf(ArrayType(StructType([StructField("first", LongType()), StructField("text", StringType())])))
def array_pieces(texts: pd.Series) -> pd.Series:
    """The pieces of long arrays; NULL for NULL and for texts that are no array."""
    return texts.map(lambda t: None if t is None else (p := cut_array(t)) and [{"first": i, "text": x} for i, x in p])
