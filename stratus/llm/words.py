"""Words of a text as numbers, made a whole text at a time."""

from __future__ import annotations

import numpy as np


def marked(characters: bytes) -> np.ndarray:
    """A table that says of each byte whether it is one of ``characters``."""
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SPACE = marked(b" \t\n\v\f\r")
_BASE = 0x9E3779B97F4A7C15
_KEPT_POWERS = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype="uint64")
    steps[:1] = 1
    return np.cumprod(steps, dtype="uint64")


_UP, _DOWN = (_powers(b, _KEPT_POWERS) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number, and what undoes them."""
    return (_UP, _DOWN) if n <= _KEPT_POWERS else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(29)
    return codes


def _sums(values: np.ndarray, up: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype="uint64")
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums


def coded_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` (bytes) starts, and its 64-bit code; words end at ``breaks``.

    Characters are weighted by powers of an odd number and summed from the
    start. The difference of two sums, divided by the power at the word's
    start, depends on the word alone.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _scales(len(data))
    sums = _sums(data.astype("uint64") + np.uint64(1), up)
    return starts, _mixed((sums[ends] - sums[starts]) * down[starts])


def joined_bytes(texts: list[bytes], between: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All ``texts`` in one array, and where each of them ends."""
    return np.frombuffer(between.join(texts), dtype="uint8"), np.cumsum([len(t) + 1 for t in texts])


def word_codes(*texts: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit code for each word of all ``texts``, and the number of words of each text.

    Words end at ASCII white space; NULL has none.
    """
    data, ends = joined_bytes([(text or "").encode() for text in texts], b" ")
    starts, codes = coded_words(data, _SPACE)
    return (codes >> np.uint64(32)).astype("uint32"), np.diff(np.searchsorted(starts, ends), prepend=0)


def run_codes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit code for each run of ``length`` words."""
    if len(words) < length:
        return np.empty(0, dtype="int64")
    up, down = _scales(len(words))
    sums = _sums(words, up)
    return _mixed((sums[length:] - sums[:-length]) * down[:len(words) - length + 1]).view("int64")


def _extremes(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def window_anchors(words: np.ndarray, counts: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each ``window`` of words: its run of ``length`` words with the smallest code.

    ``words`` holds texts of ``counts`` words one after another. Windows across two texts
    have the smallest number there is in place of an anchor. Also returned are
    the places and codes of all runs that are the anchor of some window.
    """
    codes, width = run_codes(words, length), window - length + 1
    if len(codes) < width:
        return np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "int64")
    none = np.iinfo("int64").min
    of_window = _extremes(codes, width, np.minimum)
    ends = np.cumsum(counts)
    for end in ends[:-1]:
        of_window[max(0, end - window + 1):end] = none
    padding = np.full(width - 1, none)
    near = _extremes(np.concatenate([padding, of_window, padding]), width, np.maximum)
    places = np.flatnonzero((near == codes) & (near != none))
    return of_window, places, codes[places]
