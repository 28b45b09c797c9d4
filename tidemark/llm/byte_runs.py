"""Cutting texts into runs of windows that can be compared across documents.

Every window of a fixed number of bytes has an anchor: of the short strings in
it, the leftmost of those with the smallest hash.  Neighbouring windows with
one anchor form a run.  Equal windows have equal anchors at equal distances, so
windows need comparing only where the strings at their anchors are equal.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.shingles import mix

ANCHOR_BYTES = 32  # a power of two
# Bytes handled at once; longer texts are cut between windows.
CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class SliceHashes:
    """64-bit hashes of any slices of a byte string, equal for equal slices wherever they lie."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * _powers(_BASE, len(data))[:-1], out=self._sums[1:])
        self._back = _powers(_INVERSE, len(data))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def _anchor_strings(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR_BYTES bytes from each position on."""
    hashed, width = _LETTERS[data], 1
    while width < ANCHOR_BYTES:
        hashed = hashed[:-width] * (_BASE + np.uint64(2 * width)) + hashed[width:]
        width *= 2
    return mix(hashed)


def window_runs(data: np.ndarray, first: np.ndarray, last: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The runs of several texts that lie in ``data`` one after the other.

    Text i holds the bytes from first[i] to last[i].  Returns, per run: start
    of its first window, start of its last window, hash of the string at the
    anchor and hash of all the run's bytes with the anchor's place in them.
    """
    none = np.zeros(0, np.int64)
    if len(data) < window:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    strings = _anchor_strings(data)
    # The smallest hash wins, and of equal ones the leftmost.
    smallest = (strings >> np.uint64(32) << np.uint64(32)) | np.arange(len(strings), dtype=np.uint64)
    places, width = window - ANCHOR_BYTES + 1, 1
    while 2 * width <= places:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if width < places:
        smallest = np.minimum(smallest[:width - places], smallest[places - width:])
    anchor = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)

    text = np.full(len(anchor), -1, np.int32)  # of each window; -1 where it isn't in one text
    for i, (a, b) in enumerate(zip(first, last - window + 1)):
        if b > a:
            text[a:b] = i
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(anchor)) - 1
    inside = text[starts] >= 0
    starts, ends = starts[inside], ends[inside]
    at = anchor[starts]
    content = SliceHashes(data).of(starts, ends + window) ^ mix((at - starts).astype(np.uint64))
    return starts, ends, strings[at], content
