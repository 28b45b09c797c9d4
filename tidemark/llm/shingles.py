"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, each to a different one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def shingle_sets(texts: Sequence[str | None], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of ``words`` words.

    A-Z count as a-z; words are separated by space and the characters 9 to 13.
    A text with fewer words is one run, one without words has none, nor has null.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    data = _LOWER[np.frombuffer(b" ".join(raw) + b" ", np.uint8)] if raw else np.zeros(0, np.uint8)
    gap = _SPACE[data]
    before = np.concatenate([[True], gap[:-1]]) if len(gap) else gap
    first, last = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
    # Sums of letters times powers give each word's polynomial once the start is divided out.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))[:-1])])
    word = mix((sums[last] - sums[first]) * _powers(_INVERSE, len(data))[first])
    per_text = np.diff(np.searchsorted(first, np.concatenate([[0], ends])))

    run = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        run = run * np.uint64(0x2545F4914F6CDD1D) + word[k:k + len(run)]
    run = mix(run)
    out, at = [], 0
    for n in per_text:
        if n >= words:
            out.append(np.unique(run[at:at + n - words + 1]))
        elif n:
            short = np.uint64(n)
            for w in word[at:at + n]:
                short = mix(np.array([short ^ w]))[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out
