"""A minimal acyclic transducer from words to token ids, kept in one memory-mapped file.

Words share their first letters as in a trie and their last letters too: equal
remainders are one state.  Every arc carries a number, and the numbers on a
word's path add up to the word's place in the list, which leads to its ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np

_SECTIONS = ("keys", "targets", "outputs", "final", "ends", "ids")


def write_lexicon(path: str, words: dict[bytes, Sequence[int]]) -> None:
    """Compile words and their ids to the file ``path`` (in .npy format)."""
    ordered = sorted(words)
    states: dict[tuple, int] = {}   # (is a word, arcs) of each state, so equal remainders meet
    arcs: list[list[tuple[int, int, int]]] = []
    final: list[int] = []

    def build(group: list[bytes], depth: int) -> int:
        ends = int(len(group[0]) == depth)
        number, out = ends, []
        for byte, rest in groupby(group[ends:], key=lambda w: w[depth]):
            below = list(rest)
            out.append((byte, build(below, depth + 1), number))
            number += len(below)
        key = (ends, tuple(out))
        if key not in states:
            states[key] = len(arcs)
            arcs.append(out)
            final.append(ends)
        return states[key]

    start = build(ordered, 0) if ordered else -1
    flat = [(state << 8 | byte, target, number) for state, out in enumerate(arcs) for byte, target, number in out]
    table = np.array(flat, np.int32).reshape(-1, 3)
    parts = {"keys": table[:, 0], "targets": table[:, 1], "outputs": table[:, 2], "final": final,
             "ends": np.cumsum([0, *(len(words[w]) for w in ordered)]), "ids": [i for w in ordered for i in words[w]]}
    sections = [np.asarray(parts[name], np.int32) for name in _SECTIONS]
    longest = max(map(len, ordered), default=0)
    np.save(path, np.concatenate([np.array([start, longest, *map(len, sections)], np.int32), *sections]))


class Lexicon:
    """Looks words up in a file made by `write_lexicon`; its pages are shared by all processes of a machine."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        head = 2 + len(_SECTIONS)
        self._start, self._longest = int(data[0]), int(data[1])
        ends = np.cumsum([head, *data[2:head]])
        for name, a, b in zip(_SECTIONS, ends[:-1], ends[1:]):
            setattr(self, f"_{name}", data[a:b])

    def find(self, words: Sequence[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, or None for a word that isn't in the lexicon."""
        if not len(self._keys) or not words:
            return [None] * len(words)
        lengths = np.array([len(w) for w in words])
        width = min(int(lengths.max()), self._longest)
        letters = np.frombuffer(b"".join([w[:width].ljust(width, b"\0") for w in words]), np.uint8)
        letters = letters.reshape(len(words), width)
        state, number = np.full(len(words), self._start), np.zeros(len(words), np.int64)
        state[lengths > width] = -1
        for at in range(width):
            going = np.flatnonzero((lengths > at) & (state >= 0))
            if not len(going):
                break
            keys = state[going] << 8 | letters[going, at]
            arc = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = self._keys[arc] == keys
            state[going] = np.where(known, self._targets[arc], -1)
            number[going] += self._outputs[arc]
        found = (state >= 0) & (self._final[np.maximum(state, 0)] == 1)
        return [self._ids[self._ends[n]:self._ends[n + 1]] if ok else None for n, ok in zip(number, found)]
