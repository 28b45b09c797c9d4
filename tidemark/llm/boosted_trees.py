"""Gradient-boosted decision trees for two classes on a small training sample."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of one depth over binned features, fitted to the logistic loss.

    Tree nodes are numbered as in a heap: node i has the children 2i+1 and 2i+2.
    """

    trees: int = 40
    depth: int = 3
    rate: float = 0.3
    ridge: float = 1.0
    _edges: list[np.ndarray] = field(default_factory=list)
    _fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    _start: float = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """``x`` has a row per example, ``y`` is 0 or 1 and holds both."""
        self._edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(self._edges, x.T)], 1)
        self._start = float(np.log(y.mean() / (1 - y.mean())))
        score, inner = np.full(len(y), self._start), 2 ** self.depth - 1
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            gradient, curve = y - p, p * (1 - p)
            feature, cut = np.zeros(inner, int), np.full(inner, BINS)
            at = np.zeros(len(y), int)
            for node in range(inner):
                rows = np.flatnonzero(at == node)
                if len(rows):
                    feature[node], cut[node] = self._best_split(binned[rows], gradient[rows], curve[rows])
                    at[rows] = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
            leaf = at - inner
            value = self.rate * np.bincount(leaf, gradient, inner + 1) / (
                np.bincount(leaf, curve, inner + 1) + self.ridge)
            self._fitted.append((feature, cut, value))
            score += value[leaf]
        return self

    def _best_split(self, binned: np.ndarray, gradient: np.ndarray, curve: np.ndarray) -> tuple[int, int]:
        best, split = 1e-9, (0, BINS)
        whole = gradient.sum() ** 2 / (curve.sum() + self.ridge)
        for f in range(binned.shape[1]):
            g = np.bincount(binned[:, f], gradient, BINS).cumsum()
            h = np.bincount(binned[:, f], curve, BINS).cumsum()
            gain = g ** 2 / (h + self.ridge) + (g[-1] - g) ** 2 / (h[-1] - h + self.ridge) - whole
            if gain[at := int(gain.argmax())] > best:
                best, split = gain[at], (f, at)
        return split

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """How strongly each row belongs to class 1."""
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(self._edges, x.T)], 1)
        score, rows = np.full(len(x), self._start), np.arange(len(x))
        for feature, cut, value in self._fitted:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (binned[rows, feature[at]] > cut[at])
            score += value[at - len(feature)]
        return score
