"""Gradient-boosted decision trees on feature histograms, for binary labels.

Trees have a fixed depth and are stored as flat arrays, one row per tree, so
scoring walks all trees of a whole batch with a few numpy gathers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """Node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``; a row
    goes right where its feature exceeds the threshold."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    leaf: np.ndarray  # trees x leaves
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        inner = self.feature.shape[1]
        trees = np.arange(len(self.feature))
        out = np.empty(len(x))
        for at in range(0, len(x), 4096):
            rows = x[at : at + 4096]
            node = np.zeros((len(rows), len(trees)), dtype=np.int64)
            for _ in range(int(np.log2(inner + 1))):
                value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
                node = 2 * node + 1 + (value > self.threshold[trees, node])
            out[at : at + 4096] = self.base + self.leaf[trees, node - inner].sum(axis=1)
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    min_weight: float = 3.0,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit on ``x`` (rows x features) and labels ``y`` (0 or 1).

    With no rows the model says 0.5; with rows of one label, that label's
    smoothed share.
    """
    n, width = x.shape
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    if n == 0 or y.min() == y.max():
        return BoostedTrees(np.zeros((1, inner), int), np.zeros((1, inner)), np.zeros((1, leaves)), base)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)], axis=1)
    cell = binned + np.arange(width) * BINS
    model = BoostedTrees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), base)
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = p - y, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * BINS) + cell).ravel()
            size = count * width * BINS
            sums = [
                np.bincount(at, np.repeat(w, width), size).reshape(count, width, BINS).cumsum(axis=2)
                for w in (grad, hess)
            ]
            (g, h), (g_all, h_all) = sums, (s[:, :1, -1:] for s in sums)
            gain = g**2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
            gain[(h < min_weight) | (h_all - h < min_weight)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, b in enumerate(best):
                f, b = divmod(int(b), BINS)
                if gain[k, f, b] > 1e-9 and b < len(cuts[f]):
                    model.feature[t, first + k], model.threshold[t, first + k] = f, cuts[f][b]
            rows = np.arange(n)
            node = 2 * node + 1 + (x[rows, model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, grad, leaves), np.bincount(leaf, hess, leaves)
        model.leaf[t] = -rate * g / (h + penalty)
        margin += model.leaf[t, leaf]
    return model
