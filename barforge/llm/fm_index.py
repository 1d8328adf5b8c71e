"""An FM-index over a sequence of small integers, searched for many patterns at once.

The text is kept as its Burrows-Wheeler transform in a wavelet tree, whose bit
vectors answer rank queries; every few text positions one suffix position is kept,
and the others are found by walking back to one that is.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in sorted order, by doubling
    the compared length; only suffixes still tied are sorted again."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    new = np.concatenate(([True], text[order[1:]] != text[order[:-1]]))
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    length = 1
    while not new.all():
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        rows = order[tied]
        after = np.where(rows + length < n, rank[np.minimum(rows + length, n - 1)], -1)
        again = np.lexsort((after, rank[rows]))
        rows, after = rows[again], after[again]
        order[tied] = rows
        head = rank[rows]
        new[tied] = np.concatenate(([True], (head[1:] != head[:-1]) | (after[1:] != after[:-1])))
        start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[rows] = start[tied]
        length *= 2
    return order


class WaveletTree:
    """Symbols below ``2**levels``, one bit vector per level, high bits first."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = levels
        self.ones = []
        for level in reversed(range(levels)):
            bits = (symbols >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bits, dtype=np.int32))))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``end``, for each pair."""
        low = np.zeros_like(end)
        for ones, level in zip(self.ones, reversed(range(self.levels))):
            n_zeros = len(ones) - 1 - ones[-1]
            bit = (symbol >> level) & 1 == 1
            low = np.where(bit, n_zeros + ones[low], low - ones[low])
            end = np.where(bit, n_zeros + ones[end], end - ones[end])
        return end - low

    def at(self, position: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        symbol = np.zeros_like(position)
        for ones in self.ones:
            n_zeros = len(ones) - 1 - ones[-1]
            bit = ones[position + 1] > ones[position]
            symbol = 2 * symbol + bit
            position = np.where(bit, n_zeros + ones[position], position - ones[position])
        return symbol


class FMIndex:
    """``text`` holds symbols from 0 up; 0 separates stretches and is in no pattern."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        text = np.append(text.astype(np.int64) + 1, 0)  # ends in a symbol below all others
        order = suffix_order(text)
        self.tree = WaveletTree(text[order - 1], max(1, int(n_symbols + 1).bit_length()))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols + 2))))
        self.sampled = order % SAMPLE_EVERY == 0
        self.n_sampled = np.concatenate(([0], np.cumsum(self.sampled)))
        self.positions = order[self.sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges (start, end) of the patterns, one per row; shorter ones are
        filled with 0 at the front."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.sampled), dtype=np.int64)
        for k in reversed(range(patterns.shape[1])):
            open_ = np.flatnonzero((patterns[:, k] > 0) & (low < high))
            symbol = patterns[open_, k] + 1
            low[open_] = self.before[symbol] + self.tree.rank(symbol, low[open_])
            high[open_] = self.before[symbol] + self.tree.rank(symbol, high[open_])
        return low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in the order."""
        suffix, steps = suffix.copy(), np.zeros(len(suffix), dtype=np.int64)
        while len(walk := np.flatnonzero(~self.sampled[suffix])):
            symbol = self.tree.at(suffix[walk])
            suffix[walk] = self.before[symbol] + self.tree.rank(symbol, suffix[walk])
            steps[walk] += 1
        return self.positions[self.n_sampled[suffix]] + steps
