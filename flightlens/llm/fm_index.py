"""FM-index over a sequence of symbols: finds where phrases stand, without the text."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        rank[order] = new
        width *= 2
        if new[-1] == n - 1 or width >= n:
            return order


class FMIndex:
    """Burrows-Wheeler transform with wavelet-tree ranks and sampled suffix positions.

    Symbols are integers from 1 to ``sigma``; 0 separates stretches and never
    occurs in a phrase. One suffix position in ``sample`` is stored.
    """

    def __init__(self, symbols: np.ndarray, sigma: int, sample: int = 8):
        text = np.concatenate((symbols, [0])).astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=sigma + 1))))
        self.ones, self.zeros = [], []
        level = self.last
        for bit in range(int(sigma).bit_length() - 1, -1, -1):
            on = (level >> bit) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(on))).astype(np.int32))
            self.zeros.append(len(on) - int(on.sum()))
            level = np.concatenate((level[on == 0], level[on == 1]))
        kept = order % sample == 0
        self.sampled = np.concatenate(([0], np.cumsum(kept)))
        self.positions = order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        first, top = np.zeros_like(row), len(self.ones) - 1
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            on = ((symbol >> (top - level)) & 1).astype(bool)
            row = np.where(on, zeros + ones[row], row - ones[row])
            first = np.where(on, zeros + ones[first], first - ones[first])
        return row - first

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of rows whose suffixes begin with each phrase. Phrases are
        right-aligned in the rows of a matrix; all move one symbol at a time."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            symbol = phrases[live, -step]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: steps back to the next stored position."""
        rows, out = rows.copy(), np.full(len(rows), -1, np.int64)
        for steps in range(len(self.last)):
            live = np.flatnonzero(out < 0)
            if not len(live):
                break
            row = rows[live]
            found = self.sampled[row + 1] > self.sampled[row]
            out[live[found]] = self.positions[self.sampled[row[found]]] + steps
            row = row[~found]
            symbol = self.last[row]
            rows[live[~found]] = self.before[symbol] + self.rank(symbol, row)
        return out
