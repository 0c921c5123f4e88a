"""An FM-index over runs of word numbers, searched for many phrases at once with numpy.

The index holds the Burrows-Wheeler transform of the runs as a wavelet matrix.
Phrases are matched back to front, all of them one word per step; places are
found by walking back to the nearest sampled suffix.
"""

from __future__ import annotations

import numpy as np

#: Every suffix that starts at a multiple of this, and at the start of a run, keeps its place.
SAMPLED = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling.  Zeros end runs; each is a smallest symbol of its own."""
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-length or n] = rank[length:] + 1
        key = rank * (max(n, int(rank.max(initial=0))) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        length *= 2


class FMIndex:
    """``symbols``: word numbers from 1 on; every run ends with a zero."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.n = len(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])  # suffixes that start with a smaller symbol
        starts = np.roll(symbols, 1) == 0
        known = (order % SAMPLED == 0) | starts[order]
        self.known = known
        self.known_rank = np.concatenate([[0], np.cumsum(known)]).astype(np.int32)
        self.places = order[known]
        last = symbols[order - 1]  # the symbol before each suffix
        self.bits = max(1, int(symbols.max(initial=1)).bit_length())
        self.levels = []
        for level in reversed(range(self.bits)):
            bit = (last >> level) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            self.levels.append((level, ones, self.n - int(ones[-1])))
            last = np.concatenate([last[bit == 0], last[bit == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position of the transform."""
        start = np.zeros_like(at)
        for level, ones, zeros in self.levels:
            one = (symbol >> level) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros_like(at)
        for _, ones, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            found = found * 2 + one
            at = np.where(one, zeros + ones[at], at - ones[at])
        return found

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases of one length, a row each: number of the phrase and place."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for column in phrases.T[::-1]:
            symbol = column[which]
            here = symbol < len(self.before) - 1
            which, symbol, low, high = which[here], symbol[here], low[here], high[here]
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
            left = high > low
            which, low, high = which[left], low[left], high[left]
        counts = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum()) if len(low) else low
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, steps = np.empty(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            found = self.known[rows]
            places[open_[found]] = self.places[self.known_rank[rows[found]]] + steps[open_[found]]
            open_, rows = open_[~found], rows[~found]
            symbol = self.symbol(rows)
            rows = self.before[symbol] + self.rank(symbol, rows)
            steps[open_] += 1
        return places
