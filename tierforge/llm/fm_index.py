"""FM-index over a sequence of small integers, held in numpy arrays.

``FMIndex`` sorts the suffixes of a sequence, keeps the last column of the
sorted rotations as a wavelet matrix, and finds phrases by backward search.
All phrases are searched together: every step is a few array operations over
the phrases still alive, not a loop over phrases.
"""

from __future__ import annotations

import numpy as np

# One position in so many keeps its place in the text; others walk to one.
SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order; a shorter prefix sorts first.

    The first sort compares as many symbols as fit in 62 bits; then the
    compared length doubles, over the suffixes that are still tied.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max(initial=0) + 1).bit_length())
    packed = min(62 // bits, 16)
    padded = np.zeros(n + packed, np.int64)
    padded[:n] = symbols + 1
    key = np.zeros(n, np.int64)
    for k in range(packed):
        key = (key << bits) | padded[k:k + n]
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate(([True], key[1:] != key[:-1])) if n else np.zeros(0, bool)
    slots = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
    length = packed
    while True:
        tied = np.flatnonzero(~(new & np.concatenate((new[1:], [True]))))
        if not len(tied):
            return order
        at = order[tied]
        key = rank[at] * (n + 2) + rank[np.minimum(at + length, n)]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[tied] = at
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        new[tied] = fresh
        rank[at] = np.maximum.accumulate(np.where(fresh, tied, 0)) + 1
        length *= 2


class WaveletMatrix:
    """Counts a symbol before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            flag = (symbols >> bit) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(flag, dtype=np.int32))))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            flag = flag.astype(bool)
            symbols = np.concatenate((symbols[~flag], symbols[flag]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How many of the first ``position`` symbols equal ``symbol``."""
        start = np.zeros_like(position)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            one = (symbol >> (self.bits - 1 - level)) & 1 == 1
            start_ones, ones_before = ones[start], ones[position]
            start = np.where(one, zeros + start_ones, start - start_ones)
            position = np.where(one, zeros + ones_before, position - ones_before)
        return position - start


class FMIndex:
    """Finds phrases in ``symbols``, whose parts (documents) begin at ``begins``.

    Each part must end in symbol 0, which no phrase holds.
    """

    def __init__(self, symbols: np.ndarray, begins: np.ndarray) -> None:
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.tree = WaveletMatrix(self.last)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        # Every part's first position is sampled, so no walk leaves its part.
        sampled = np.zeros(len(symbols), bool)
        sampled[::SAMPLE_EVERY] = True
        sampled[begins] = True
        self.is_sampled = sampled[order]
        self.sample_number = np.cumsum(self.is_sampled) - 1
        self.samples = order[self.is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last row of each phrase; phrases are rows of equal length."""
        known = (phrases < len(self.first) - 1).all(axis=1)
        low, high = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        alive = np.flatnonzero(known)
        high[alive] = len(self.last)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            both = self.tree.rank(np.concatenate((symbol, symbol)),
                                  np.concatenate((low[alive], high[alive])))
            low[alive] = self.first[symbol] + both[:len(alive)]
            high[alive] = self.first[symbol] + both[len(alive):]
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: walk back to a sampled suffix."""
        out = np.zeros(len(rows), np.int64)
        todo, rows, steps = np.arange(len(rows)), rows.copy(), 0
        while len(todo):
            done = self.is_sampled[rows]
            out[todo[done]] = self.samples[self.sample_number[rows[done]]] + steps
            todo, rows = todo[~done], rows[~done]
            symbol = self.last[rows]
            rows = self.first[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return out
