"""A compressed full-text index over a sequence of symbols, in numpy.

The index holds the Burrows-Wheeler transform of a text in a wavelet tree: one bit
vector for each bit of a symbol, with counts for every 64 bits. Backward search narrows
an interval of the sorted suffixes, one symbol at a time from a pattern's end. Streaming
a text through the index in this way gives its matching statistics: how long a run up to
a place also occurs elsewhere. Many places are searched at once.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits that answer how many ones stand before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)
        self.ones = int(self.before[-1])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletTree:
    """Symbols of ``n_bits`` bits, level by level from the highest bit.

    Each level holds the zeros of the level above before its ones, each in order.
    """

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.n, self.levels = len(symbols), []
        for bit in reversed(range(n_bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def places(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each symbol's copies from ``at`` on begin in the order below the last level."""
        for bit, vector in self.levels:
            ones = vector.rank(at)
            at = np.where(symbol >> bit & 1, self.n - vector.ones + ones, at - ones)
        return at


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The places of a text in the order of what follows them, by ``depth`` symbols or more.

    Each step doubles how many symbols are compared, and sorts only what is still tied.
    """
    n, width = len(symbols), 0
    order, slots = np.arange(n), np.arange(n)
    rank = np.append(np.zeros(n, np.int64), -1)
    while len(slots) and width < depth:
        tied = order[slots]
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + width, n)] + 1 if width else symbols
        by_key = np.argsort(key, kind="stable")
        order[slots] = tied[by_key]
        new = np.append(True, np.diff(key[by_key]) > 0)
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        width = max(1, 2 * width)
    return order


class FMIndex:
    """An index of passages: symbols from 1 on, with a 0 after each passage."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols, self.depth = symbols, depth
        self.suffixes = sorted_suffixes(symbols, depth)
        self.tree = WaveletTree(symbols[self.suffixes - 1], int(symbols.max()).bit_length())
        counts = np.bincount(symbols)
        every = np.arange(len(counts))
        # From a symbol's place below the tree to that of its suffixes.
        self.shift = np.cumsum(counts) - counts - self.tree.places(every, np.zeros(len(every), np.int64))

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place in the text of each interval; intervals are equal or apart."""
        begins, at, own = np.unique(low, return_index=True, return_inverse=True)
        sizes = high[at] - begins
        offsets = np.cumsum(sizes) - sizes
        members = np.arange(sizes.sum()) + np.repeat(begins - offsets, sizes)
        return np.minimum.reduceat(self.suffixes[members], offsets)[own]

    def match(self, ends: np.ndarray, least: int) -> np.ndarray:
        """How long a run up to each end also begins earlier in the text, within passages.

        Lengths below ``least`` are those of runs that occur anywhere else. No run is longer than the depth.
        """
        lengths, alive = np.zeros(len(ends), np.int64), np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.symbols), np.int64)
        for length in range(1, self.depth + 1):
            symbol = self.symbols[ends[alive] - length]
            low, high = (self.shift[symbol] + self.tree.places(symbol, at) for at in (low, high))
            more = (symbol > 0) & (high - low > 1)
            alive, low, high = alive[more], low[more], high[more]
            if length >= least and len(alive):
                more = self.earliest(low, high) < ends[alive] - length
                alive, low, high = alive[more], low[more], high[more]
            if not len(alive):
                break
            lengths[alive] = length
        return lengths
