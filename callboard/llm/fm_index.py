"""A compressed FM-index over a sequence of symbols.

The Burrows-Wheeler transform is kept as a wavelet tree laid out level by
level: one packed bit per symbol and level, with a running count for every 64.
"""

from __future__ import annotations

import numpy as np


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length."""
    rank, size = symbols.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[: len(rank) - size] = rank[size:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(rank) - 1 or size >= len(rank):
            return order
        size *= 2


class _Bits:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)))[:-1]

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & low)


class FMIndex:
    """Finds where patterns occur, extending them to the left by one symbol at
    a time.  Symbols are 0, 1, 2, ..., each of which occurs."""

    def __init__(self, symbols: np.ndarray):
        self.order = np.concatenate(([len(symbols)], _suffix_order(symbols)))
        # One more symbol than the text has ends it; it is 0 here.
        transformed = np.where(self.order == 0, 0, symbols[self.order - 1] + 1)
        self._first = np.concatenate(([0], np.cumsum(np.bincount(transformed))))
        self._levels: list[tuple[int, int, _Bits]] = []
        for shift in reversed(range(max(1, int(transformed.max()).bit_length()))):
            bits = transformed >> shift & 1
            zeros = len(bits) - int(bits.sum())
            self._levels.append((shift, zeros, _Bits(bits)))
            transformed = np.concatenate((transformed[bits == 0], transformed[bits == 1]))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns that put ``symbol`` before those in [low, high)."""
        symbol = symbol + 1
        start = np.zeros_like(low)
        for shift, zeros, bits in self._levels:
            one = (symbol >> shift & 1).astype(bool)
            start, low, high = (np.where(one, zeros + ones, at - ones) for at in (start, low, high) for ones in [bits.ones(at)])
        first = self._first[symbol]
        return first + low - start, first + high - start

    def matching_statistics(
        self, symbols: np.ndarray, ends: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each end, how many of the ``limit`` symbols before it also occur elsewhere
        as the end of a longer and longer match, and the interval of that match.

        ``symbols`` is part of what is indexed, so a match with one place is only
        the text itself, and its search stops there.
        """
        length, low = np.zeros((2, len(ends)), np.int64)
        high = np.full(len(ends), len(self.order), np.int64)
        live = np.arange(len(ends))
        for back in range(1, limit + 1):
            next_low, next_high = self.extend(symbols[ends[live] - back], low[live], high[live])
            more = next_high - next_low > 1
            live = live[more]
            length[live], low[live], high[live] = back, next_low[more], next_high[more]
        return length, low, high
