"""A compressed full-text index over sequences of words.

The index keeps the Burrows-Wheeler transform of its sequences as a wavelet tree, laid
out level by level: one bit a word and level, packed, with a running count for every 64
bits. Backward search extends a phrase to the left, one word a step, and gives the range
of the sorted suffixes that begin with it. Many phrases are searched at once, so each
step is a few NumPy operations, not a loop over phrases."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.levels = []
        for shift in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (symbols >> shift) & 1 == 1
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, dtype=bool)), bitorder="little").view(np.uint64)
            before = np.zeros(len(packed), dtype=np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            self.levels.append((shift, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.origin = self._descend(np.arange(size), np.zeros(size, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            places = np.where((symbols >> shift) & 1 == 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each pair, how many of the first `places` entries are the symbol."""
        return self._descend(symbols, places) - self.origin[symbols]


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order. Symbol 0 ends a sequence and the whole;
    a sequence that ends earlier sorts first where two are equal up to their ends."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
    step = 1
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        dense = np.zeros(len(rank), dtype=np.int64)
        np.cumsum(ordered[1:] != ordered[:-1], out=dense[1:])
        if dense[-1] == len(rank) - 1:
            return order
        rank = np.empty_like(dense)
        rank[order] = dense
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        rank = rank * len(rank) + after
        step *= 2


class FMIndex:
    """An index of sequences of word hashes; sequence i is `words[ends[i - 1] : ends[i]]`.

    `symbols` holds the sequences as the index numbers their words, each followed by 0."""

    def __init__(self, words: np.ndarray, ends: np.ndarray) -> None:
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        self.symbols = np.insert(numbers + 1, ends, 0)
        self.suffixes = sorted_suffixes(self.symbols)
        size = len(self.vocabulary) + 1
        self.tree = WaveletTree(self.symbols[self.suffixes - 1], size)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.symbols, minlength=size))])

    def search(self, text: np.ndarray, starts: np.ndarray, length: int, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the phrases of `length` symbols of `text` that begin at `starts`.

        Gives those that occur at least `least` times, as their numbers in `starts`, and
        the range of sorted suffixes that begin with each. A phrase is given up as soon as
        its end alone is too rare."""
        found = np.arange(len(starts))
        symbols = text[starts + length - 1]
        low, high = self.first[symbols], self.first[symbols + 1]
        for back in range(length - 2, -1, -1):
            stay = high - low >= least
            found, low, high = found[stay], low[stay], high[stay]
            symbols = text[starts[found] + back]
            both = self.first[np.tile(symbols, 2)] + self.tree.rank(np.tile(symbols, 2), np.concatenate([low, high]))
            low, high = both[: len(found)], both[len(found) :]
        stay = high - low >= least
        return found[stay], low[stay], high[stay]

    def repeats(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start of every phrase of `length` words inside a sequence, as places in
        `symbols`, and whether the same phrase also starts at an earlier place."""
        ends = np.flatnonzero(self.symbols == 0)
        room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(self.symbols))
        starts = np.flatnonzero(room >= length)
        again = np.zeros(len(starts), dtype=bool)
        found, low, high = self.search(self.symbols, starts, length, least=2)
        if len(found):
            ranges, which = np.unique(low, return_inverse=True)
            upto = np.zeros(len(ranges), dtype=np.int64)
            upto[which] = high
            edges = np.stack([ranges, upto], axis=1).ravel()
            earliest = np.minimum.reduceat(np.append(self.suffixes, 0), edges)[::2]
            again[found] = earliest[which] < starts[found]
        return starts, again
