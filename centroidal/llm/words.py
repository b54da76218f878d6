"""Word and n-gram hashes of text columns, computed over whole Arrow batches.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Each word gets a 64-bit hash; n-grams, sets and windows are built from those
hashes with NumPy, so tasks hold eight bytes a word and never loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_TILE = 1 << 14


def _powers(base: int) -> np.ndarray:
    table = np.full(_TILE, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """Words of a batch of texts: row i owns words `rows[i]` to `rows[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def owner(self) -> np.ndarray:
        """Row number of every word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets into them; null is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where their texts pass `size` bytes, so that a task's
    working memory does not depend on how many rows arrive at once."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every row; `lower` folds A-Z to a-z first."""
    data, offsets = text_bytes(column)
    return words_of(_LOWER[data] if lower else data, offsets)


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of rows that are given as bytes."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _hash_spans(data, starts, ends))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte span, as a difference of running sums.

    Sums run over tiles of bytes, so the tables of powers stay small; a span
    that crosses tiles is the sum of its parts."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for at in range(0, len(data), _TILE):
        upto = min(at + _TILE, len(data))
        lo, hi = np.searchsorted(ends, at, side="right"), np.searchsorted(starts, upto)
        if lo >= hi:
            continue
        sums = np.zeros(upto - at + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[at:upto]] * _POWERS[: upto - at], out=sums[1:])
        first, last = np.maximum(starts[lo:hi], at), np.minimum(ends[lo:hi], upto)
        part = (sums[last - at] - sums[first - at]) * _INVERSES[first - at]
        crossing = first > starts[lo:hi]
        if crossing[0]:  # only the first span can have begun in an earlier tile
            power = pow(_BASE, int(first[0] - starts[lo]), 1 << 64)
            part[0] = int(part[0]) * power % (1 << 64)
        hashes[lo:hi] += part
    return mix(hashes ^ (ends - starts).astype(np.uint64))


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word runs inside single rows, and the word each starts at."""
    h = words.hashes
    if len(h) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(len(h) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + h[i : len(h) - n + 1 + i]
    owner = words.owner()
    starts = np.flatnonzero(owner[: len(total)] == owner[n - 1 :])
    return mix(total[starts]), starts


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row, ascending, and each row's offsets.

    A row with one to n-1 words has its whole word sequence as its only member;
    a row without words has an empty set."""
    grams, starts = ngram_hashes(words, n)
    owner = words.owner()
    counts = np.diff(words.rows)
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = np.zeros(len(short), dtype=np.uint64)
    for i in range(n - 1):
        has = counts[short] > i
        whole[has] = whole[has] * np.uint64(_BASE) + words.hashes[words.rows[short[has]] + i]
    grams = np.concatenate([grams, mix(whole + counts[short].astype(np.uint64))])
    rows = np.concatenate([owner[starts], short])
    order = np.argsort((rows.astype(np.uint64) << np.uint64(44)) | (grams >> np.uint64(20)))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], np.searchsorted(rows[new], np.arange(len(words.rows)))
