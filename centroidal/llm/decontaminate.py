"""Benchmark passages in training texts, found by greedy string tiling.

Texts and benchmark items are sequences of lower-cased words. Running Karp-Rabin
hashes of `SEED` words find every shared seed. For each text and item with enough
of them, the longest match that overlaps none marked so far is marked, again and
again, until no match of `SEED` words is left. The share of the item's words that
the marks cover decides, so an item whose sentences were put in another order is
caught like a plain copy.

The benchmark goes to the tasks in blocks of bounded size and the texts are read
once for each block, so neither side has to be small. Items under `SEED` words
match nothing: such phrases occur in clean text. Null texts are empty."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.words import ngram_hashes, pieces, split_words
from centroidal.sources.tables import table

SEED, COVERAGE = 5, 0.8
#: Words of benchmark text that are held in a task at a time.
BLOCK_WORDS = 1_000_000


@dataclass
class Block:
    """Benchmark items as one run of words, with their seeds in hash order."""

    ids: np.ndarray
    rows: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Block:
        words = split_words(pa.array([text for _, text in items], pa.string()), lower=True)
        seeds, places = ngram_hashes(words, SEED)
        order = np.argsort(seeds, kind="stable")
        known = np.zeros(1 << 22, dtype=bool)
        known[seeds >> np.uint64(42)] = True
        return cls(np.array([i for i, _ in items], dtype=np.int64), words.rows, seeds[order], places[order], known)

    def tilings(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """`(text row, item id, item words, covered words, tiles)` for each text
        and item whose tiles cover at least `COVERAGE` of the item."""
        words = split_words(texts, lower=True)
        seeds, starts = ngram_hashes(words, SEED)
        maybe = np.flatnonzero(self.known[seeds >> np.uint64(42)])
        lo, hi = (np.searchsorted(self.seeds, seeds[maybe], side) for side in ("left", "right"))
        hit = np.flatnonzero(hi > lo)
        if not len(hit):
            return
        times = (hi - lo)[hit]
        index = np.arange(times.sum()) + np.repeat(lo[hit] - (np.cumsum(times) - times), times)
        inside, place = np.repeat(starts[maybe][hit], times), self.places[index]
        row = np.searchsorted(words.rows, inside, side="right") - 1
        item = np.searchsorted(self.rows, place, side="right") - 1
        order = np.lexsort((inside, inside - place, item, row))
        row, item, inside, place = row[order], item[order], inside[order], place[order]
        cuts = np.flatnonzero(np.diff(row, prepend=-1, append=-1) | np.diff(item, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            size = int(self.rows[item[a] + 1] - self.rows[item[a]])
            if len(np.unique(place[a:b])) * SEED < COVERAGE * size:
                continue
            tiles = tile(inside[a:b], place[a:b])
            covered = sum(tiles)
            if covered >= COVERAGE * size:
                yield int(row[a]), int(self.ids[item[a]]), size, covered, len(tiles)


def tile(inside: np.ndarray, place: np.ndarray) -> list[int]:
    """Lengths of the greedy tiles, given the seeds that two sequences share as
    word positions in each, ordered along diagonals."""
    breaks = np.flatnonzero((np.diff(inside) != 1) | (np.diff(place) != 1)) + 1
    starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(inside)]])
    waiting = [(-int(e - s + SEED - 1), int(inside[s]), int(place[s])) for s, e in zip(starts, ends)]
    heapq.heapify(waiting)
    marked: tuple[set[int], set[int]] = (set(), set())
    tiles = []
    while waiting:
        length, x, y = heapq.heappop(waiting)
        free = [i for i in range(-length) if x + i not in marked[0] and y + i not in marked[1]]
        if len(free) == -length:
            marked[0].update(range(x, x - length))
            marked[1].update(range(y, y - length))
            tiles.append(-length)
            continue
        runs = np.split(np.array(free, dtype=np.int64), np.flatnonzero(np.diff(free) != 1) + 1)
        for run in runs:
            if len(run) >= SEED:
                heapq.heappush(waiting, (-len(run), x + int(run[0]), y + int(run[0])))
    return tiles


def blocks(benchmark: DataFrame) -> Iterator[Block]:
    """The benchmark in blocks of at most `BLOCK_WORDS` words (or one item)."""
    items, words = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        count = len(row.text.split())
        if items and words + count > BLOCK_WORDS:
            yield Block.of(items)
            items, words = [], 0
        items.append((row.item_id if row.item_id is not None else -1, row.text))
        words += count
    yield Block.of(items)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each text and benchmark item that it holds:
    `(doc_id, item_id, item_words, covered_words, n_tiles, coverage)`."""
    texts, found = documents.select("doc_id", "text"), None
    for block in blocks(benchmark):

        def search(batches: Iterable[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                rows = list(block.tilings(batch["text"]))
                ids = batch["doc_id"].take(pa.array([r[0] for r in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([r[i] for r in rows], pa.int64()) for i in range(1, 5))],
                    ["doc_id", "item_id", "item_words", "covered_words", "n_tiles"],
                )

        part = texts.mapInArrow(search, "doc_id long, item_id long, item_words long, covered_words long, n_tiles long")
        found = part if found is None else found.union(part)
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    for block in blocks(benchmark):
        documents = documents.where(_clean(block)(documents["text"]))
    return documents


def _clean(block: Block):
    """A column function that is true for texts without an item of the block."""

    @F.arrow_udf("boolean")
    def run(texts: pa.Array) -> pa.Array:
        flags = []
        for piece in pieces([pa.RecordBatch.from_arrays([texts], ["text"])]):
            part = np.ones(len(piece), dtype=bool)
            part[[row for row, *_ in block.tilings(piece["text"])]] = False
            flags.append(part)
        return pa.array(np.concatenate(flags) if flags else np.zeros(0, dtype=bool))

    return run


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
