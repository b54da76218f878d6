"""Ranked text search that stops early on proof, by best positions.

Every document's count of the terms asked for is a row of one table. A task turns the
rows that it reads into impact lists: for each term, its documents by descending share
of the score. For a query it reads all its lists in step. Documents seen in one list
are looked up in the others, which marks their positions there too. In each list the
first position not seen yet bounds what an unseen document can get from that term. The
search ends when these bounds together stay below the k-th best score: an equal score
could still win by its id."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.blocks import answered_in_blocks
from centroidal.llm.graph import saved
from centroidal.llm.words import Words, pieces, text_bytes, words_of
from centroidal.sources.tables import table

#: Hash slots that tell which terms are asked for. Terms that share one are counted for nothing, at worst.
SLOTS = 1 << 22
#: Queries in a block, and postings that a task turns into lists at once.
BLOCK, POSTINGS = 2000, 2_000_000
#: Positions of each list in the first step of a search; every step doubles them.
DEPTH = 32

COUNTS = "doc_id long, length long, terms array<long>, counts array<int>"
ANSWERS = "query long, item_id long, doc_id long, score long"

_NO_ID = np.iinfo(np.int64).min  # sorts a null id first, as Spark does

# Terms are runs of digits, letters and bytes beyond ASCII; A-Z count as a-z.
_TERM = np.full(256, 32, np.uint8)
_TERM[48:58] = np.arange(48, 58)
_TERM[65:91] = _TERM[97:123] = np.arange(97, 123)
_TERM[128:] = np.arange(128, 256)


def _terms(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    return words_of(_TERM[data], offsets)


def _counted(batches: Iterable[pa.RecordBatch], asked: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Each text's number of terms, and the counts of those whose slot is in `asked`."""
    for batch in pieces(batches):
        words = _terms(batch["text"])
        rows, terms = words.owner(), words.hashes
        if asked is not None:
            some = _slots(terms)
            some = asked[some >> 3] >> (some & 7).astype(np.uint8) & 1 == 1
            rows, terms = rows[some], terms[some]
        order = np.lexsort((terms, rows))
        rows, terms = rows[order], terms[order]
        new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])])[: len(rows)])
        ends = np.searchsorted(rows[new], np.arange(len(batch) + 1)).astype(np.int32)
        counts = np.diff(np.append(new, len(rows))).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (terms[new].view(np.int64), counts)]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(words.rows)), *lists], ["doc_id", "length", "terms", "counts"])


def _slots(terms: np.ndarray) -> np.ndarray:
    return (terms.view(np.uint64) & np.uint64(SLOTS - 1)).astype(np.int64)


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """`(item_id, rank, doc_id, score)`: the `k` best documents for the text of every item.

    `documents(doc_id, text)` and `items(item_id, text)` are read as terms: runs of ASCII
    digits and letters, in lower case, and of all characters beyond ASCII. With N documents
    that have terms, L terms in all of them and n in one, a term that df documents hold and
    this one tf times adds `floor(1000 * ln((2N + 2) / (2df + 1)))` times
    `1e9 * tf div (1000 * tf + 8 * (25 + 75 * n * N div L))` for each time the item has it.

    Only scores above 0 count; equal ones rank by ascending `doc_id`, null first. Null and
    empty texts have no terms. Rows that repeat an id are ranked, or answered, one by one."""
    texts = items.select(F.col("item_id").cast("long").alias("id"), "text")
    asked = saved(texts.mapInArrow(lambda batches: _counted(batches, None), COUNTS).withColumn("item", F.monotonically_increasing_id()), "items")
    wanted = asked.select("item", F.col("doc_id").alias("item_id"), F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("item", "item_id", "x.*")

    slots = np.zeros(SLOTS, bool)  # at most one row for each slot comes back
    found = wanted.select(F.col("terms").bitwiseAND(SLOTS - 1).alias("slot")).distinct().toArrow()
    slots[found["slot"].to_numpy()] = True
    bits = np.packbits(slots, bitorder="little")

    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    counted = saved(rows.mapInArrow(lambda batches: _counted(batches, bits), COUNTS), "term-counts")
    size, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()

    holders = counted.select(F.explode("terms").alias("terms")).groupBy("terms").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln((2 * size + 2) / (2 * F.col("df") + 1))) * F.col("counts")
    weighed = wanted.join(holders, "terms").select("item", "item_id", F.struct("terms", weight.alias("weight")).alias("x"))
    queries = weighed.groupBy("item", "item_id").agg(F.sort_array(F.collect_list("x")).alias("x")).select("item_id", "x.terms", "x.weight")

    def answer(block: pa.Table) -> DataFrame:
        ids, terms, weights = (block[c].combine_chunks() for c in ("item_id", "terms", "weight"))
        lists = [terms.offsets.to_numpy(), terms.flatten().to_numpy(), weights.flatten().to_numpy()]
        return counted.mapInArrow(lambda batches: _search(batches, ids, lists, size, total, k), ANSWERS)

    best = answered_in_blocks(queries, BLOCK, answer, ANSWERS)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


class ImpactLists:
    """The documents of each term by descending impact, with the way back from a
    document to its position. Terms are numbers from 0 to `terms`."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int, docs: int):
        order = np.lexsort((doc, term))
        term, doc, impact = term[order], doc[order], impact[order]
        by_impact = np.lexsort((-impact, term))
        self.keys, self.docs = term * docs + doc, docs
        self.position = np.empty(len(term), np.int64)
        self.position[by_impact] = np.arange(len(term))
        self.doc, self.impact = doc[by_impact], impact[by_impact]
        self.starts = np.searchsorted(term, np.arange(terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold the best `k`, and all that tie with the last of
        them. `least` is a score that `k` documents elsewhere reach, or 0."""
        first, last = self.starts[terms], self.starts[terms + 1]
        ends = np.concatenate([[0], np.cumsum(last - first)])
        seen = np.zeros(ends[-1], bool)  # of every position in the lists of this query
        unseen, depth, known = first.copy(), 0, np.zeros(self.docs, bool)
        docs, scores, step = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], DEPTH
        while True:
            open_lists = unseen < last
            bound = int((weights[open_lists] * self.impact[unseen[open_lists]]).sum())
            if bound == 0 or bound < least:
                return np.concatenate(docs), np.concatenate(scores)
            new = np.concatenate([self.doc[a + depth : min(a + depth + step, b)] for a, b in zip(first, last)])
            known_before, known[new] = known.copy(), True
            new = np.flatnonzero(known & ~known_before)
            keys = (terms[:, None] * self.docs + new).ravel()
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = np.flatnonzero(self.keys[at] == keys)
            where, which = self.position[at[hit]], hit // max(len(new), 1)
            score = np.zeros(len(new), np.int64)
            np.add.at(score, hit % max(len(new), 1), weights[which] * self.impact[where])
            seen[ends[which] + where - first[which]] = True
            docs.append(new)
            scores.append(score)
            for i in np.flatnonzero(open_lists):
                rest = seen[ends[i] + unseen[i] - first[i] : ends[i + 1]]
                gap = int(rest.argmin())
                unseen[i] += gap if not rest[gap] else len(rest)
            every = np.concatenate(scores)
            if len(every) >= k:
                least = max(least, int(np.partition(every, -k)[-k]))
            depth, step = depth + step, step * 2


def _search(batches: Iterable[pa.RecordBatch], ids: pa.Array, lists: list[np.ndarray], size: int, total: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best `k` of a task's documents for each query of the block."""
    offsets, terms, weights = lists
    vocabulary, numbers = np.unique(terms, return_inverse=True)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
    for rows in _gathered(batches):
        doc = np.repeat(np.arange(len(rows)), np.diff(rows["terms"].offsets.to_numpy()))
        found, tf = rows["terms"].flatten().to_numpy(), rows["counts"].flatten().to_numpy().astype(np.int64)
        at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
        use = vocabulary[at] == found
        doc, at, tf = doc[use], at[use], tf[use]
        if not len(doc):
            continue
        length = 25 + 75 * rows["length"].to_numpy() * size // total
        impacts = ImpactLists(at, doc, 10**9 * tf // (1000 * tf + 8 * length[doc]), len(vocabulary), len(rows))
        names = rows["doc_id"].fill_null(_NO_ID).to_numpy()
        for query, (a, b) in enumerate(zip(offsets, offsets[1:])):
            before = best[query]
            docs, scores = impacts.best(numbers[a:b], weights[a:b], k, int(before[1][-1]) if len(before[1]) == k else 0)
            docs, scores = np.concatenate([before[0], names[docs]]), np.concatenate([before[1], scores])
            order = np.lexsort((docs, -scores))[:k]
            best[query] = docs[order[scores[order] > 0]], scores[order[scores[order] > 0]]
    owner = np.repeat(np.arange(len(ids)), [len(docs) for docs, _ in best])
    docs, scores = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in best)]) for i in (0, 1))
    columns = [pa.array(owner), ids.take(pa.array(owner)), pa.array(docs, mask=docs == _NO_ID), pa.array(scores)]
    yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined until they hold POSTINGS counts."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch["terms"].flatten())
        if held >= POSTINGS:
            yield pa.concat_batches(waiting)
            waiting, held = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def rank_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
