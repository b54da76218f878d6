"""Exact top-k search by inner product over an impact-ordered index.

Components become whole numbers, `floor(scale * x)`. The index deals each shard's
components to posting segments by the magnitude of their impact, largest first. A
search adds up one segment after another, for all queries of a block at once. What
the segments to come can still add to a score is at most the product of the lengths
of the query and of the vector's rest. Once this proves that few vectors can be among
the best, those alone are scored exactly, in 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.blocks import answered_in_blocks
from centroidal.llm.graph import saved
from centroidal.sources.tables import table

#: Components in a shard of the index and in a block of queries.
SHARD, BLOCK = 1 << 20, 1 << 22
#: Segments of a shard; the last one holds all smaller impacts.
SEGMENTS = 8
#: Queries scored at once, pairs scored exactly at once, and members left for each query that end the sum.
STRIP, PAIRS, FEW = 256, 100_000, 50

INDEX = "ids array<long>, width int, ends array<int>, row array<int>, place array<int>, code array<long>"
ANSWERS = "query long, query_id long, vec_id long, score long"


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """`(query_id, rank, vec_id, score)`: for every row of `queries(vec_id, embedding)`
    the `k` rows of `vectors(vec_id, embedding)` with the largest inner product, all of
    them if there are fewer. Equal scores rank by ascending id.

    Null vectors and those with null, NaN or infinite components take no part; nor do
    rows without an id. Components that a shorter vector lacks count as 0. Rows that
    repeat an id are ranked, and as queries answered, one by one; no row with the
    query's own id is among its answers. Products wrap around beyond 64 bits."""
    index = saved(_usable(vectors).mapInArrow(lambda batches: _shards(batches, scale), INDEX), "vector-index")
    asked = _usable(queries)
    width = asked.agg(F.max(F.size("v"))).first()[0] or 1

    def answer(block: pa.Table) -> DataFrame:
        ids, codes = block["vec_id"].to_numpy(), _codes(block["v"], scale)
        return index.mapInArrow(lambda batches: _search(batches, ids, codes, k), ANSWERS)

    found = answered_in_blocks(asked, max(1, BLOCK // width), answer, ANSWERS)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("v", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(F.col("vec_id").isNotNull() & finite)


def _codes(column: pa.ChunkedArray | pa.Array, scale: int) -> np.ndarray:
    """The vectors as rows of whole numbers, with zeros after shorter ones."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    codes = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    values = np.clip(np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale), -(2.0**62), 2.0**62)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = values.astype(np.int64)
    return codes


def _shards(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """One index row for each run of vectors with at most SHARD components."""
    for batch in batches:
        at = 0
        while at < len(batch):
            lengths = np.diff(batch["v"].slice(at).offsets.to_numpy())
            filled = np.maximum.accumulate(lengths) * np.arange(1, len(lengths) + 1)
            part = batch.slice(at, max(1, int(np.searchsorted(filled, SHARD, side="right"))))
            at += len(part)
            codes = _codes(part["v"], scale)
            row, place = np.nonzero(codes)
            code = codes[row, place]
            size = np.frexp(np.abs(code).astype(float))[1]
            segment = np.minimum(size.max(initial=0) - size, SEGMENTS - 1)
            order = np.argsort(segment, kind="stable")
            ends = np.searchsorted(segment[order], np.arange(SEGMENTS), side="right")
            lists = [part["vec_id"].to_numpy(), ends.astype(np.int32), row[order].astype(np.int32), place[order].astype(np.int32), code[order]]
            ids, *rest = [pa.ListArray.from_arrays([0, len(x)], pa.array(x)) for x in lists]
            yield pa.RecordBatch.from_arrays([ids, pa.array([codes.shape[1]], pa.int32()), *rest], ["ids", "width", "ends", "row", "place", "code"])


def _search(batches: Iterable[pa.RecordBatch], queries: np.ndarray, codes: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best `k` rows of a task's shards for each query of the block."""
    best = np.zeros((3, 0), np.int64)  # query, score, id: ordered, k of a query at most
    for batch in batches:
        for shard in range(len(batch)):
            ids, ends, row, place, code = (batch[c][shard].values.to_numpy() for c in ("ids", "ends", "row", "place", "code"))
            exact = np.zeros((len(ids), batch["width"][shard].as_py()), np.int64)
            exact[row, place] = code
            segments = []
            for first, last in zip([0, *ends], ends):
                if last > first:
                    segments.append(np.zeros(exact.shape, np.float32))
                    segments[-1][row[first:last], place[first:last]] = code[first:last]
            least = np.full(len(queries), -np.inf)
            held, count = np.unique(best[0], return_counts=True)
            full = held[count == k]
            least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
            found = [best]
            for at in range(0, len(queries), STRIP):
                strip = slice(at, at + STRIP)
                asked = np.zeros((len(queries[strip]), exact.shape[1]), np.int64)
                shared = min(exact.shape[1], codes.shape[1])
                asked[:, :shared] = codes[strip, :shared]
                q, v = np.nonzero(_possible(asked, exact, segments, queries[strip, None] == ids, least[strip], k))
                for part in range(0, len(q), PAIRS):
                    a, b = q[part : part + PAIRS], v[part : part + PAIRS]
                    found.append(np.stack([a + at, np.einsum("ij,ij->i", asked[a], exact[b]), ids[b]]))
            best = _best(np.concatenate(found, axis=1), k)
    names = ["query", "query_id", "vec_id", "score"]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best[0], queries[best[0]], best[2], best[1])], names)


def _possible(asked: np.ndarray, exact: np.ndarray, segments: list[np.ndarray], own: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """Which vectors can be among the best `k` of each query. `least` is a score that
    `k` rows seen before reach; all others are out by proof."""
    wide = asked.astype(np.float32)
    length, rest = np.linalg.norm(asked.astype(float), axis=1), (exact.astype(float) ** 2).sum(axis=1)
    rounding = (exact.shape[1] + SEGMENTS) * 2.0**-22 * np.sqrt(rest)  # of sums in single precision
    total, possible = np.zeros(own.shape, np.float32), ~own
    for segment in segments:
        total += wide @ segment.T
        rest = np.maximum(rest - (segment.astype(float) ** 2).sum(axis=1), 0)
        slack = np.outer(length, np.sqrt(rest) + rounding)
        if own.shape[1] > k:
            low = np.where(own, -np.inf, total - slack)
            least = np.maximum(least, np.partition(low, -k, axis=1)[:, -k])
        possible = (total + slack >= least[:, None]) & ~own
        if possible.sum() <= FEW * len(asked):
            break
    return possible


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The first `k` rows of each query by descending score, then ascending id."""
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    return rows[:, np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0]) < k]


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth id."""
    embeddings = table(spark, tables_dir, "embeddings")
    return nearest_by_product(embeddings, embeddings.where("vec_id % 50 = 0"))
