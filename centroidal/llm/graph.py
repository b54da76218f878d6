"""Connected components of a table of links, found by Spark jobs alone.

Each task first joins the links that it reads, which leaves a table with few steps to
go. Each step then hangs every node's larger neighbours on its smallest one, then
hangs every node's smaller neighbours on the smallest. Trees flatten to stars in
about log(n) steps at most. Each step's links go to a table in the shared checkpoint
folder, so a lost executor costs one step at most."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.sources.tables import scratch_path


#: Links that a task joins at once.
LINKS = 1 << 20


#: Spark's setting to delete a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh folder under the checkpoint folder and read it back.

    Its shuffle files go as soon as it is written, so a chain of saved tables needs
    the disk for the largest shuffle, not for all of them."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `links(a, b)`; the component is the
    smallest node that links reach. Nodes without a link to another are absent."""
    stars = saved(_joined(links.select("a", "b")), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if before == state or state[0] == 0:
            break
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = saved(_joined(small.union(least.select("a", "least"))), "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _joined(links: DataFrame) -> DataFrame:
    """Links with the same components, where each task hangs the nodes that its own
    links reach on the smallest of them. Node ids are 64-bit integers."""
    return _downward(links).mapInArrow(_stars, "a long, b long")


def _stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, held = [np.zeros((2, 0), np.int64)], 0
    for batch in batches:
        waiting.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        held += len(batch)
        if held >= LINKS:
            yield _star(np.concatenate(waiting, axis=1))
            waiting, held = waiting[:1], 0
    yield _star(np.concatenate(waiting, axis=1))


def _star(links: np.ndarray) -> pa.RecordBatch:
    nodes, place = np.unique(links, return_inverse=True)
    root, (a, b) = np.arange(len(nodes)), place.reshape(2, -1)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    low = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[low]), pa.array(nodes[root[low]])], ["a", "b"])
