"""Near-duplicate embeddings by int8 tile products with error bounds.

Vectors of one label are dealt to tiles, and every two tiles meet in one task.
There each unit vector becomes int8 codes with a scale; the length of what rounding
took away bounds how far a product of codes can be from the true cosine. Only pairs
that this bound leaves possible are recomputed in double precision.

Equal vectors are one class, compared once and counted with their number, so a group
of copies costs no more than a single vector. A task sends back link counts and the
links of a spanning forest, never its pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.graph import components, saved
from centroidal.sources.tables import table

TILE, STRIP, RECOMPUTED = 4096, 512, 100_000


def similar_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """`(vec_id, n_links, component_id, kept)` for every row of `embeddings(vec_id,
    embedding, label)`: the vectors of equal label and length within `cosine`, the
    smallest id that links reach, and whether that is the row itself.

    Null, empty and zero vectors, vectors with null or non-finite components, and
    rows with a null label link with nothing. Ids are unique integers."""
    vector = F.col("embedding").cast("array<double>")
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    usable = F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & (norm > 0)
    rows = embeddings.select("vec_id", "label", vector.alias("v")).withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumn("high", F.xxhash64("label", "v")).withColumn("low", F.xxhash64("v", F.lit(1), "label"))
    classes = saved(
        rows.where("usable").groupBy("high", "low").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v")),
        "vector-classes",
    )

    tiles = classes.groupBy("label", F.size("v").alias("width")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = (
        classes.withColumn("width", F.size("v"))
        .join(F.broadcast(tiles), ["label", "width"])  # one row for each label and length
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("label", "width", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "copies", "v")
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        x = group["v"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        ids, copies, own = (group[c].to_numpy() for c in ("id", "copies", "own"))
        links, root = linked(x, own, copies, cosine)
        some = np.flatnonzero(links)
        return pa.table({"a": ids[some], "b": ids[root[some]], "links": links[some]})

    found = saved(placed.groupBy("label", "width", "i", "j").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found).select(F.col("node").alias("id"), "component")
    known = classes.select("high", "low", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
    component = F.when(F.col("usable"), F.coalesce("component", "id")).otherwise(F.col("vec_id"))
    return (
        rows.select("vec_id", "usable", "high", "low")
        .join(known, ["high", "low"], "left")
        .select("vec_id", F.when(F.col("usable"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def linked(x: np.ndarray, own: np.ndarray, copies: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every row of `x`, counted by `copies`, and the first row that each
    reaches. With rows of two tiles in `own`, only pairs across them are compared."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    lost = np.linalg.norm(unit - codes * scale, axis=1)
    # Products of codes are whole numbers, exact in float32 up to 1,040 components.
    wide = codes.astype(np.float32 if x.shape[1] <= 1040 else np.float64)
    scale = scale[:, 0]
    links, root = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    both = own.min() != own.max()
    for at in range(0, len(x), STRIP):
        rows = slice(at, at + STRIP)
        near = (wide[rows] @ wide[at:].T) * np.outer(scale[rows], scale[at:])
        slack = lost[rows, None] * (1 + lost[None, at:]) + lost[None, at:] + 1e-6
        a, b = np.nonzero(near + slack >= cosine)
        a, b = a + at, b + at
        use = (a < b) & ((own[a] != own[b]) if both else True)
        a, b = a[use], b[use]
        for part in range(0, len(a), RECOMPUTED):
            p, q = a[part : part + RECOMPUTED], b[part : part + RECOMPUTED]
            true = np.einsum("ij,ij->i", unit[p], unit[q]) >= cosine
            p, q = p[true], q[true]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            _join(root, p, q)
    return links, root


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of the linked rows; every tree hangs on its first row."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings of equal label with a cosine of 0.98 or more."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))
