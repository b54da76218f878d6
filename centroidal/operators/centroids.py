"""Centroid operators: seeding, per-cluster sums and means, shifts and the
convergence test, over DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centroidal.functions.vectors import MAX_DOUBLE, coordinates, l1_shift
from centroidal.sources.tables import first_by_order

DEFAULT_TOL = 1e-4


def seed_order(seed: int | Column, point_id: str = "point_id") -> Column:
    """Hash order of a point under a seed: the hex MD5 of ``'<seed>:<point_id>'``.

    It depends only on the seed and the id, so a draw does not change with the
    number or layout of partitions.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat(seed_col.cast("string"), F.lit(":"), F.col(point_id).cast("string")))


def sample_centroids(points: DataFrame, k: int, seed: int = 42, features: str = "features") -> DataFrame:
    """Draw ``min(k, n)`` starting centroids: ``(cluster_id, point_id, centroid)``.

    The first points in seeded hash order (ties by ``point_id``) become clusters
    0, 1, ... Planned as a top-k (``TakeOrderedAndProject``): each task keeps
    its own k best rows and only those reach the final merge. Two drawn points
    may hold equal vectors; both are kept.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    h = seed_order(seed)
    top = points.select("point_id", F.col(features).alias("centroid"), h.alias("_h")).orderBy("_h", "point_id").limit(k)
    w = Window.orderBy("_h", "point_id")
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("cluster_id"), "point_id", "centroid"
    )


def sample_centroids_per_group(
    points: DataFrame, keys: list[str], k: int, seed: int | str = 42, features: str = "features"
) -> DataFrame:
    """:func:`sample_centroids` within each group of ``keys``.

    ``seed`` may name a column to draw under a different seed per group. The
    per-group top-k is a ranked window with a partial group limit before the
    shuffle, so even a group holding a third of the rows sends only k rows per
    map task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    h = seed_order(F.col(seed) if isinstance(seed, str) else seed)
    ranked = first_by_order(
        points.select(*keys, "point_id", F.col(features).alias("centroid"), h.alias("_h")),
        keys,
        [F.col("_h"), F.col("point_id")],
        k,
        "_rank",
    )
    return ranked.select(*keys, (F.col("_rank") - 1).cast("int").alias("cluster_id"), "point_id", "centroid")


def cluster_sums(
    assigned: DataFrame,
    dim: int,
    keys: tuple[str, ...] = ("cluster_id",),
    weight: str | None = None,
) -> DataFrame:
    """Element-wise sum and member count per cluster: ``(*keys, total, n)``.

    A two-phase hash aggregate: members are combined in each task before the
    shuffle, so a crowded cluster costs no more than a small one.
    """
    xs = coordinates("features", dim)
    if weight is None:
        sums = [F.sum(x) for x in xs]
        n = F.count(F.lit(1))
    else:
        w = F.col(weight)
        sums = [F.sum(x * w) for x in xs]
        n = F.sum(w)
    return assigned.groupBy(*keys).agg(F.array(*sums).alias("total"), n.cast("long").alias("n"))


def cluster_means(sums: DataFrame) -> DataFrame:
    """Centroids from :func:`cluster_sums`: each total divided by its count."""
    others = [c for c in sums.columns if c not in ("total", "n")]
    return sums.select(*others, F.transform("total", lambda v: v / F.col("n")).alias("centroid"), "n")


def centroid_shift(snapshots: DataFrame) -> DataFrame:
    """L1 movement of every centroid from step ``s - 1`` to ``s`` of each model.

    ``snapshots`` holds ``(model_id, step, cluster_id, centroid)`` with one row
    per key. A cluster missing at ``s`` or of another length there gets the
    largest double; clusters first seen at ``s`` give no row.
    """
    steps = snapshots.where(F.col("step") >= 1).select("model_id", "step").distinct()
    old = snapshots.select(
        "model_id", (F.col("step") + 1).alias("step"), "cluster_id", F.col("centroid").alias("old")
    )
    new = snapshots.select("model_id", "step", "cluster_id", F.col("centroid").alias("new"))
    return (
        steps.join(old, ["model_id", "step"])
        .join(new, ["model_id", "step", "cluster_id"], "left")
        .select("model_id", F.col("step").cast("int").alias("step"), "cluster_id", l1_shift("old", "new").alias("shift"))
    )


def has_converged(
    shifts: DataFrame,
    tol: float = DEFAULT_TOL,
    keys: tuple[str, ...] = ("model_id", "step"),
) -> DataFrame:
    """Per step: converged when every shift is at most ``tol`` (inclusive)."""
    return shifts.groupBy(*keys).agg(
        F.bool_and(F.col("shift") <= F.lit(tol)).alias("converged"), F.max("shift").alias("max_shift")
    )


def convergence_from_history(snapshots: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """Per model: last step, first converged step, clusters at the last step
    and the last save time."""
    conv = has_converged(centroid_shift(snapshots), tol)
    first = conv.where("converged").groupBy("model_id").agg(F.min("step").alias("first_converged_step"))
    per_model = snapshots.groupBy("model_id").agg(
        F.max("step").alias("last_step"), F.max("saved_at").alias("last_saved_at")
    )
    at_last = (
        snapshots.join(per_model.select("model_id", F.col("last_step").alias("step")), ["model_id", "step"])
        .groupBy("model_id")
        .agg(F.countDistinct("cluster_id").alias("clusters_at_last_step"))
    )
    return (
        per_model.join(first, "model_id", "left")
        .join(at_last, "model_id", "left")
        .select(
            "model_id",
            F.col("last_step").cast("int").alias("last_step"),
            F.col("first_converged_step").cast("int").alias("first_converged_step"),
            "clusters_at_last_step",
            "last_saved_at",
        )
    )


def step_report(old: DataFrame, means: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """One Lloyd step's outcome per old cluster: ``(cluster_id, n, centroid,
    shift, converged)``; a cluster that lost all members has ``n = 0``, a null
    centroid and the largest shift, and the step has then not converged."""
    joined = old.select("cluster_id", F.col("centroid").alias("old")).join(
        means.select("cluster_id", "centroid", "n"), "cluster_id", "left"
    )
    rows = joined.select(
        "cluster_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "centroid",
        F.when(F.col("centroid").isNull(), F.lit(MAX_DOUBLE)).otherwise(l1_shift("old", "centroid")).alias("shift"),
    )
    flag = rows.agg(F.bool_and((F.col("n") > 0) & (F.col("shift") <= F.lit(tol))).alias("converged"))
    return rows.crossJoin(flag)
