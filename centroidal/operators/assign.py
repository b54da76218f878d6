"""Nearest-centroid assignment and point-to-centroid distances.

A model is a short list of centroids, so it is inlined into the plan as
literals: every point is scored by one projection, with no join and no
shuffle. For small ``k * d`` the distances are unrolled into scalar arithmetic
that stays inside whole-stage code generation; for larger models a literal
array of centroids is scanned with higher-order functions, which keeps the
generated code small. The smallest ``(distance, cluster_id)`` struct wins, so
a distance tie goes to the lowest cluster id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import (
    Metric,
    literal_coordinates,
    resolve_metric,
    sql_array_distance,
    sql_distance,
    sql_double,
)

Centroids = Sequence[tuple[int, Sequence[float]]]

# Models with more coordinates than this are scanned as an array.
UNROLLED_TERMS = 160


def model_dim(centroids: Centroids) -> int:
    if not centroids:
        raise ValueError("a model needs at least one centroid")
    dims = {len(c) for _, c in centroids}
    if len(dims) != 1:
        raise ValueError(f"centroids of different lengths: {sorted(dims)}")
    return dims.pop()


def point_coordinates(features: str, dim: int) -> list[str]:
    return [f"get(`{features}`, {i})" for i in range(dim)]


def _literal_model(centroids: Centroids) -> str:
    return "array(" + ", ".join(
        f"named_struct('cluster_id', {int(cid)}, 'c', array({', '.join(sql_double(v) for v in c)}))" for cid, c in centroids
    ) + ")"


def nearest_sql(
    xs: Sequence[str],
    centroids: Centroids,
    metric: str = "euclidean",
    unrolled: bool | None = None,
) -> str:
    """SQL text of the struct ``(distance, cluster_id)`` of the nearest centroid
    to the point with coordinate expressions ``xs``; ``unrolled`` forces a form,
    and by default small models are unrolled."""
    dim = model_dim(centroids)
    if unrolled is None:
        unrolled = len(centroids) * dim <= UNROLLED_TERMS
    if unrolled:
        scored = [
            f"named_struct('distance', {sql_distance(metric, xs, [sql_double(v) for v in c])}, 'cluster_id', {int(cid)})"
            for cid, c in centroids
        ]
        return scored[0] if len(scored) == 1 else "least(" + ", ".join(scored) + ")"
    point = "array(" + ", ".join(xs) + ")"
    dist = sql_array_distance(metric, point, "m.c")
    return f"array_min(transform({_literal_model(centroids)}, m -> named_struct('distance', {dist}, 'cluster_id', m.cluster_id)))"


def nearest(
    xs: Sequence[Column | str], centroids: Centroids, metric: str | Metric = "euclidean", unrolled: bool | None = None
) -> Column:
    """Struct ``(distance, cluster_id)`` of the nearest centroid.

    ``metric`` is a built-in name or a caller's function of two lists of
    scalar columns (point and centroid coordinates) returning a double column.
    """
    model_dim(centroids)
    if isinstance(metric, str):
        texts = [x if isinstance(x, str) else None for x in xs]
        if all(t is not None for t in texts):
            return F.expr(nearest_sql(texts, centroids, metric, unrolled))
    m = resolve_metric(metric)
    cols = [F.expr(x) if isinstance(x, str) else x for x in xs]
    scored = [
        F.struct(m(cols, literal_coordinates(c)).alias("distance"), F.lit(int(cid)).alias("cluster_id"))
        for cid, c in centroids
    ]
    return scored[0] if len(scored) == 1 else F.least(*scored)


def assign_nearest(
    points: DataFrame,
    centroids: Centroids,
    metric: str | Metric = "euclidean",
    features: str = "features",
) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` of each point's nearest centroid.

    ``points`` must hold valid vectors of the centroids' length; see
    :func:`centroidal.operators.validate.valid_points`.
    """
    dim = model_dim(centroids)
    best = nearest(point_coordinates(features, dim), centroids, metric)
    return points.withColumn("_nearest", best).select(
        *points.columns,
        F.col("_nearest.cluster_id").alias("cluster_id"),
        F.col("_nearest.distance").alias("distance"),
    )


def centroid_distances(
    points: DataFrame,
    centroids: Centroids,
    metric: str | Metric = "euclidean",
    features: str = "features",
) -> DataFrame:
    """One row per point and centroid: ``(point_id, cluster_id, distance)``.

    The centroids are literals, so the fan-out is a per-row ``explode`` with
    no join.
    """
    dim = model_dim(centroids)
    xs = point_coordinates(features, dim)
    if isinstance(metric, str):
        pairs = F.expr(
            "array("
            + ", ".join(
                f"named_struct('cluster_id', {int(cid)}, 'distance', {sql_distance(metric, xs, [sql_double(v) for v in c])})"
                for cid, c in centroids
            )
            + ")"
        )
    else:
        cols = [F.expr(x) for x in xs]
        pairs = F.array(
            *[
                F.struct(F.lit(int(cid)).alias("cluster_id"), metric(cols, literal_coordinates(c)).alias("distance"))
                for cid, c in centroids
            ]
        )
    return points.select("point_id", F.explode(pairs).alias("_p")).select("point_id", "_p.cluster_id", "_p.distance")
