"""How well separated clusters are, without comparing pairs of points.

The mean squared distance from a point to all members of a cluster is its squared
distance to their mean plus their variance. So one aggregate per cluster, and then one
projection of the points, replace the comparison of every point with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import sql_distance, sql_double
from centroidal.operators.assign import Centroids, model_dim, point_coordinates


def member_moments(assigned: DataFrame, centroids: Centroids) -> list[tuple[int, int, list[float], float]]:
    """``(cluster_id, n, mean, variance)`` of each cluster with members; the variance
    is the mean squared distance of the members to their mean.

    Sums run over offsets from the cluster's own centroid, so that channels with large
    values don't drown the spread. k rows come back.
    """
    dim = model_dim(centroids)
    model = assigned.sparkSession.createDataFrame([(int(i), list(map(float, c))) for i, c in centroids], "cluster_id int, centroid array<double>")
    offsets = [F.expr(f"get(features, {i}) - get(centroid, {i})") for i in range(dim)]
    rows = (
        assigned.join(F.broadcast(model), "cluster_id")
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(x) for x in offsets]).alias("offset"),
            F.sum(sum((x * x for x in offsets), F.lit(0.0))).alias("squares"),
        )
        .collect()
    )
    centre = {int(i): c for i, c in centroids}
    found = []
    for r in sorted(rows, key=lambda r: r.cluster_id):
        offset = [x / r.n for x in r.offset]
        variance = max(0.0, r.squares / r.n - sum(x * x for x in offset))
        found.append((r.cluster_id, r.n, [c + x for c, x in zip(centre[r.cluster_id], offset, strict=True)], variance))
    return found


def cluster_silhouette(assigned: DataFrame, centroids: Centroids) -> DataFrame:
    """``(cluster_id, n, silhouette)`` for assigned points with ``features``.

    A member's score compares ``a``, its mean squared distance to the other members,
    with ``b``, that to the members of the nearest other cluster: ``(b - a) / max(a, b)``,
    or 0 for an only member and where both are 0. The silhouette is the mean score, and
    null if no other cluster has members.
    """
    moments = member_moments(assigned, centroids)
    xs = point_coordinates("features", model_dim(centroids))
    means = {
        i: F.expr(f"{sql_distance('squared_euclidean', xs, [sql_double(x) for x in mean])} + {sql_double(variance)}")
        for i, _, mean, variance in moments
    }
    columns = {i: f"to_{i}" for i in means}
    far = assigned.select("cluster_id", *[distance.alias(columns[i]) for i, distance in means.items()])
    others = [F.when(F.col("cluster_id") != i, F.col(columns[i])) for i in means]
    none = F.lit(None).cast("double")
    own = none
    for i, n, _, _ in moments:  # the mean over all members counts the point itself, at distance 0
        own = F.when(F.col("cluster_id") == i, F.col(columns[i]) * (n / (n - 1)) if n > 1 else none).otherwise(own)
    scored = far.select("cluster_id", own.alias("a"), F.least(none, none, *others).alias("b"))
    score = (
        F.when(F.col("b").isNull(), none)
        .when(F.col("a").isNull() | (F.greatest("a", "b") == 0), F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    )
    return scored.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("silhouette"))
