"""Scoring clusters against truth labels and describing clusters.

Inputs are assignments ``(point_id, cluster_id, distance, ...)``, optionally
with a ``label`` column from :func:`centroidal.operators.labels.attach_labels`.
Every aggregate is keyed by cluster (or cluster and label), so the shuffles
carry at most ``k * labels`` partial rows per task; per-cluster top-k lists use
a ranked window with a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.sources.tables import first_by_order


def label_counts(labeled: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """Cluster-by-label contingency table ``(cluster_id, label, n)``."""
    return labeled.groupBy(cluster, "label").agg(F.count(F.lit(1)).alias("n"))


def majority_labels(
    labeled: DataFrame,
    cluster: str = "cluster_id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Most frequent label per cluster: ``(cluster_id, cluster_label, votes, n)``.

    Ties go to the smallest label by code point (Spark compares strings as
    UTF-8 bytes, which orders them by code point). Null labels do not vote.
    """
    c = counts if counts is not None else label_counts(labeled.where(F.col("label").isNotNull()), cluster)
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("label").alias("label")))
    return c.groupBy(cluster).agg(best.alias("b"), F.sum("n").alias("n")).select(
        cluster, F.col("b.label").alias("cluster_label"), (-F.col("b.neg")).alias("votes"), "n"
    )


def clustering_accuracy(majority: DataFrame) -> DataFrame:
    """Purity: ``(total, misclassified, accuracy)``; accuracy is null with no
    labelled point."""
    return majority.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.col("n") - F.col("votes")), F.lit(0)).cast("long").alias("misclassified"),
        F.try_divide(F.sum("votes").cast("double"), F.sum("n").cast("double")).alias("accuracy"),
    )


def misclassified_points(labeled: DataFrame, majority: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """Labelled points whose label differs exactly from their cluster's label.

    ``majority`` has one row per cluster (k rows), so it is broadcast.
    """
    m = F.broadcast(majority.select(cluster, "cluster_label"))
    return labeled.join(m, cluster).where(F.col("label") != F.col("cluster_label"))


def per_label_recall(labeled: DataFrame, majority: DataFrame) -> DataFrame:
    """Per true label: readings, those in a cluster carrying that label, the
    share, and the distinct clusters holding it."""
    counts = label_counts(labeled)
    m = F.broadcast(majority.select("cluster_id", "cluster_label"))
    joined = counts.join(m, "cluster_id", "left")
    return joined.groupBy("label").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("cluster_label"), F.col("n"))), F.lit(0)).cast("long").alias("correct"),
        F.countDistinct("cluster_id").alias("clusters"),
    ).select("label", "n", "correct", (F.col("correct") / F.col("n")).alias("recall"), "clusters")


def cluster_members(assigned: DataFrame, limit: int = 100) -> DataFrame:
    """Per cluster: full size and the ``limit`` smallest member ids, ascending."""
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    lowest = first_by_order(assigned.select("cluster_id", "point_id"), ["cluster_id"], [F.col("point_id")], limit)
    members = lowest.groupBy("cluster_id").agg(F.array_sort(F.collect_list("point_id")).alias("members"))
    return sizes.join(members, "cluster_id").select("cluster_id", "n", "members")


def within_cluster_sse(assigned: DataFrame) -> DataFrame:
    """Per cluster: size, squared-error sum, and its share of the total."""
    per = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("distance") * F.col("distance")).alias("sse")
    )
    total = per.agg(F.sum("sse").alias("_total"))
    return per.crossJoin(total).select(
        "cluster_id", "n", "sse", F.when(F.col("_total") != 0, F.col("sse") / F.col("_total")).alias("share")
    )


def cluster_radius(assigned: DataFrame) -> DataFrame:
    """Largest, mean and smallest member distance per cluster, with the
    farthest member (ties to the smallest id)."""
    far = F.min(F.struct((-F.col("distance")).alias("neg"), F.col("point_id").alias("pid")))
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("distance").alias("max_distance"),
        F.avg("distance").alias("mean_distance"),
        F.min("distance").alias("min_distance"),
        far.alias("f"),
    ).select("cluster_id", "n", "max_distance", "mean_distance", "min_distance", F.col("f.pid").alias("farthest_point_id"))


def top_outliers(assigned: DataFrame, per_cluster: int = 10) -> DataFrame:
    """The members farthest from their centroid, ``per_cluster`` per cluster,
    ranked by distance descending and then point id."""
    ranked = first_by_order(assigned, ["cluster_id"], [F.col("distance").desc(), F.col("point_id")], per_cluster)
    return ranked.select("cluster_id", F.col("rank").cast("int").alias("rank"), "point_id", "source", "distance", "observed_at")


def distance_quantiles(assigned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of member distance per
    cluster; mergeable sketches, so the hot cluster is summarised map-side."""
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "cluster_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
