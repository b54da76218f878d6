"""Clustering with every channel on one scale.

Channels differ widely in range: a machine's speed in turns a minute would decide every
distance alone. Each value is therefore measured in standard deviations from its
channel's mean before the fit. Means and deviations are saved with the centroids, so that
later readings are scored on the same scale."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.vectors import coordinates
from centroidal.operators.assign import assign_nearest
from centroidal.operators.centroids import DEFAULT_TOL
from centroidal.operators.evaluate import majority_labels
from centroidal.operators.labels import attach_labels
from centroidal.operators.validate import DEFAULT_DIM, rejected_points, valid_points
from centroidal.plans.kmeans import Model, fit_kmeans, fit_result
from centroidal.sources import tables


@dataclass(frozen=True)
class Scale:
    """Mean and population standard deviation of each channel. The deviation is 0
    where all values are equal; such a channel has no say in distances."""

    means: Sequence[float]
    deviations: Sequence[float]

    def scaled(self, features: str = "features") -> Column:
        """A vector column on this scale."""
        xs = coordinates(features, len(self.means))
        parts = zip(xs, self.means, self.deviations, strict=True)
        return F.array(*[(x - F.lit(m)) / F.lit(d) if d else F.lit(0.0) for x, m, d in parts])

    def unscaled(self, vector: Sequence[float]) -> list[float]:
        """The vector that :meth:`scaled` turns into ``vector``."""
        return [m + v * d for v, m, d in zip(vector, self.means, self.deviations, strict=True)]


def channel_scale(points: DataFrame, dim: int = DEFAULT_DIM) -> Scale:
    """The scale of valid vectors, from one aggregate over them."""
    aggs = []
    for i, x in enumerate(coordinates("features", dim)):
        spread = F.when(F.min(x) == F.max(x), 0.0).otherwise(F.stddev_pop(x))
        mean = F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x))
        aggs += [mean.alias(f"m{i}"), spread.alias(f"d{i}")]
    row = points.agg(*aggs).first()
    if row.m0 is None:
        raise ValueError("no valid point to take a scale from")
    return Scale([row[f"m{i}"] for i in range(dim)], [row[f"d{i}"] for i in range(dim)])


def assign_scaled(points: DataFrame, scale: Scale, centroids: Model) -> DataFrame:
    """``points`` with the ``cluster_id`` of the nearest of ``centroids``, which are on
    ``scale``, and the ``distance`` to it on that scale."""
    near = assign_nearest(points.withColumn("_scaled", scale.scaled()), centroids, features="_scaled")
    return near.drop("_scaled")


def saved_scaled_model(model: DataFrame) -> tuple[Scale, Model]:
    """The scale and the scaled centroids of a model that :func:`cluster_scaled_readings_job` saved."""
    rows = model.select("cluster_id", "scaled_centroid", "means", "deviations").orderBy("cluster_id").collect()
    return Scale(rows[0].means, rows[0].deviations), [(r.cluster_id, r.scaled_centroid) for r in rows]


def cluster_scaled_readings_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = 7,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
    seed: int = 42,
    mode: str = "errorifexists",
) -> DataFrame:
    """Fit the readings with all channels on one scale and name each cluster by the most
    frequent true label of its members.

    Invalid readings go to ``quarantine`` under ``out_dir``, with reasons; ``model`` there
    holds the centroids and the scale. ``max_iter`` steps at most, until no scaled
    centroid moves by more than ``tol``. Returned centroids are in the channels' own
    units; ``cluster_label`` is null where no member has a label."""
    out = out_dir or tables.scratch_path(spark, "cluster_scaled_readings")
    readings = tables.readings(spark, tables_dir)
    rejected_points(readings).write.mode(mode).parquet(f"{out}/quarantine")
    points = valid_points(readings).select("point_id", "features")
    scale = channel_scale(points)
    state = fit_kmeans(points.select("point_id", scale.scaled().alias("features")), k, max_iter, tol, seed)

    own_units = spark.createDataFrame([(c, scale.unscaled(v)) for c, v in state.centroids], "cluster_id int, centroid array<double>")
    model = fit_result(spark, state).withColumnRenamed("centroid", "scaled_centroid").join(own_units, "cluster_id")
    for name, values in (("means", scale.means), ("deviations", scale.deviations)):
        model = model.withColumn(name, F.array(*map(F.lit, values)))
    model.coalesce(1).write.mode(mode).parquet(f"{out}/model")

    members = assign_scaled(points, scale, state.assigned_to).select("cluster_id", "features")
    named = majority_labels(attach_labels(members, tables.annotations(spark, tables_dir)))
    named = named.select("cluster_id", F.col("n").alias("labeled"), "cluster_label", "votes")
    zero = F.lit(0).cast("long")
    return spark.read.parquet(f"{out}/model").join(named, "cluster_id", "left").select(
        "cluster_id", "centroid", "n", F.coalesce("labeled", zero).alias("labeled"), "cluster_label",
        F.coalesce("votes", zero).alias("votes"), "iterations", "converged",
    )
