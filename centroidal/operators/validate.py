"""Vector checks and profiles over a points table ``(point_id, features, ...)``.

Invalid vectors (null, of the wrong length, holding a null or a non-finite
value) are rejected before any fit or assignment, because a null distance
would otherwise win every nearest-centroid comparison silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import invalid_reason, normalized

DEFAULT_DIM = 8


def with_reason(points: DataFrame, dim: int = DEFAULT_DIM, features: str = "features") -> DataFrame:
    return points.withColumn("reason", invalid_reason(features, dim))


def rejected_points(points: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``(point_id, reason)`` for each point whose vector fails the check."""
    return with_reason(points.select("point_id", "features"), dim).where(F.col("reason").isNotNull()).select(
        "point_id", "reason"
    )


def valid_points(points: DataFrame, dim: int = DEFAULT_DIM, features: str = "features") -> DataFrame:
    """The points whose vectors pass the check, all columns kept."""
    return points.where(invalid_reason(features, dim).isNull())


def count_points(points: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row: all points, the valid ones, and the distinct valid vectors.

    One scan and one shuffle: rows are counted per normalized vector (invalid
    rows under a null key, combined map-side like any hot key), then the
    per-vector counts are summed.
    """
    valid = invalid_reason("features", dim).isNull()
    per_vector = points.groupBy(F.when(valid, normalized("features")).alias("key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_vector.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_points"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_valid"),
        F.count("key").alias("n_distinct_valid"),
    )


def vector_length_profile(points: DataFrame) -> DataFrame:
    """Rows per vector length (null for a null array), with how many hold a
    null element or a non-finite value."""
    f = F.col("features")
    inf = F.lit(float("inf"))
    has_null = F.exists(f, lambda x: x.isNull())
    non_finite = F.exists(f, lambda x: F.isnan(x) | (F.abs(x) == inf))
    return (
        points.select(F.when(f.isNotNull(), F.size(f)).alias("length"), has_null.alias("hn"), non_finite.alias("nf"))
        .groupBy("length")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("hn"), F.lit(1))).alias("n_with_null_element"),
            F.count(F.when(F.col("nf"), F.lit(1))).alias("n_non_finite"),
        )
    )


def distinct_vectors(points: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Valid points collapsed into distinct vectors with their multiplicity.

    The grouping is a two-phase aggregate, so a vector shared by a large part
    of the table (the all-zero vector of a switched-off sensor) is combined
    map-side before the shuffle. ``n_sources`` is exact; its distinct step
    groups by ``(vector, source)``, which is bounded by the sources per vector.
    """
    v = valid_points(points, dim).select("point_id", "source", normalized("features").alias("features"))
    per_source = v.groupBy("features", "source").agg(
        F.min("point_id").alias("first_point_id"), F.count(F.lit(1)).alias("n")
    )
    return per_source.groupBy("features").agg(
        F.min("first_point_id").alias("first_point_id"),
        F.sum("n").alias("n"),
        F.count("source").alias("n_sources"),
    ).select("first_point_id", "features", "n", "n_sources")


def approx_distinct_vectors(points: DataFrame, dim: int = DEFAULT_DIM, rsd: float = 0.01) -> DataFrame:
    """Exact valid count and a HyperLogLog++ estimate of distinct valid vectors.

    The sketch takes a 64-bit hash of the normalized vector, so the estimate
    needs one pass and no shuffle of the points.
    """
    valid = invalid_reason("features", dim).isNull()
    key = F.when(valid, F.xxhash64(normalized("features")))
    return points.agg(
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.approx_count_distinct(key, rsd).alias("n_distinct_approx"),
    )
