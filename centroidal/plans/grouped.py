"""Many small k-means models in one job: one model per group of points
(per device, per line, ...).

The models live in a DataFrame, one row per group with its k centroids in an
array, so nothing grows on the driver with the number of groups. Each step
joins the points of still-running groups to their group's centroids, assigns,
and aggregates per ``(group, cluster)`` with map-side combining. The points are
dealt once by group and salt, so a group that holds a third of them is spread
over up to ``SALTS`` tasks; each step moves only the models. After each
step the state is written as a Parquet table under the shared checkpoint
folder and read back, which cuts lineage, survives lost executors, and costs
one job per step (``Dataset.checkpoint`` would compute the step twice).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import invalid_reason
from centroidal.operators.centroids import DEFAULT_TOL, sample_centroids_per_group
from centroidal.plans.kmeans import check_parameters
from centroidal.sources.tables import scratch_path

# Parts that the points of every group are dealt to.
SALTS = 16


def _point_array(dim: int) -> str:
    return "array(" + ", ".join(f"x{i}" for i in range(dim)) + ")"


def fit_per_group(
    points: DataFrame,
    keys: list[str],
    k: int,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
    dim: int = 8,
) -> DataFrame:
    """Fit one k-means model per group of ``keys`` over valid ``points``
    ``(*keys, point_id, features)``, each started from ``min(k, n)`` points of
    its own group drawn in seeded hash order.

    Returns ``(*keys, cluster_id, centroid, n, iterations, converged)``.
    """
    check_parameters(k, max_iter)
    spark = points.sparkSession
    state_dir = scratch_path(spark, "group-fit")

    def saved(df: DataFrame, step: int) -> DataFrame:
        path = f"{state_dir}/step={step:04d}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    points = points.where(invalid_reason("features", dim).isNull())
    salt = F.pmod(F.xxhash64("point_id"), F.lit(SALTS)).cast("int")
    coords = points.select(*keys, *[F.expr(f"get(features, {i})").alias(f"x{i}") for i in range(dim)], salt.alias("salt"))
    coords = coords.repartition(*keys, "salt").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        drawn = sample_centroids_per_group(points, keys, k, seed)
        state = drawn.groupBy(*keys).agg(
            F.array_sort(F.collect_list(F.struct("cluster_id", "centroid", F.lit(0).cast("long").alias("n")))).alias("cs")
        ).select(*keys, "cs", F.lit(0).alias("iterations"), F.lit(False).alias("converged"), F.lit(False).alias("done"))
        state = saved(state, 0)
        point_arr = _point_array(dim)
        dist = f"sqrt(aggregate(zip_with({point_arr}, c.centroid, (a, b) -> (a - b) * (a - b)), 0D, (s, v) -> s + v))"
        for step in range(1, max_iter + 1):
            active = state.where(~F.col("done"))
            n_active = active.count()
            if n_active == 0:
                break
            models = active.select(*keys, "cs", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
            joined = coords.join(models, [*keys, "salt"])
            best = F.expr(f"array_min(transform(cs, c -> named_struct('d', {dist}, 'cluster_id', c.cluster_id))).cluster_id")
            tagged = joined.select(*keys, best.alias("cluster_id"), *[f"x{i}" for i in range(dim)])
            sums = tagged.groupBy(*keys, "cluster_id").agg(
                *[F.sum(f"x{i}").alias(f"s{i}") for i in range(dim)], F.count(F.lit(1)).alias("n")
            )
            means = sums.select(
                *keys,
                F.struct(
                    "cluster_id",
                    F.array(*[F.col(f"s{i}") / F.col("n") for i in range(dim)]).alias("centroid"),
                    "n",
                ).alias("c"),
            )
            new = means.groupBy(*keys).agg(F.array_sort(F.collect_list("c")).alias("new_cs"))
            stepped = active.join(new, keys, "left").select(
                *keys,
                F.coalesce("new_cs", F.col("cs")).alias("new_cs"),
                "cs",
                (F.col("iterations") + 1).alias("iterations"),
            )
            shift = (
                "aggregate(zip_with(filter(cs, o -> o.cluster_id = m.cluster_id)[0].centroid, m.centroid, "
                "(a, b) -> abs(a - b)), 0D, (s, v) -> s + v)"
            )
            converged = F.expr(f"size(new_cs) = size(cs) AND forall(new_cs, m -> {shift} <= {tol!r}D)")
            updated = stepped.select(
                *keys,
                F.col("new_cs").alias("cs"),
                "iterations",
                converged.alias("converged"),
                (converged | (F.col("iterations") >= max_iter)).alias("done"),
            )
            state = saved(updated.unionByName(state.where(F.col("done"))), step)
        out = state.select(*keys, F.explode("cs").alias("c"), "iterations", "converged")
        return out.select(
            *keys,
            F.col("c.cluster_id").cast("int").alias("cluster_id"),
            F.col("c.centroid").alias("centroid"),
            F.col("c.n").alias("n"),
            F.col("iterations").cast("int").alias("iterations"),
            "converged",
        )
    finally:
        coords.unpersist()

