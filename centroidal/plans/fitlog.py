"""Fits that run in several sittings, from a log of all their steps.

Each step is one finished version of a versioned table: its centroids, how many members
each has, and whether the fit ended with it. A sitting reads the newest step and goes on
from there, so a fit that was stopped, or failed while it saved a step, repeats none and
leaves none out; one that has ended stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centroidal.operators.centroids import DEFAULT_TOL
from centroidal.plans.kmeans import Model, check_parameters, lloyd, seeded_model, settled
from centroidal.plans.scoring import valid_readings
from centroidal.sources import tables
from centroidal.sources.versioned import latest_version, read_versions, write_version

LOG_SCHEMA = "step int, cluster_id int, centroid array<double>, n long, ended boolean"


def fit_sitting(
    points: DataFrame,
    log_dir: str,
    steps: int | None = None,
    k: int = 7,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
    seed: int = 42,
) -> bool:
    """Carry the fit of ``log_dir`` on by at most ``steps`` steps (to its end when None),
    and tell whether it has ended: by a step that converged, or by ``max_iter`` steps in
    all. The first sitting draws and saves the starting centroids as step 0."""
    check_parameters(k, max_iter)
    spark = points.sparkSession

    def save(step: int, centroids: Model, counts: dict[int, int] | None, ended: bool) -> None:
        rows = [(step, i, c, counts[i] if counts else None, ended) for i, c in centroids]
        write_version(spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1), log_dir, step)

    newest = latest_version(spark, log_dir)
    if newest is None:
        done, current, ended = 0, seeded_model(points, k, seed), False
        save(0, current, None, False)
    else:
        rows = spark.read.schema(LOG_SCHEMA).parquet(newest).orderBy("cluster_id").collect()
        done, current, ended = rows[0].step, [(r.cluster_id, list(r.centroid)) for r in rows], rows[0].ended
    left = min(max_iter - done, steps or max_iter)
    if ended or left <= 0:
        return ended or done >= max_iter

    def log_step(_key, step: int, centroids: Model, counts: dict[int, int]) -> None:
        nonlocal current, ended
        ended = settled(current, centroids, tol) or done + step >= max_iter
        save(done + step, centroids, counts, ended)
        current = centroids

    lloyd(points, {0: current}, left, tol, on_step=log_step)
    return ended


def fit_history(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every saved step: ``(step, cluster_id, centroid, n)``; ``n`` is null for the start."""
    return read_versions(spark, log_dir, LOG_SCHEMA).drop("ended")


def fit_with_restarts_job(
    spark: SparkSession,
    tables_dir: str,
    log_dir: str | None = None,
    steps: int = 5,
    **fit_options,
) -> DataFrame:
    """Fit the readings in sittings of ``steps`` steps and return the whole history.
    Called again with the same ``log_dir``, it goes on with that fit."""
    log = log_dir or tables.scratch_path(spark, "fit_log")
    points = valid_readings(spark, tables_dir).select("point_id", "features")
    while not fit_sitting(points, log, steps, **fit_options):
        pass
    return fit_history(spark, log)
