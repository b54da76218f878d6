"""Refitting a deployed model, and replacing it only by a better one.

Deployed models are versions of a versioned table. A new version counts from the moment
its write is finished, so whoever reads the newest one never sees half a model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.centroids import DEFAULT_TOL
from centroidal.operators.validate import DEFAULT_DIM
from centroidal.plans.kmeans import Model, lloyd, sse_per_run
from centroidal.plans.scoring import PRESS_MODEL, model, valid_readings
from centroidal.sources import tables
from centroidal.sources.versioned import latest_version, version_number, write_version

MODEL_SCHEMA = "model_id string, step int, cluster_id int, centroid array<double>, saved_at timestamp"


def deployed(spark: SparkSession, registry: str) -> tuple[Model, int, int] | None:
    """The newest model of a registry folder, its step and version; None if it has none."""
    path = latest_version(spark, registry)
    if path is None:
        return None
    rows = spark.read.schema(MODEL_SCHEMA).parquet(path).orderBy("cluster_id").collect()
    return [(r.cluster_id, list(r.centroid)) for r in rows], rows[0].step, version_number(path)


def deploy(spark: SparkSession, registry: str, model_id: str, centroids: Model, step: int, replaces: int | None) -> None:
    """Make ``centroids`` the newest version. Fails if ``replaces``, the version that they
    were compared with, is no longer the newest one."""
    newest = deployed(spark, registry)
    if (newest[2] if newest else None) != replaces:
        raise RuntimeError(f"the model of {registry} was replaced in the meantime")
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(model_id, step, i, c, now) for i, c in centroids]
    write_version(spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1), registry, 0 if replaces is None else replaces + 1)


def refresh_model(
    readings: DataFrame,
    registry: str,
    model_id: str,
    test_days: int = 7,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
) -> DataFrame:
    """Refit the deployed model on older readings and deploy the result if its squared
    error over the newest ``test_days`` of arrivals is smaller.

    ``readings`` holds valid vectors with ``ingested_at``. Returns one row: ``train_rows,
    test_rows, iterations, converged, old_sse, new_sse, promoted``.
    """
    spark = readings.sparkSession
    newest = deployed(spark, registry)
    if newest is None:
        raise ValueError(f"no deployed model in {registry}")
    old, step, version = newest
    arrived = F.unix_micros("ingested_at")
    last = readings.agg(F.max(arrived).alias("t")).first().t or 0
    is_test = arrived > last - test_days * 86_400_000_000
    train, test = readings.where(~is_test), readings.where(is_test)
    counts = readings.agg(F.count_if(~is_test).alias("train"), F.count_if(is_test).alias("test")).first()
    if not counts.train:
        raise ValueError("no reading to refit the model on")
    state = lloyd(train, {0: old}, max_iter, tol)[0]
    sse = sse_per_run(test, {"old": old, "new": state.centroids}, DEFAULT_DIM)
    promoted = sse["new"] < sse["old"]
    if promoted:
        deploy(spark, registry, model_id, state.centroids, step + state.iterations, version)
    row = (counts.train, counts.test, state.iterations, state.converged, sse["old"], sse["new"], promoted)
    schema = "train_rows long, test_rows long, iterations int, converged boolean, old_sse double, new_sse double, promoted boolean"
    return spark.createDataFrame([row], schema)


def refresh_model_job(spark: SparkSession, tables_dir: str, registry: str | None = None, model_id: str = PRESS_MODEL) -> DataFrame:
    """:func:`refresh_model` over the readings table. A registry without a model first
    gets the last saved step of ``model_id``."""
    registry = registry or tables.scratch_path(spark, "registry")
    if deployed(spark, registry) is None:
        centroids, step = model(spark, tables_dir, model_id)
        deploy(spark, registry, model_id, centroids, step, None)
    return refresh_model(valid_readings(spark, tables_dir).select("features", "ingested_at"), registry, model_id)
