"""Jobs over saved model snapshots: centroid movement, convergence history,
and writing final centroids as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators import centroids as ct
from centroidal.plans.sql_statements import with_ctes
from centroidal.sources import tables
from centroidal.sources.text import centroid_lines, write_lines


def centroid_shift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.centroid_shift(tables.snapshots(tables.models(spark, tables_dir)))


def has_converged_job(spark: SparkSession, tables_dir: str, tol: float = ct.DEFAULT_TOL) -> DataFrame:
    return ct.has_converged(centroid_shift_job(spark, tables_dir), tol)


def convergence_from_history_job(
    spark: SparkSession,
    tables_dir: str,
    tol: float = ct.DEFAULT_TOL,
) -> DataFrame:
    return ct.convergence_from_history(tables.snapshots(tables.models(spark, tables_dir)), tol)


def final_centroids(models_df: DataFrame) -> DataFrame:
    """Every model's centroids at its largest saved step."""
    snaps = tables.snapshots(models_df)
    last = snaps.groupBy("model_id").agg(F.max("step").alias("step"))
    return snaps.join(last, ["model_id", "step"]).select("model_id", "cluster_id", "centroid")


def write_centroids_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write each model's final centroids as headerless text, one folder per
    model (``model_id=<id>/part-*``), and return the written lines."""
    lines = centroid_lines(final_centroids(tables.models(spark, tables_dir))).select("model_id", "cluster_id", "line")
    path = out_dir or tables.scratch_path(spark, "centroids")
    write_lines(lines, path, mode, partition_by=["model_id"])
    return lines


_SNAPSHOTS = "s AS (SELECT DISTINCT model_id, step, cluster_id, centroid FROM models)"
_SHIFTS = """sh AS (
  SELECT o.model_id, (o.step + 1)::INT AS step, o.cluster_id,
         CASE WHEN n.centroid IS NULL OR len(n.centroid) <> len(o.centroid) THEN 1.7976931348623157e308
              ELSE list_sum(list_transform(list_zip(o.centroid, n.centroid), lambda p: abs(p[1] - p[2]))) END AS shift
  FROM s o
  JOIN (SELECT DISTINCT model_id, step FROM s WHERE step >= 1) st ON st.model_id = o.model_id AND st.step = o.step + 1
  LEFT JOIN s n ON n.model_id = o.model_id AND n.step = o.step + 1 AND n.cluster_id = o.cluster_id)"""

CENTROID_SHIFTS_SQL = with_ctes(_SNAPSHOTS, _SHIFTS) + "SELECT model_id, step, cluster_id, shift FROM sh"

STEP_CONVERGENCE_SQL = (
    with_ctes(_SNAPSHOTS, _SHIFTS)
    + "SELECT model_id, step, bool_and(shift <= 1e-4) AS converged, max(shift) AS max_shift FROM sh GROUP BY ALL"
)

CONVERGENCE_HISTORY_SQL = (
    with_ctes(
        _SNAPSHOTS,
        _SHIFTS,
        "hc AS (SELECT model_id, step, bool_and(shift <= 1e-4) AS converged FROM sh GROUP BY ALL)",
        "last AS (SELECT model_id, max(step) AS last_step, max(saved_at) AS last_saved_at FROM models GROUP BY ALL)",
    )
    + """SELECT last.model_id, last.last_step::INT AS last_step,
       (SELECT min(step) FROM hc WHERE hc.model_id = last.model_id AND converged)::INT AS first_converged_step,
       (SELECT count(DISTINCT cluster_id) FROM s WHERE s.model_id = last.model_id AND s.step = last.last_step)::BIGINT
         AS clusters_at_last_step,
       last.last_saved_at
FROM last"""
)
