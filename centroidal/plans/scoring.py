"""Jobs that score the readings table against a saved model.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. A saved model is k centroids: it is read once, inlined into the
plan, and every reading is scored by a projection, so the readings are never
shuffled to be assigned. Aggregates afterwards are keyed by cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators import evaluate as ev
from centroidal.operators.assign import assign_nearest, centroid_distances
from centroidal.operators.centroids import cluster_means, cluster_sums, step_report
from centroidal.operators.labels import attach_labels
from centroidal.operators.validate import DEFAULT_DIM, rejected_points, valid_points
from centroidal.plans.sql_statements import (
    EUCLIDEAN,
    LATEST_LABELS,
    MAJORITY,
    MANHATTAN,
    SCORED,
    SCORED_LABELED,
    VALID_READINGS,
    assigned_cte,
    model_cte,
    with_ctes,
)
from centroidal.sources import tables
from centroidal.sources.text import assignment_lines, write_lines
from centroidal.sources.versioned import upsert_by_key

PRESS_MODEL = "press_states_k7"


def model(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = PRESS_MODEL,
    step: int | None = None,
) -> tuple[list, int]:
    """A saved model's centroids at ``step`` (default: its last) and that step."""
    cents = tables.model_centroids(tables.models(spark, tables_dir), model_id, step)
    rows = cents.collect()
    if not rows:
        raise ValueError(f"model {model_id!r} has no saved centroids at step {step}")
    return sorted((int(r.cluster_id), [float(v) for v in r.centroid]) for r in rows), int(rows[0].step)


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_points(tables.readings(spark, tables_dir), DEFAULT_DIM)


def assigned_readings(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = PRESS_MODEL,
    metric="euclidean",
    step: int | None = None,
) -> DataFrame:
    """Valid readings with ``cluster_id`` and ``distance`` under a saved model."""
    cents, _ = model(spark, tables_dir, model_id, step)
    return assign_nearest(valid_readings(spark, tables_dir), cents, metric)


def labeled_readings(spark: SparkSession, tables_dir: str, model_id: str = PRESS_MODEL) -> DataFrame:
    """Assigned readings that have a truth label, with ``label``."""
    a = assigned_readings(spark, tables_dir, model_id).select("point_id", "features", "cluster_id", "distance")
    return attach_labels(a, tables.annotations(spark, tables_dir)).select("point_id", "cluster_id", "distance", "label")


def centroid_distances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cents, _ = model(spark, tables_dir, PRESS_MODEL)
    return centroid_distances(valid_readings(spark, tables_dir), cents)


def assign_nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assigned_readings(spark, tables_dir, "twin_k6").select("point_id", "cluster_id", "distance")


def assign_custom_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assigned_readings(spark, tables_dir, PRESS_MODEL, "manhattan").select("point_id", "cluster_id", "distance")


def assignment_changes_job(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = "press_states_k9",
    old_step: int = 2,
) -> DataFrame:
    """Readings whose nearest cluster differs between two snapshots; both
    assignments are computed in the same projection."""
    old, _ = model(spark, tables_dir, model_id, old_step)
    new, _ = model(spark, tables_dir, model_id)
    a = assign_nearest(valid_readings(spark, tables_dir).select("point_id", "features"), old).select(
        "point_id", "features", F.col("cluster_id").alias("old_cluster_id"), F.col("distance").alias("old_distance")
    )
    b = assign_nearest(a, new)
    return b.where(F.col("old_cluster_id") != F.col("cluster_id")).select(
        "point_id",
        "old_cluster_id",
        F.col("cluster_id").alias("new_cluster_id"),
        "old_distance",
        F.col("distance").alias("new_distance"),
    )


def score_readings(spark: SparkSession, tables_dir: str, model_id: str = PRESS_MODEL) -> DataFrame:
    """``(point_id, cluster_id, distance, model_id, model_step)`` per valid reading."""
    cents, step = model(spark, tables_dir, model_id)
    a = assign_nearest(valid_readings(spark, tables_dir).select("point_id", "features"), cents)
    return a.select(
        "point_id", "cluster_id", "distance", F.lit(model_id).alias("model_id"), F.lit(step).cast("int").alias("model_step")
    )


def score_readings_with_model_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Score, quarantine invalid readings, and upsert the assignments table."""
    out = out_dir or tables.scratch_path(spark, "score_readings")
    scored = score_readings(spark, tables_dir)
    rejected_points(tables.readings(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/quarantine")
    version = upsert_by_key(spark, scored, f"{out}/assignments", "point_id")
    return spark.read.parquet(version)


def predict_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = assigned_readings(spark, tables_dir).select("point_id", "features", "cluster_id")
    labeled = attach_labels(a, tables.annotations(spark, tables_dir), on_missing="null").select("point_id", "cluster_id", "label")
    majority = ev.majority_labels(labeled)
    return labeled.join(F.broadcast(majority.select("cluster_id", "cluster_label")), "cluster_id", "left").select(
        "point_id", "cluster_id", F.col("cluster_label").alias("predicted_label"), F.col("label").alias("known_label")
    )


def label_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.label_counts(labeled_readings(spark, tables_dir))


def majority_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.majority_labels(labeled_readings(spark, tables_dir))


def clustering_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.clustering_accuracy(ev.majority_labels(labeled_readings(spark, tables_dir)))


def misclassified_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    labeled = labeled_readings(spark, tables_dir)
    wrong = ev.misclassified_points(labeled, ev.majority_labels(labeled))
    return wrong.select("point_id", "cluster_id", "label", "cluster_label")


def per_label_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    labeled = labeled_readings(spark, tables_dir)
    return ev.per_label_recall(labeled, ev.majority_labels(labeled))


def cluster_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.cluster_members(assigned_readings(spark, tables_dir), 100)


def cluster_sums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_sums(assigned_readings(spark, tables_dir), DEFAULT_DIM)


def cluster_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_means(cluster_sums(assigned_readings(spark, tables_dir), DEFAULT_DIM))


def kmeans_step_job(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = PRESS_MODEL,
    step: int = 0,
) -> DataFrame:
    cents, _ = model(spark, tables_dir, model_id, step)
    means = cluster_means(cluster_sums(assign_nearest(valid_readings(spark, tables_dir), cents), DEFAULT_DIM))
    old = spark.createDataFrame(cents, "cluster_id int, centroid array<double>")
    return step_report(old, means).select("cluster_id", "n", "centroid", "shift", "converged")


def within_cluster_sse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.within_cluster_sse(assigned_readings(spark, tables_dir))


def cluster_radius_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.cluster_radius(assigned_readings(spark, tables_dir))


def top_outliers_per_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.top_outliers(assigned_readings(spark, tables_dir), 10)


def approx_distance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.distance_quantiles(assigned_readings(spark, tables_dir))


def cluster_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: saved centroid, size, squared error, majority label and purity."""
    cents, _ = model(spark, tables_dir)
    a = assigned_readings(spark, tables_dir).select("point_id", "features", "cluster_id", "distance")
    labeled = attach_labels(a, tables.annotations(spark, tables_dir), on_missing="null")
    per = labeled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"),
        F.count("label").alias("labeled"),
    )
    majority = ev.majority_labels(labeled)
    model_df = spark.createDataFrame(cents, "cluster_id int, centroid array<double>")
    return (
        per.join(majority.select("cluster_id", "cluster_label", "votes"), "cluster_id", "left")
        .join(F.broadcast(model_df), "cluster_id")
        .select(
            "cluster_id",
            "centroid",
            "n",
            "sse",
            "labeled",
            "cluster_label",
            F.coalesce("votes", F.lit(0)).cast("long").alias("votes"),
            F.when(F.col("labeled") > 0, F.col("votes") / F.col("labeled")).alias("purity"),
        )
    )


def hourly_cluster_counts(assigned: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Readings per tumbling UTC hour of ``observed_at`` and cluster, with
    how many arrived more than ``late_after`` after they were observed."""
    late = F.col("ingested_at") > F.col("observed_at") + F.expr(f"INTERVAL {late_after}")
    return assigned.groupBy(F.window("observed_at", "1 hour").start.alias("window_start"), "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(late, F.lit(1))).alias("n_late")
    )


def hourly_cluster_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_cluster_counts(assigned_readings(spark, tables_dir))


def write_assignments_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write each valid reading with its nearest saved centroid as
    nested-tuple text lines (several part files) and return the lines."""
    cents, _ = model(spark, tables_dir)
    a = assign_nearest(tables.spread(valid_readings(spark, tables_dir).select("point_id", "features")), cents)
    lines = assignment_lines(a, cents).select("point_id", "cluster_id", "line")
    path = out_dir or tables.scratch_path(spark, "assignments")
    write_lines(lines, path, mode)
    return lines


CENTROID_DISTANCES_SQL = (
    with_ctes(VALID_READINGS, model_cte("m", "press_states_k7"))
    + f"SELECT v.point_id, c.cluster_id, {EUCLIDEAN} AS distance FROM valid v, m c"
)

NEAREST_TWIN_CENTROID_SQL = (
    with_ctes(VALID_READINGS, model_cte("m", "twin_k6"), assigned_cte()) + "SELECT point_id, cluster_id, distance FROM a"
)

NEAREST_MANHATTAN_CENTROID_SQL = (
    with_ctes(VALID_READINGS, model_cte("m", "press_states_k7"), assigned_cte(distance=MANHATTAN))
    + "SELECT point_id, cluster_id, distance FROM a"
)

CHANGED_ASSIGNMENTS_SQL = (
    with_ctes(
        VALID_READINGS,
        model_cte("m_old", "press_states_k9", 2),
        model_cte("m_new", "press_states_k9"),
        assigned_cte("a_old", "m_old"),
        assigned_cte("a_new", "m_new"),
    )
    + """SELECT o.point_id, o.cluster_id AS old_cluster_id, n.cluster_id AS new_cluster_id,
       o.distance AS old_distance, n.distance AS new_distance
FROM a_old o JOIN a_new n USING (point_id) WHERE o.cluster_id <> n.cluster_id"""
)

SCORED_READINGS_SQL = SCORED + """SELECT point_id, cluster_id, distance, 'press_states_k7' AS model_id,
       (SELECT max(step) FROM models WHERE model_id = 'press_states_k7')::INT AS model_step FROM a"""

PREDICTED_LABELS_SQL = (
    with_ctes(VALID_READINGS, model_cte("m", "press_states_k7"), assigned_cte(), LATEST_LABELS,
              """labeled AS (SELECT a.point_id, a.cluster_id, a.distance, lab.label
  FROM a LEFT JOIN lab ON lab.key = list_transform(a.features, lambda x: x + 0.0))""",
              MAJORITY.replace("FROM labeled GROUP BY ALL", "FROM labeled WHERE label IS NOT NULL GROUP BY ALL"))
    + """SELECT l.point_id, l.cluster_id, maj.cluster_label AS predicted_label, l.label AS known_label
FROM labeled l LEFT JOIN maj USING (cluster_id)"""
)

LABEL_COUNTS_SQL = SCORED_LABELED + "SELECT cluster_id, label, count(*)::BIGINT AS n FROM labeled GROUP BY ALL"

MAJORITY_LABELS_SQL = SCORED_LABELED + ", " + MAJORITY + "\nSELECT cluster_id, cluster_label, votes::BIGINT AS votes, n FROM maj"

PURITY_SQL = SCORED_LABELED + ", " + MAJORITY + """
SELECT coalesce(sum(n), 0)::BIGINT AS total, coalesce(sum(n - votes), 0)::BIGINT AS misclassified,
       sum(votes) / sum(n) AS accuracy FROM maj"""

MISCLASSIFIED_SQL = SCORED_LABELED + ", " + MAJORITY + """
SELECT l.point_id, l.cluster_id, l.label, maj.cluster_label
FROM labeled l JOIN maj USING (cluster_id) WHERE l.label <> maj.cluster_label"""

LABEL_RECALL_SQL = SCORED_LABELED + ", " + MAJORITY + """
SELECT l.label, count(*)::BIGINT AS n, count(*) FILTER (WHERE l.label = maj.cluster_label)::BIGINT AS correct,
       count(*) FILTER (WHERE l.label = maj.cluster_label) / count(*) AS recall,
       count(DISTINCT l.cluster_id)::BIGINT AS clusters
FROM labeled l LEFT JOIN maj USING (cluster_id) GROUP BY l.label"""

CLUSTER_MEMBERS_SQL = SCORED + """SELECT cluster_id, count(*)::BIGINT AS n,
       list(point_id ORDER BY point_id)[1:100] AS members FROM a GROUP BY ALL"""

CLUSTER_SUMS_SQL = SCORED + """SELECT cluster_id,
       [sum(features[1]), sum(features[2]), sum(features[3]), sum(features[4]),
        sum(features[5]), sum(features[6]), sum(features[7]), sum(features[8])] AS total,
       count(*)::BIGINT AS n FROM a GROUP BY ALL"""

CLUSTER_MEANS_SQL = SCORED + """SELECT cluster_id,
       [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]),
        avg(features[5]), avg(features[6]), avg(features[7]), avg(features[8])] AS centroid,
       count(*)::BIGINT AS n FROM a GROUP BY ALL"""

LLOYD_STEP_SQL = (
    with_ctes(
        VALID_READINGS,
        model_cte("m", "press_states_k7", 0),
        assigned_cte(),
        """nw AS (SELECT cluster_id, count(*) AS n,
       [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]),
        avg(features[5]), avg(features[6]), avg(features[7]), avg(features[8])] AS centroid
  FROM a GROUP BY ALL)""",
        """r AS (SELECT m.cluster_id, coalesce(nw.n, 0)::BIGINT AS n, nw.centroid,
       CASE WHEN nw.centroid IS NULL THEN 1.7976931348623157e308
            ELSE list_sum(list_transform(list_zip(m.centroid, nw.centroid), lambda p: abs(p[1] - p[2]))) END AS shift
  FROM m LEFT JOIN nw USING (cluster_id))""",
    )
    + "SELECT *, bool_and(n > 0 AND shift <= 1e-4) OVER () AS converged FROM r"
)

CLUSTER_SSE_SQL = SCORED + """, s AS (SELECT cluster_id, count(*)::BIGINT AS n, sum(distance * distance) AS sse FROM a GROUP BY ALL)
SELECT cluster_id, n, sse, CASE WHEN sum(sse) OVER () <> 0 THEN sse / sum(sse) OVER () END AS share FROM s"""

CLUSTER_RADIUS_SQL = SCORED + """SELECT cluster_id, count(*)::BIGINT AS n, max(distance) AS max_distance,
       avg(distance) AS mean_distance, min(distance) AS min_distance,
       first(point_id ORDER BY distance DESC, point_id) AS farthest_point_id FROM a GROUP BY ALL"""

TOP_OUTLIERS_SQL = SCORED + """SELECT cluster_id, rank::INT AS rank, point_id, source, distance, observed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance DESC, point_id) AS rank FROM a)
WHERE rank <= 10"""

CLUSTER_PROFILE_SQL = (
    with_ctes(VALID_READINGS, model_cte("m", "press_states_k7"), assigned_cte(), LATEST_LABELS,
              """labeled AS (SELECT a.point_id, a.cluster_id, a.distance, lab.label
  FROM a LEFT JOIN lab ON lab.key = list_transform(a.features, lambda x: x + 0.0))""",
              MAJORITY.replace("FROM labeled GROUP BY ALL", "FROM labeled WHERE label IS NOT NULL GROUP BY ALL"),
              """per AS (SELECT cluster_id, count(*)::BIGINT AS n, sum(distance * distance) AS sse,
       count(label)::BIGINT AS labeled FROM labeled GROUP BY ALL)""")
    + """SELECT per.cluster_id, m.centroid, per.n, per.sse, per.labeled, maj.cluster_label,
       coalesce(maj.votes, 0)::BIGINT AS votes,
       CASE WHEN per.labeled > 0 THEN maj.votes / per.labeled END AS purity
FROM per JOIN m USING (cluster_id) LEFT JOIN maj USING (cluster_id)"""
)

HOURLY_COUNTS_SQL = SCORED + """SELECT time_bucket(INTERVAL 1 HOUR, observed_at) AS window_start, cluster_id,
       count(*)::BIGINT AS n,
       count(*) FILTER (WHERE ingested_at > observed_at + INTERVAL 1 HOUR)::BIGINT AS n_late
FROM a GROUP BY ALL"""

CLUSTER_SIZES_SQL = SCORED + """SELECT cluster_id, count(*)::BIGINT AS n, avg(distance) AS mean_distance,
       max(observed_at) AS last_observed_at FROM a GROUP BY ALL"""
