"""Reports on scored readings and saved models: separation, timelines, comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.functions.vectors import invalid_reason
from centroidal.operators import episodes, silhouette
from centroidal.operators.assign import UNROLLED_TERMS, assign_nearest, nearest, point_coordinates
from centroidal.operators.labels import attach_labels
from centroidal.operators.validate import DEFAULT_DIM
from centroidal.plans.history import final_centroids
from centroidal.plans.scoring import PRESS_MODEL, assigned_readings, model, valid_readings
from centroidal.plans.sql_statements import LATEST_LABELS, SCORED, VALID_READINGS, with_ctes
from centroidal.sources import tables


def cluster_silhouette_job(spark: SparkSession, tables_dir: str, model_id: str = PRESS_MODEL) -> DataFrame:
    """Silhouette of a saved model's clusters over all valid readings."""
    centroids, _ = model(spark, tables_dir, model_id)
    assigned = assign_nearest(valid_readings(spark, tables_dir).select("point_id", "features"), centroids)
    return silhouette.cluster_silhouette(assigned, centroids)


def cluster_episodes_job(spark: SparkSession, tables_dir: str, model_id: str = PRESS_MODEL) -> DataFrame:
    """Each device's unbroken stays in one cluster of a saved model."""
    return episodes.cluster_episodes(assigned_readings(spark, tables_dir, model_id))


def compare_models(points: DataFrame, truth: DataFrame, models: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row per model of ``models(model_id, step, cluster_id, centroid)``: its squared
    error over the valid ``points`` and its purity against ``truth``.

    Centroids without exactly ``dim`` finite values are rejected, and models without any
    left are too. Points are labelled once and assigned under all models in the same
    scan; what is shuffled then is a row for each model, cluster and label of a task.
    ``best`` marks the model with the fewest misclassified points, ties to the smallest id.
    """
    saved: dict[str, list] = {}
    steps = {}
    for r in models.where(invalid_reason("centroid", dim).isNull()).orderBy("model_id", "cluster_id").collect():
        saved.setdefault(r.model_id, []).append((int(r.cluster_id), [float(x) for x in r.centroid]))
        steps[r.model_id] = int(r.step)
    schema = "model_id string, model_step int, clusters long"
    known = points.sparkSession.createDataFrame([(m, steps[m], len(c)) for m, c in saved.items()], schema)
    labeled = attach_labels(points.where(invalid_reason("features", dim).isNull()).select("features"), truth, on_missing="null")
    xs = point_coordinates("features", dim)
    unrolled = sum(map(len, saved.values())) * dim <= UNROLLED_TERMS
    chosen = [F.struct(F.lit(m).alias("model_id"), nearest(xs, c, unrolled=unrolled).alias("near")) for m, c in saved.items()]
    if not chosen:
        chosen = [F.expr("named_struct('model_id', '', 'near', named_struct('distance', 0D, 'cluster_id', 0))")]
    scored = labeled.select("label", F.explode(F.array(*chosen)).alias("x")).select("label", "x.model_id", "x.near.*")
    counts = scored.groupBy("model_id", "cluster_id", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("distance") * F.col("distance")).alias("sse")
    )
    votes = F.when(F.col("label").isNotNull(), F.col("n"))
    clusters = counts.groupBy("model_id", "cluster_id").agg(
        F.sum("sse").alias("sse"), F.sum(votes).alias("labeled"), F.max(votes).alias("votes")
    )
    totals = clusters.groupBy("model_id").agg(
        F.sum("sse").alias("sse"), F.sum("labeled").alias("labeled"), F.sum(F.col("labeled") - F.col("votes")).alias("misclassified")
    )
    zero = F.lit(0).cast("long")
    found = known.join(totals, "model_id", "left").select(
        "model_id", "model_step", "clusters", F.coalesce("sse", F.lit(0.0)).alias("sse"),
        F.coalesce("labeled", zero).alias("labeled"), F.coalesce("misclassified", zero).alias("misclassified"),
    )
    right = F.col("labeled") - F.col("misclassified")
    rank = F.row_number().over(Window.orderBy("misclassified", "model_id"))  # one row per model
    return found.select("*", F.when(F.col("labeled") > 0, right / F.col("labeled")).alias("accuracy"), (rank == 1).alias("best"))


def compare_saved_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model, at its largest step, over all valid readings."""
    saved = tables.models(spark, tables_dir)
    steps = saved.groupBy("model_id").agg(F.max("step").alias("step"))
    points = tables.readings(spark, tables_dir)
    return compare_models(points, tables.annotations(spark, tables_dir), final_centroids(saved).join(steps, "model_id"))


def daily_drift(assigned: DataFrame, deployed_at: int) -> DataFrame:
    """How far each UTC day's readings have moved from those before ``deployed_at``
    (microseconds since 1970): ``(day, n, mean_distance, distance_ratio, mix_shift)``.

    ``distance_ratio`` compares the mean distance to the centroids with that of the
    earlier readings; ``mix_shift`` is the share of the day's readings that would have to
    change cluster for the earlier mix. Both are null without earlier readings. Readings
    are summed up by day and cluster first, and everything else works on those sums."""
    moment = F.unix_micros("observed_at")
    day = F.date_from_unix_date(F.floor(moment / 86_400_000_000).cast("int"))
    before = moment < deployed_at
    sums = assigned.groupBy(day.alias("day"), "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("distance").alias("distance"),
        F.count_if(before).alias("base_n"), F.sum(F.when(before, F.col("distance"))).alias("base_distance"),
    )
    everything, cluster, same_day = Window.partitionBy(), Window.partitionBy("cluster_id"), Window.partitionBy("day")
    total = F.sum("base_n").over(everything)
    share = F.col("n") / F.sum("n").over(same_day)
    base_share = F.when(total > 0, F.sum("base_n").over(cluster) / total)
    mixed = sums.select(
        "day", "n", "distance", F.when(total > 0, F.sum("base_distance").over(everything) / total).alias("base_mean"),
        # Shares add up to 1 on both sides, so what some clusters gain is what others lose.
        F.when(base_share.isNotNull(), F.greatest(share - base_share, F.lit(0.0))).alias("gain"),
    )
    days = mixed.groupBy("day").agg(
        F.sum("n").alias("n"), (F.sum("distance") / F.sum("n")).alias("mean_distance"),
        F.first("base_mean").alias("base_mean"), F.sum("gain").alias("mix_shift"),
    )
    ratio = F.when(F.col("base_mean") > 0, F.col("mean_distance") / F.col("base_mean"))
    return days.select("day", "n", "mean_distance", ratio.alias("distance_ratio"), "mix_shift")


def daily_model_drift_job(spark: SparkSession, tables_dir: str, model_id: str = PRESS_MODEL) -> DataFrame:
    """Drift of the valid readings from a saved model, against those that were observed
    before its last step was saved."""
    _, step = model(spark, tables_dir, model_id)
    saved = tables.models(spark, tables_dir).where((F.col("model_id") == model_id) & (F.col("step") == step))
    deployed_at = saved.agg(F.max(F.unix_micros("saved_at"))).first()[0]
    return daily_drift(assigned_readings(spark, tables_dir, model_id), deployed_at)


CLUSTER_EPISODES_SQL = SCORED + """, marked AS (
  SELECT *, coalesce((lag(cluster_id) OVER o <> cluster_id)::INT, 1) AS new
  FROM a WHERE source IS NOT NULL WINDOW o AS (PARTITION BY source ORDER BY observed_at, point_id)),
runs AS (SELECT *, sum(new) OVER (PARTITION BY source ORDER BY observed_at, point_id) AS run FROM marked)
SELECT arg_min(point_id, (observed_at, point_id)) AS first_point_id, source, cluster_id,
       min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*)::BIGINT AS n
FROM runs GROUP BY source, cluster_id, run"""

MODEL_COMPARISON_SQL = with_ctes(
    VALID_READINGS,
    LATEST_LABELS,
    """c AS (SELECT DISTINCT model_id, step, cluster_id, centroid FROM models
  JOIN (SELECT model_id, max(step) AS step FROM models GROUP BY ALL) USING (model_id, step)
  WHERE len(centroid) = 8 AND NOT list_bool_or(list_transform(centroid, lambda x: x IS NULL OR isnan(x) OR isinf(x))))""",
    """near AS (SELECT v.point_id, v.features, c.model_id, c.cluster_id,
       sqrt(list_sum(list_transform(list_zip(v.features, c.centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
  FROM valid v, c QUALIFY row_number() OVER (PARTITION BY v.point_id, c.model_id ORDER BY distance, c.cluster_id) = 1)""",
    """labeled AS (SELECT near.*, lab.label FROM near LEFT JOIN lab ON lab.key = list_transform(near.features, lambda x: x + 0.0))""",
    """cnt AS (SELECT model_id, cluster_id, label, count(*) AS n FROM labeled WHERE label IS NOT NULL GROUP BY ALL)""",
    """cl AS (SELECT model_id, sum(n) AS labeled, max(n) AS votes FROM cnt GROUP BY model_id, cluster_id)""",
    """t AS (SELECT model_id, sum(labeled)::BIGINT AS labeled, sum(labeled - votes)::BIGINT AS misclassified FROM cl GROUP BY ALL)""",
) + """SELECT c.model_id, c.step AS model_step, count(*)::BIGINT AS clusters,
       (SELECT sum(distance * distance) FROM near WHERE near.model_id = c.model_id) AS sse, labeled, misclassified,
       (labeled - misclassified) / labeled AS accuracy, row_number() OVER (ORDER BY misclassified, c.model_id) = 1 AS best
FROM c JOIN t USING (model_id) GROUP BY c.model_id, c.step, labeled, misclassified"""

DAILY_DRIFT_SQL = SCORED + """, d AS (
  SELECT observed_at::DATE AS day, cluster_id, distance, observed_at < (SELECT max(saved_at) FROM models
    WHERE model_id = 'press_states_k7' AND step = (SELECT max(step) FROM models WHERE model_id = 'press_states_k7')) AS base FROM a),
b AS (SELECT count(*) AS n, avg(distance) AS mean FROM d WHERE base),
t AS (SELECT day, count(*)::BIGINT AS n, avg(distance) AS mean_distance FROM d GROUP BY day),
mix AS (SELECT t.day, sum(abs((SELECT count(*) FROM d WHERE d.day = t.day AND d.cluster_id = m.cluster_id) / t.n
    - (SELECT count(*) FROM d WHERE base AND d.cluster_id = m.cluster_id) / nullif((SELECT n FROM b), 0))) / 2 AS mix_shift
  FROM t, m GROUP BY t.day)
SELECT day, n, mean_distance, mean_distance / nullif((SELECT mean FROM b), 0) AS distance_ratio, mix_shift FROM t JOIN mix USING (day)"""
