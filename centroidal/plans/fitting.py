"""Fitting jobs: k-means over the readings and the shared tables, sweeps,
restarts, per-device models and resuming from saved snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators import evaluate as ev
from centroidal.operators.assign import assign_nearest
from centroidal.operators.centroids import DEFAULT_TOL, sample_centroids
from centroidal.operators.labels import attach_labels
from centroidal.operators.validate import DEFAULT_DIM, distinct_vectors, rejected_points, valid_points
from centroidal.plans.grouped import fit_per_group
from centroidal.plans.kmeans import FitState, Model, check_parameters, fit_kmeans, fit_result, lloyd, seeded_model, sse_per_run
from centroidal.plans.sql_statements import VALID_READINGS, with_ctes
from centroidal.sources import tables


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_points(tables.readings(spark, tables_dir), DEFAULT_DIM)


def sample_centroids_job(spark: SparkSession, tables_dir: str, k: int = 7, seed: int = 42) -> DataFrame:
    """Starting centroids drawn from the valid readings; no valid reading is an error."""
    drawn = sample_centroids(valid_readings(spark, tables_dir).select("point_id", "features"), k, seed)
    if drawn.limit(1).count() == 0:
        raise ValueError("no valid reading to draw centroids from")
    return drawn


def fit_kmeans_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = 7,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
    seed: int = 42,
    metric="euclidean",
) -> DataFrame:
    points = valid_readings(spark, tables_dir).select("point_id", "features")
    return fit_result(spark, fit_kmeans(points, k, max_iter, tol, seed, metric=metric))


def fit_assignments_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    mode: str = "errorifexists",
    **fit_options,
) -> DataFrame:
    """Fit as :func:`fit_kmeans_job` does, then save and return every reading with its
    cluster in the last step, whether or not that step converged: ``(point_id,
    cluster_id, distance)``. Distances are those to the centroids that the step started
    from, so each final centroid is the mean of its rows' vectors."""
    out = out_dir or tables.scratch_path(spark, "fit_assignments")
    points = valid_readings(spark, tables_dir).select("point_id", "features")
    state = fit_kmeans(points, **{"k": 7} | fit_options)
    assign_nearest(points, state.assigned_to).select("point_id", "cluster_id", "distance").write.mode(mode).parquet(out)
    return spark.read.parquet(out)


def fit_kmeans_weighted_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = 7,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
    seed: int = 42,
) -> DataFrame:
    """:func:`fit_kmeans_job` over distinct vectors weighted by how many valid
    readings hold them. Seeds are drawn from the readings as before, so the
    fit is the same (up to summation order); each step reads a repeated vector,
    such as the all-zero one, once instead of once per reading."""
    readings = valid_readings(spark, tables_dir)
    start = seeded_model(readings.select("point_id", "features"), k, seed)
    weighted = distinct_vectors(tables.readings(spark, tables_dir)).select("features", "n")
    state = fit_kmeans(weighted, k, max_iter, tol, init=start, weight="n")
    return fit_result(spark, state)


def fit_kmeans_manhattan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_kmeans_job(spark, tables_dir, metric="manhattan")


def _sweep_rows(states: dict, sse: dict) -> list:
    return [(key, len(st.centroids), st.iterations, st.converged, sse[key]) for key, st in states.items()]


def elbow_sweep_job(
    spark: SparkSession,
    tables_dir: str,
    k_values=range(2, 11),
    seed: int = 42,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
) -> DataFrame:
    """Fits for every k advance together, one pass over the points per step.
    The seeds for each k are the first k of one seeded hash order."""
    points = valid_readings(spark, tables_dir).select("point_id", "features")
    ks = list(k_values)
    full = seeded_model(points, max(ks), seed)
    states = lloyd(points, {k: full[:k] for k in ks}, max_iter, tol)
    sse = sse_per_run(points, {k: st.centroids for k, st in states.items()}, DEFAULT_DIM)
    return spark.createDataFrame(_sweep_rows(states, sse), "k int, clusters int, iterations int, converged boolean, sse double")


def best_of_seeds_job(
    spark: SparkSession,
    tables_dir: str,
    seeds=range(1, 6),
    k: int = 7,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
) -> DataFrame:
    """Restarts from several seeds in one fit loop; the lowest squared error
    wins, ties to the smaller seed."""
    points = valid_readings(spark, tables_dir).select("point_id", "features")
    seed_list = list(seeds)
    # A top-k for each seed, so that no job sorts the points.
    inits = {s: seeded_model(points, k, s) for s in seed_list}
    states = lloyd(points, inits, max_iter, tol)
    sse = sse_per_run(points, {s: st.centroids for s, st in states.items()}, DEFAULT_DIM)
    best = min(seed_list, key=lambda s: (sse[s], s))
    rows = [(s, states[s].iterations, states[s].converged, len(states[s].centroids), sse[s], s == best) for s in seed_list]
    return spark.createDataFrame(rows, "seed int, iterations int, converged boolean, clusters int, sse double, best boolean")


def fit_per_source_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = 3,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
) -> DataFrame:
    points = valid_readings(spark, tables_dir).where(F.col("source").isNotNull()).select("source", "point_id", "features")
    return fit_per_group(points, ["source"], k, seed, max_iter, tol, DEFAULT_DIM)


SNAPSHOT_SCHEMA = "model_id string, step int, cluster_id int, centroid array<double>, saved_at timestamp"


def save_snapshot(spark: SparkSession, path: str, model_id: str, step: int, centroids: Model, mode: str = "append") -> None:
    """Write one step's centroids to a snapshot table ``(model_id, step,
    cluster_id, centroid, saved_at)``; k rows."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(model_id, step, cid, vec, now) for cid, vec in centroids]
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.mode(mode).parquet(path)


def snapshot_writer(spark: SparkSession, path: str, model_id: str):
    """A step callback that appends each step's centroids to a snapshot table."""

    def write(_key, step: int, centroids: Model, _counts) -> None:
        save_snapshot(spark, path, model_id, step, centroids)

    return write


def resume_fit(
    spark: SparkSession,
    points: DataFrame,
    snapshots: DataFrame,
    model_id: str,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
    snapshot_path: str | None = None,
) -> FitState:
    """Carry a stopped fit on from its newest snapshot to convergence or the
    step cap; new steps are appended to ``snapshot_path`` under the same id."""
    check_parameters(None, max_iter)
    snaps = tables.snapshots(snapshots.where(F.col("model_id") == model_id))
    last = snaps.agg(F.max("step")).collect()[0][0]
    if last is None:
        raise ValueError(f"no snapshot of model {model_id!r}")
    rows = snaps.where(F.col("step") == last).collect()
    start = sorted((int(r.cluster_id), [float(v) for v in r.centroid]) for r in rows)
    remaining = max_iter - int(last)
    if remaining <= 0:
        return FitState(centroids=start, counts={}, iterations=int(last), converged=False, done=True)
    on_step = None
    if snapshot_path is not None:
        writer = snapshot_writer(spark, snapshot_path, model_id)

        def on_step(key, step, cents, counts):
            writer(key, int(last) + step, cents, counts)

    state = lloyd(points, {0: start}, remaining, tol, on_step=on_step)[0]
    state.iterations += int(last)
    return state


def resume_fit_from_snapshot_job(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = "line_b_k7",
    max_iter: int = 20,
    out_dir: str | None = None,
) -> DataFrame:
    """Copy the saved snapshots to a snapshot table, resume the stopped fit
    there, and return its final clusters. A further call with the same
    ``out_dir`` resumes from the newest snapshot in it."""
    out = out_dir or tables.scratch_path(spark, "resume_fit")
    snap_path = f"{out}/snapshots"
    # A folder that holds snapshots already is a fit to go on with.
    tables.models(spark, tables_dir).where(F.col("model_id") == model_id).write.mode("ignore").parquet(snap_path)
    points = valid_readings(spark, tables_dir).select("point_id", "features")
    state = resume_fit(spark, points, spark.read.parquet(snap_path), model_id, max_iter, snapshot_path=snap_path)
    if not state.counts:
        # No step ran: report the saved centroids with their member counts.
        a = assign_nearest(points, state.centroids).groupBy("cluster_id").count().collect()
        state.counts = {int(r.cluster_id): int(r["count"]) for r in a}
    return fit_result(spark, state)


def cluster_readings_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = 7,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
    seed: int = 42,
    mode: str = "errorifexists",
) -> DataFrame:
    """The whole table job: quarantine invalid readings, fit, save the model
    and the assignments, snapshot the start and every step, and report purity.
    Assignments are those of the fit's last step, as the model counts them."""
    out = out_dir or tables.scratch_path(spark, "cluster_readings")
    readings = tables.readings(spark, tables_dir)
    rejected = rejected_points(readings)
    rejected.write.mode(mode).parquet(f"{out}/quarantine")
    points = valid_points(readings).select("point_id", "features")
    start = seeded_model(points, k, seed)
    save_snapshot(spark, f"{out}/snapshots", "cluster_readings", 0, start, mode)
    on_step = snapshot_writer(spark, f"{out}/snapshots", "cluster_readings")
    state = fit_kmeans(points, k, max_iter, tol, init=start, on_step=on_step)
    fit_result(spark, state).write.mode(mode).parquet(f"{out}/model")
    assigned = assign_nearest(points, state.assigned_to)
    assigned.select("point_id", "cluster_id", "distance").write.mode(mode).parquet(f"{out}/assignments")
    saved = spark.read.parquet(f"{out}/assignments")
    labeled = attach_labels(saved.join(points, "point_id"), tables.annotations(spark, tables_dir), on_missing="null")
    # A row for each cluster and label, saved so that the readings are joined once.
    ev.label_counts(labeled).write.mode(mode).parquet(f"{out}/label_counts")
    votes = spark.read.schema("cluster_id int, label string, n bigint").parquet(f"{out}/label_counts")
    acc = ev.clustering_accuracy(ev.majority_labels(labeled, counts=votes.where(F.col("label").isNotNull())))
    counts = votes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_points"),
        F.coalesce(F.sum(F.when(F.col("label").isNull(), F.col("n"))), F.lit(0)).alias("unlabeled"),
    )
    n_invalid = spark.read.parquet(f"{out}/quarantine").agg(F.count(F.lit(1)).alias("n_invalid"))
    return counts.crossJoin(n_invalid).crossJoin(acc).select(
        "n_points",
        "n_invalid",
        F.lit(state.iterations).cast("int").alias("iterations"),
        F.lit(state.converged).alias("converged"),
        F.col("total").alias("labeled"),
        "unlabeled",
        "misclassified",
        "accuracy",
    )


def cluster_label_classifier_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = 7,
    seed: int = 42,
    max_iter: int = 20,
) -> DataFrame:
    """Nearest-centroid classifier: k-means on the training rows, each cluster
    labelled by majority vote, test rows labelled by their nearest cluster."""
    pts = valid_readings(spark, tables_dir).select("point_id", "features")
    # Saved, since the fit, the votes and the test all read the labelled readings.
    path = tables.scratch_path(spark, "labelled_readings")
    attach_labels(pts, tables.annotations(spark, tables_dir)).select("point_id", "features", "label").write.parquet(path)
    labeled = spark.read.parquet(path)
    is_test = (F.col("point_id") % 5) == 0
    train = labeled.where(~is_test)
    test = labeled.where(is_test)
    state = fit_kmeans(train, k, max_iter, DEFAULT_TOL, seed)
    majority = ev.majority_labels(assign_nearest(train, state.centroids))
    cluster_labels = F.broadcast(majority.select("cluster_id", "cluster_label"))
    predicted = assign_nearest(test, state.centroids).join(cluster_labels, "cluster_id", "left")
    commonest = F.min(F.struct((-F.col("count")).alias("neg"), "label"))
    top = train.groupBy("label").count().agg(commonest.alias("b")).select(F.col("b.label").alias("top_label"))
    train_rows = train.agg(F.count(F.lit(1)).alias("train_rows"))
    scored = predicted.crossJoin(top).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.when(F.col("label") == F.col("top_label"), 1.0).otherwise(0.0)).alias("baseline"),
        F.avg(F.when(F.col("label") == F.col("cluster_label"), 1.0).otherwise(0.0)).alias("accuracy"),
    )
    return train_rows.crossJoin(scored).select("train_rows", "test_rows", "baseline", "accuracy")


def _fit_and_vote(spark: SparkSession, points: DataFrame, state: FitState, with_centroid: bool) -> DataFrame:
    assigned = assign_nearest(points, state.assigned_to)
    majority = ev.majority_labels(assigned.where(F.col("label").isNotNull()))
    result = fit_result(spark, state).join(majority.select("cluster_id", "cluster_label", "votes"), "cluster_id", "left")
    votes = F.coalesce("votes", F.lit(0)).cast("long").alias("votes")
    cols = ["cluster_id"] + (["centroid"] if with_centroid else []) + ["n", "cluster_label", votes, "iterations", "converged"]
    return result.select(*cols)


def cluster_embeddings_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    seed: int = 42,
    max_iter: int = 100,
) -> DataFrame:
    emb = tables.table(spark, tables_dir, "embeddings")
    points = emb.select(
        F.col("vec_id").alias("point_id"),
        F.col("embedding").cast("array<double>").alias("features"),
        F.col("label").cast("string").alias("label"),
    )
    state = fit_kmeans(points, k, max_iter, DEFAULT_TOL, seed)
    return _fit_and_vote(spark, points, state, with_centroid=False)


def cluster_event_slots_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = 5,
    seed: int = 42,
    max_iter: int = 50,
) -> DataFrame:
    ev_df = tables.table(spark, tables_dir, "events").where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    points = ev_df.select(
        F.col("event_id").alias("point_id"),
        F.array(F.hour("ts").cast("double"), F.pmod(F.col("user_id"), F.lit(24)).cast("double")).alias("features"),
        F.col("event_type").alias("label"),
    )
    state = fit_kmeans(points, k, max_iter, DEFAULT_TOL, seed)
    return _fit_and_vote(spark, points, state, with_centroid=True).select(
        "cluster_id", "centroid", "n", "cluster_label", "votes", "iterations", "converged"
    )


LINEITEM_START: Model = [
    (0, [10.0, 15000.0, 0.02, 0.02]),
    (1, [25.0, 35000.0, 0.05, 0.04]),
    (2, [45.0, 65000.0, 0.08, 0.06]),
]


def cluster_lineitem_lines_job(spark: SparkSession, tables_dir: str, max_iter: int = 50) -> DataFrame:
    """Cluster order lines by quantity, price, discount and tax from fixed
    starting centroids; each cluster takes its commonest return flag."""
    cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    li = tables.table(spark, tables_dir, "lineitem").where(" AND ".join(f"{c} IS NOT NULL" for c in cols))
    points = li.select(F.array(*[F.col(c).cast("double") for c in cols]).alias("features"), F.col("l_returnflag").alias("label"))
    state = fit_kmeans(points, len(LINEITEM_START), max_iter, DEFAULT_TOL, init=LINEITEM_START)
    return _fit_and_vote(spark, points, state, with_centroid=True).select(
        "cluster_id", "centroid", "n", "iterations", "converged", "cluster_label", "votes"
    )


SAMPLED_CENTROIDS_SQL = with_ctes(VALID_READINGS) + """SELECT cluster_id, point_id, centroid FROM (
  SELECT (row_number() OVER (ORDER BY md5('42:' || point_id::VARCHAR), point_id) - 1)::INT AS cluster_id,
         point_id, features AS centroid FROM valid)
WHERE cluster_id < 7"""
