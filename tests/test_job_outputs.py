"""Jobs that write tables: reruns, restarts and refusals to overwrite."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from centroidal.plans import fitting, scoring


def test_scoring_upsert_keeps_one_row_per_reading(spark, sf001, scratch):
    first = scoring.score_readings_with_model_job(spark, sf001, out_dir=scratch)
    n = first.count()
    second = scoring.score_readings_with_model_job(spark, sf001, out_dir=scratch)
    assert second.count() == n == second.select("point_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 53


def test_second_resume_continues_from_newest_snapshot(spark, sf001, scratch):
    first = {r.cluster_id: r for r in fitting.resume_fit_from_snapshot_job(spark, sf001, out_dir=scratch).collect()}
    steps = spark.read.parquet(f"{scratch}/snapshots").agg(F.max("step")).collect()[0][0]
    it = next(iter(first.values())).iterations
    assert steps == it
    points = scoring.valid_readings(spark, sf001).select("point_id", "features")
    state = fitting.resume_fit(
        spark, points, spark.read.parquet(f"{scratch}/snapshots"), "line_b_k7", snapshot_path=f"{scratch}/snapshots"
    )
    if next(iter(first.values())).converged:
        assert state.iterations == it + 1 and state.converged
    saved_last = spark.read.parquet(f"{sf001}/models.parquet").where("model_id = 'line_b_k7'").agg(F.max("step")).collect()[0][0]
    new_steps = spark.read.parquet(f"{scratch}/snapshots").where(F.col("step") > saved_last).groupBy("step").count()
    assert {r["count"] for r in new_steps.collect()} == {7}
    assert new_steps.count() == state.iterations - saved_last


def test_table_job_writes_and_refuses_existing_outputs(spark, sf001, scratch):
    row = fitting.cluster_readings_job(spark, sf001, out_dir=scratch).collect()[0]
    assert row.n_points + row.n_invalid == 13000 and row.labeled + row.unlabeled == row.n_points
    model = spark.read.parquet(f"{scratch}/model").collect()
    assert len(model) == 7 and sum(r.n for r in model) == row.n_points
    members = spark.read.parquet(f"{scratch}/assignments").groupBy("cluster_id").count().collect()
    assert {r.cluster_id: r["count"] for r in members} == {r.cluster_id: r.n for r in model}
    steps = spark.read.parquet(f"{scratch}/snapshots").select("step").distinct().collect()
    assert {r.step for r in steps} == set(range(row.iterations + 1))
    with pytest.raises(Exception):
        fitting.cluster_readings_job(spark, sf001, out_dir=scratch)
    fitting.cluster_readings_job(spark, sf001, out_dir=scratch, k=5, max_iter=2, mode="overwrite")
    assert spark.read.parquet(f"{scratch}/snapshots").count() == 3 * 5


@pytest.mark.parametrize("job", [fitting.cluster_readings_job, fitting.cluster_label_classifier_job])
def test_readings_meet_their_labels_once(spark, sf001, job):
    """The report comes from a saved table, not from joining the readings again."""
    assert not [f for f in job(spark, sf001).inputFiles() if "annotations" in f]


def test_seeds_are_drawn_from_finite_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, None), (1, []), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, [1.0, 2.0])]
    points = spark.createDataFrame(rows, "point_id long, features array<double>")
    assert fitting.seeded_model(points, 6, 42) == [(0, [1.0, 2.0])]
