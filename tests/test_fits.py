"""Fits on the readings against the NumPy Lloyd loop, and the documented
embeddings fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.plans import fitting
from centroidal.plans.scoring import valid_readings
from tests.lloyd_numpy import lloyd, seed_order, sse


@pytest.fixture(scope="module")
def points(spark, sf001):
    rows = valid_readings(spark, sf001).select("point_id", "source", "features").orderBy("point_id").collect()
    ids = np.array([r.point_id for r in rows])
    x = np.array([r.features for r in rows], dtype=float)
    sources = [r.source for r in rows]
    return ids, x, sources


def _start(ids, x, k, seed):
    return {cid: x[pos] for cid, pos in enumerate(seed_order(ids, seed, k))}


def _check(result_rows, cents, counts, it, conv):
    got = {r.cluster_id: r for r in result_rows}
    assert sorted(got) == sorted(cents)
    for cid, c in cents.items():
        assert np.allclose(got[cid].centroid, c, rtol=1e-9, atol=1e-9)
        assert got[cid].n == counts[cid]
        assert got[cid].iterations == it
        assert got[cid].converged == conv


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_fit_kmeans_matches_numpy(spark, sf001, points, metric):
    ids, x, _ = points
    cents, counts, it, conv = lloyd(x, _start(ids, x, 7, 42), 20, 1e-4, metric)
    rows = fitting.fit_kmeans_job(spark, sf001, metric=metric).collect()
    _check(rows, cents, counts, it, conv)
    assert sum(r.n for r in rows) == len(x)


def test_elbow_sweep_matches_numpy(spark, sf001, points):
    ids, x, _ = points
    rows = {r.k: r for r in fitting.elbow_sweep_job(spark, sf001).collect()}
    assert sorted(rows) == list(range(2, 11))
    for k in (2, 5, 10):
        cents, _, it, conv = lloyd(x, _start(ids, x, k, 42), 20, 1e-4)
        assert rows[k].iterations == it and rows[k].converged == conv and rows[k].clusters == len(cents)
        assert rows[k].sse == pytest.approx(sse(x, cents), rel=1e-9)


def test_best_of_seeds_matches_numpy(spark, sf001, points):
    ids, x, _ = points
    rows = {r.seed: r for r in fitting.best_of_seeds_job(spark, sf001).collect()}
    want = {}
    for s in range(1, 6):
        cents, _, it, conv = lloyd(x, _start(ids, x, 7, s), 20, 1e-4)
        want[s] = sse(x, cents)
        assert rows[s].iterations == it and rows[s].converged == conv
        assert rows[s].sse == pytest.approx(want[s], rel=1e-9)
    assert [s for s, r in rows.items() if r.best] == [min(want, key=lambda s: (want[s], s))]


def test_fit_per_source_matches_numpy(spark, sf001, points):
    ids, x, sources = points
    rows = fitting.fit_per_source_job(spark, sf001).collect()
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    src = np.array([s if s is not None else "\0none" for s in sources], dtype=object)
    names = sorted({s for s in sources if s is not None})
    assert sorted(by_source) == names
    for name in names[:40] + names[-10:]:
        mask = src == name
        cents, counts, it, conv = lloyd(x[mask], _start(ids[mask], x[mask], 3, 42), 20, 1e-4)
        _check(by_source[name], cents, counts, it, conv)


def test_resume_fit_continues_saved_fit(spark, sf001, points, scratch):
    _, x, _ = points
    models = spark.read.parquet(f"{sf001}/models.parquet").where(F.col("model_id") == "line_b_k7")
    last = models.agg(F.max("step")).collect()[0][0]
    start = {r.cluster_id: np.array(r.centroid) for r in models.where(F.col("step") == last).dropDuplicates(["cluster_id"]).collect()}
    cents, counts, it, conv = lloyd(x, start, 20 - last, 1e-4)
    rows = fitting.resume_fit_from_snapshot_job(spark, sf001, out_dir=scratch).collect()
    _check(rows, cents, counts, it + last, conv)
    saved = spark.read.parquet(f"{scratch}/snapshots").where(F.col("step") > last)
    assert saved.select("step").distinct().count() == it


def test_cluster_embeddings_documented_sizes(spark, data_root):
    rows = sorted(fitting.cluster_embeddings_job(spark, f"{data_root}/sf0.01").collect())
    assert [r.n for r in rows] == [45, 56, 65, 48, 52, 49, 49, 40, 43, 53]
    assert rows[0].iterations == 9 and rows[0].converged


def test_sample_centroids_seeds(spark, data_root):
    emb = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").select(
        F.col("vec_id").alias("point_id"), F.col("embedding").cast("array<double>").alias("features")
    )
    from centroidal.operators.centroids import sample_centroids

    drawn = [r.point_id for r in sample_centroids(emb, 10, 42).orderBy("cluster_id").collect()]
    assert drawn == [47, 19, 139, 213, 140, 57, 156, 420, 162, 8]
    assert [r.point_id for r in sample_centroids(emb.repartition(7), 10, 42).orderBy("cluster_id").collect()] == drawn


def test_lineitem_fit_matches_numpy(spark, sf001):
    li = spark.read.parquet(f"{sf001}/lineitem.parquet").select("l_quantity", "l_extendedprice", "l_discount", "l_tax").dropna().collect()
    x = np.array([list(r) for r in li], dtype=float)
    start = {cid: np.array(c) for cid, c in fitting.LINEITEM_START}
    cents, counts, it, conv = lloyd(x, start, 50, 1e-4)
    rows = fitting.cluster_lineitem_lines_job(spark, sf001).collect()
    _check(rows, cents, counts, it, conv)


def test_weighted_fit_equals_row_fit(spark, sf001):
    rows = {r.cluster_id: r for r in fitting.fit_kmeans_job(spark, sf001).collect()}
    weighted = {r.cluster_id: r for r in fitting.fit_kmeans_weighted_job(spark, sf001).collect()}
    assert sorted(rows) == sorted(weighted)
    for cid, r in rows.items():
        w = weighted[cid]
        assert (w.n, w.iterations, w.converged) == (r.n, r.iterations, r.converged)
        assert np.allclose(w.centroid, r.centroid, rtol=1e-9)
