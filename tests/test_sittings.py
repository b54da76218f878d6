"""Fits in several sittings, saved memberships, and the registry of deployed models."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from centroidal.plans import fitlog, fitting, refresh, scoring


def _steps(history) -> dict:
    return {(r.step, r.cluster_id): (r.n, tuple(r.centroid)) for r in history.collect()}


def test_sittings_equal_one_fit(spark, sf001, scratch):
    history = fitlog.fit_with_restarts_job(spark, sf001, f"{scratch}/log", steps=3)
    got, rows = _steps(history), history.count()
    assert rows == len(got) and {s for s, _ in got} == set(range(max(got)[0] + 1))
    assert all((n is None) == (s == 0) for (s, _), (n, _) in got.items())
    once = _steps(fitlog.fit_with_restarts_job(spark, sf001, f"{scratch}/once", steps=None))
    assert got.keys() == once.keys()
    for key, (n, centroid) in got.items():
        assert n == once[key][0] and np.allclose(centroid, once[key][1], rtol=1e-9)
    fit = fitting.fit_kmeans_job(spark, sf001).collect()
    assert fit[0].iterations == max(got)[0]
    for r in fit:
        assert got[r.iterations, r.cluster_id][0] == r.n and np.allclose(got[r.iterations, r.cluster_id][1], r.centroid, rtol=1e-9)
    assert fitlog.fit_with_restarts_job(spark, sf001, f"{scratch}/log").count() == rows


def test_sittings_end_with_a_converged_step(spark, scratch):
    points = spark.createDataFrame([(i, [float(v)]) for i, v in enumerate([0, 1, 2, 50, 51, 52])], "point_id long, features array<double>")
    while not fitlog.fit_sitting(points, scratch + "/log", 1, k=2):
        pass
    steps = _steps(fitlog.fit_history(spark, scratch + "/log"))
    assert fitlog.fit_sitting(points, scratch + "/log", 1, k=2)
    assert _steps(fitlog.fit_history(spark, scratch + "/log")) == steps
    assert {c for (s, _), (_, c) in steps.items() if s == max(steps)[0]} == {(1.0,), (51.0,)}


@pytest.mark.parametrize("max_iter", [2, 20])
def test_saved_members_average_to_their_centroids(spark, sf001, scratch, max_iter):
    fit = {r.cluster_id: r for r in fitting.fit_kmeans_job(spark, sf001, max_iter=max_iter).collect()}
    saved = fitting.fit_assignments_job(spark, sf001, f"{scratch}/a", max_iter=max_iter)
    assert saved.columns == ["point_id", "cluster_id", "distance"]
    features = scoring.valid_readings(spark, sf001).select("point_id", "features")
    members: dict = {}
    for r in saved.join(features, "point_id").collect():
        members.setdefault(r.cluster_id, []).append(r.features)
    assert {c: len(m) for c, m in members.items()} == {c: r.n for c, r in fit.items()}
    for c, rows in members.items():
        assert np.allclose(np.mean(rows, axis=0), fit[c].centroid, rtol=1e-9)


def _readings(spark, old, new):
    # Made-up readings for the test: older ones to refit on, and the newest week.
    rows = [([x] * 8, dt.datetime(2026, 3, 1)) for x in old] + [([x] * 8, dt.datetime(2026, 3, 20)) for x in new]
    return spark.createDataFrame(rows, "features array<double>, ingested_at timestamp")


def test_only_a_better_model_is_deployed(spark, scratch):
    start = [(0, [0.0] * 8), (1, [10.0] * 8)]
    refresh.deploy(spark, scratch + "/r", "m", start, 4, None)
    worse = refresh.refresh_model(_readings(spark, [3.0, 12.0], [0.0, 10.0]), scratch + "/r", "m").first()
    assert (worse.train_rows, worse.test_rows, worse.old_sse, worse.promoted) == (2, 2, 0.0, False)
    assert refresh.deployed(spark, scratch + "/r") == (start, 4, 0)
    better = refresh.refresh_model(_readings(spark, [3.0, 12.0], [3.0, 12.0]), scratch + "/r", "m").first()
    assert (better.iterations, better.converged, better.new_sse, better.promoted) == (2, True, 0.0, True)
    assert refresh.deployed(spark, scratch + "/r") == ([(0, [3.0] * 8), (1, [12.0] * 8)], 6, 1)
    with pytest.raises(RuntimeError, match="meantime"):
        refresh.deploy(spark, scratch + "/r", "m", start, 9, 0)
    with pytest.raises(ValueError, match="refit"):
        refresh.refresh_model(_readings(spark, [], [1.0]), scratch + "/r", "m")


def test_refresh_over_the_tables(spark, sf001, scratch):
    row = refresh.refresh_model_job(spark, sf001, scratch + "/r").first()
    assert row.train_rows + row.test_rows == scoring.valid_readings(spark, sf001).count()
    assert row.promoted == (row.new_sse < row.old_sse)
    assert refresh.deployed(spark, scratch + "/r")[2] == int(row.promoted)
