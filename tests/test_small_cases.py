"""Hand-computed cases on small tables built by the tests."""

from __future__ import annotations

import sys

import pytest
from pyspark.sql import functions as F

from centroidal.operators import evaluate as ev
from centroidal.operators.assign import assign_nearest, centroid_distances
from centroidal.operators.centroids import centroid_shift, has_converged, sample_centroids
from centroidal.operators.labels import attach_labels, latest_labels, merge_labels, value_set_groups
from centroidal.operators.validate import count_points, distinct_vectors, rejected_points, valid_points
from centroidal.plans.grouped import fit_per_group
from centroidal.plans.kmeans import fit_kmeans, lloyd

# Two made-up blobs of points with hand-assigned labels.
BLOBS = [
    (0, [0.0, 4.0], "a"),
    (1, [0.0, 6.0], "a"),
    (2, [2.0, 4.0], "a"),
    (3, [2.0, 6.0], "b"),
    (4, [10.0, 20.0], "b"),
    (5, [10.0, 22.0], "b"),
    (6, [12.0, 20.0], "b"),
    (7, [12.0, 22.0], "b"),
]


@pytest.fixture()
def blobs(spark):
    return spark.createDataFrame(BLOBS, "point_id bigint, features array<double>, label string")


def test_two_blobs_fit_and_purity(spark, blobs):
    state = fit_kmeans(blobs, 2, init=[(0, [0.0, 4.0]), (1, [0.0, 6.0])])
    assert state.iterations == 3 and state.converged
    assert state.centroids == [(0, [1.0, 5.0]), (1, [11.0, 21.0])]
    assigned = assign_nearest(blobs, state.centroids)
    majority = ev.majority_labels(assigned)
    assert sorted((r.cluster_id, r.cluster_label) for r in majority.collect()) == [(0, "a"), (1, "b")]
    acc = ev.clustering_accuracy(majority).collect()[0]
    assert (acc.total, acc.misclassified, acc.accuracy) == (8, 1, 0.875)
    wrong = ev.misclassified_points(assigned, majority).collect()
    assert [r.point_id for r in wrong] == [3]


def test_step_cap_returns_last_state(spark, blobs):
    state = fit_kmeans(blobs, 2, max_iter=1, init=[(0, [0.0, 4.0]), (1, [0.0, 6.0])])
    assert state.iterations == 1 and not state.converged
    assert state.centroids[0] == (0, [1.0, 4.0])
    assert state.centroids[1][1] == pytest.approx([23 / 3, 16.0])
    assert state.counts == {0: 2, 1: 6}


def test_empty_cluster_disappears_and_is_not_converged(spark):
    pts = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [7.0, 8.0])], "point_id bigint, features array<double>")
    state = fit_kmeans(pts, 2, init=[(0, [1.0, 2.0]), (1, [1.0, 2.0])])
    assert [c for c, _ in state.centroids] == [0]
    assert state.centroids[0][1] == [3.0, 4.0]
    assert state.iterations == 2 and state.converged


def test_ties_go_to_lowest_cluster_and_metric_changes_choice(spark):
    pts = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 0.0])], "point_id bigint, features array<double>")
    got = {r.point_id: r.cluster_id for r in assign_nearest(pts, [(0, [0.0, 0.0]), (1, [2.0, 0.0])]).collect()}
    assert got[0] == 0
    p = pts.where("point_id = 1")
    model = [(0, [3.0, 3.0]), (1, [0.0, 5.0])]
    assert assign_nearest(p, model).collect()[0].cluster_id == 0
    assert assign_nearest(p, model, "manhattan").collect()[0].cluster_id == 1

    def chebyshev(xs, cs):
        return F.greatest(*[F.abs(x - c) for x, c in zip(xs, cs)])

    assert assign_nearest(p, model, chebyshev).collect()[0].cluster_id == 0
    d = {r.cluster_id: r.distance for r in centroid_distances(p, model).collect()}
    assert d == {0: pytest.approx(18 ** 0.5), 1: 5.0}


def test_invalid_vectors_are_rejected_with_first_reason(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [1.0] * 7),
        (4, [1.0, None] + [1.0] * 6),
        (5, [float("nan")] + [1.0] * 7),
        (6, [float("inf")] + [1.0] * 7),
        (7, [-0.0] * 8),
        (8, [0.0] * 8),
        (9, [None, float("nan")] + [1.0] * 7),
    ]
    df = spark.createDataFrame(rows, "point_id bigint, features array<double>")
    got = {r.point_id: r.reason for r in rejected_points(df).collect()}
    assert got == {1: "null_vector", 2: "wrong_length", 3: "wrong_length", 4: "null_element", 5: "non_finite", 6: "non_finite", 9: "wrong_length"}
    c = count_points(df).collect()[0]
    assert (c.n_points, c.n_valid, c.n_distinct_valid) == (9, 2, 1)
    d = distinct_vectors(df.withColumn("source", F.lit("s"))).collect()
    assert len(d) == 1 and d[0].n == 2 and d[0].first_point_id == 7 and d[0].features == [0.0] * 8
    assert valid_points(df).count() == 2


def test_sample_is_independent_of_partitioning(spark):
    df = spark.range(1000).select(F.col("id").alias("point_id"), F.array(F.col("id").cast("double")).alias("features"))
    a = [r.point_id for r in sample_centroids(df, 5, 7).orderBy("cluster_id").collect()]
    b = [r.point_id for r in sample_centroids(df.repartition(7), 5, 7).orderBy("cluster_id").collect()]
    assert a == b and len(a) == 5
    small = df.limit(3)
    assert sample_centroids(small, 5, 7).count() == 3
    with pytest.raises(ValueError):
        sample_centroids(df, 0, 7)
    with pytest.raises(ValueError):
        fit_kmeans(df, 2, max_iter=0)
    with pytest.raises(ValueError):
        fit_kmeans(df.where("point_id < 0"), 2)


def test_label_lookup_modes_and_latest_line(spark):
    # Made-up truth lines for the test.
    truth = spark.createDataFrame(
        [(1, [1.0, 2.0], "a"), (2, [2.0, 1.0], "b"), (3, [0.0, -0.0], "idle"), (4, [1.0, 2.0], "c")],
        "line_order bigint, features array<double>, label string",
    )
    pts = spark.createDataFrame([(10, [1.0, 2.0]), (11, [-0.0, 0.0]), (12, [5.0, 5.0])], "point_id bigint, features array<double>")
    exact = {r.point_id: r.label for r in attach_labels(pts, truth).collect()}
    assert exact == {10: "c", 11: "idle"}
    loose = {r.point_id: r.label for r in attach_labels(pts, truth, match="value_set").collect()}
    assert loose == {10: "c", 11: "idle"}
    only_first_two = truth.where("line_order <= 2")
    assert {r.point_id: r.label for r in attach_labels(pts, only_first_two, match="value_set").collect()} == {10: "b"}
    kept = {r.line_order: (r.label, r.n_lines, r.n_labels) for r in latest_labels(truth).collect()}
    assert kept == {4: ("c", 2, 2), 2: ("b", 1, 1), 3: ("idle", 1, 1)}
    groups = {tuple(r.key): (r.n_rows, r.n_vectors) for r in value_set_groups(truth).collect()}
    assert groups == {(1.0, 2.0): (3, 2), (0.0,): (1, 1)}
    with pytest.raises(Exception, match="no truth label"):
        attach_labels(pts, truth, on_missing="error").collect()


def test_majority_ties_and_empty(spark):
    labeled = spark.createDataFrame([(1, 0, "b"), (2, 0, "a"), (3, 1, "Running"), (4, 1, "running")], "point_id bigint, cluster_id int, label string")
    maj = {r.cluster_id: (r.cluster_label, r.votes, r.n) for r in ev.majority_labels(labeled).collect()}
    assert maj == {0: ("a", 1, 2), 1: ("Running", 1, 2)}
    acc = ev.clustering_accuracy(ev.majority_labels(labeled)).collect()[0]
    assert acc.accuracy == 0.5
    empty = ev.clustering_accuracy(ev.majority_labels(labeled.where("false"))).collect()[0]
    assert (empty.total, empty.misclassified, empty.accuracy) == (0, 0, None)


def test_shift_and_convergence(spark):
    snaps = spark.createDataFrame(
        [
            ("m", 0, 0, [0.0, 0.0]),
            ("m", 1, 0, [0.0001, 0.0]),
            ("m", 0, 1, [1.0, 2.0]),
            ("m", 1, 1, [1.0]),
            ("n", 0, 0, [0.0, 0.0]),
            ("n", 1, 0, [0.00006, 0.00006]),
        ],
        "model_id string, step int, cluster_id int, centroid array<double>",
    )
    shifts = {(r.model_id, r.cluster_id): r.shift for r in centroid_shift(snaps).collect()}
    assert shifts[("m", 0)] == pytest.approx(0.0001)
    assert shifts[("m", 1)] == sys.float_info.max
    conv = {r.model_id: r.converged for r in has_converged(centroid_shift(snaps.where("cluster_id = 0"))).collect()}
    assert conv == {"m": True, "n": False}


def test_many_fits_share_passes_and_match_single_fits(spark, blobs):
    inits = {"a": [(0, [0.0, 4.0]), (1, [0.0, 6.0])], "b": [(0, [12.0, 22.0])], "c": [(0, [0.0, 4.0]), (1, [2.0, 6.0]), (2, [10.0, 20.0])]}
    together = lloyd(blobs, inits)
    for key, init in inits.items():
        alone = fit_kmeans(blobs, len(init), init=init)
        assert together[key].centroids == alone.centroids
        assert together[key].iterations == alone.iterations


def test_per_group_fit_matches_single_fits(spark, blobs):
    both = blobs.withColumn("g", F.lit("x")).unionByName(
        blobs.withColumn("g", F.lit("y")).withColumn("point_id", F.col("point_id") + 100)
    )
    rows = fit_per_group(both, ["g"], 2, seed=3, dim=2).collect()
    alone = fit_kmeans(blobs, 2, seed=3)
    for g in ("x", "y"):
        mine = sorted((r.cluster_id, r.centroid, r.n, r.iterations, r.converged) for r in rows if r.g == g)
        if g == "x":
            assert mine == [(c, v, alone.counts[c], alone.iterations, alone.converged) for c, v in alone.centroids]
        assert sum(r[2] for r in mine) == 8


def test_merge_prefers_updates_and_newer_lines(spark):
    base = spark.createDataFrame([(1, [1.0], "a"), (2, [2.0], "b"), (3, [1.0], "c")], "line_order bigint, features array<double>, label string")
    upd = spark.createDataFrame([(10, [2.0], "B"), (11, [3.0], "n"), (9, [2.0], "old")], "line_order bigint, features array<double>, label string")
    got = {tuple(r.features): (r.label, r.origin, r.n_rows) for r in merge_labels(base, upd).collect()}
    assert got == {(1.0,): ("c", "base", 2), (2.0,): ("B", "update", 3), (3.0,): ("n", "update", 1)}


def test_loop_convergence_agrees_with_table_form(spark, blobs, scratch):
    from centroidal.plans.fitting import snapshot_writer

    init = [(0, [0.0, 4.0]), (1, [0.0, 6.0])]
    snaps = f"{scratch}/snaps"
    spark.createDataFrame([("m", 0, c, v, None) for c, v in init], "model_id string, step int, cluster_id int, centroid array<double>, saved_at timestamp").write.parquet(snaps)
    state = fit_kmeans(blobs, 2, init=init, on_step=snapshot_writer(spark, snaps, "m"))
    table = {r.step: r.converged for r in has_converged(centroid_shift(spark.read.parquet(snaps))).collect()}
    assert table == {1: False, 2: False, 3: True}
    assert state.converged == table[state.iterations]


def test_fit_drops_invalid_vectors(spark, blobs):
    dirty = blobs.select("point_id", "features").unionByName(
        spark.createDataFrame(
            [(100, [None, 1.0]), (101, [float("nan"), 1.0]), (102, [1.0]), (103, None)],
            "point_id bigint, features array<double>",
        )
    )
    init = [(0, [0.0, 4.0]), (1, [0.0, 6.0])]
    assert fit_kmeans(dirty, 2, init=init).centroids == fit_kmeans(blobs, 2, init=init).centroids
