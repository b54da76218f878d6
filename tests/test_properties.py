"""Properties of fits and scores on random and given data."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from centroidal.functions.numbers import format_double
from centroidal.operators import evaluate as ev
from centroidal.operators.assign import assign_nearest
from centroidal.plans.kmeans import fit_kmeans, lloyd, sse_per_run


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=200))
def test_printed_doubles_read_back_exactly(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    back = df.select("v", format_double("v").cast("double").alias("b")).collect()
    assert all(r.b == r.v and math.copysign(1, r.b) == math.copysign(1, r.v) for r in back)


def _points(spark, seed: int, n: int = 400):
    # Made-up blobs of 3-dimensional points with a made-up two-valued label.
    rnd = np.random.default_rng(seed)
    centers = rnd.uniform(-50, 50, size=(4, 3))
    x = centers[rnd.integers(0, 4, n)] + rnd.normal(0, 4, size=(n, 3))
    rows = [(i, [float(v) for v in x[i]], f"l{int(x[i][0] > 0)}") for i in range(n)]
    return spark.createDataFrame(rows, "point_id bigint, features array<double>, label string")


def test_squared_error_never_rises(spark):
    pts = _points(spark, 1)
    history = []
    fit_kmeans(pts, 5, max_iter=15, seed=3, on_step=lambda key, step, cents, counts: history.append(cents))
    start = fit_kmeans(pts, 5, max_iter=1, seed=3)
    assert history[0] == start.centroids
    sse = sse_per_run(pts, {i: m for i, m in enumerate(history)}, 3)
    values = [sse[i] for i in range(len(history))]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(values, values[1:]))


def test_sizes_sum_and_purity_bound(spark):
    pts = _points(spark, 2)
    state = fit_kmeans(pts, 4, seed=5)
    assert sum(state.counts.values()) == 400
    assigned = assign_nearest(pts, state.centroids)
    acc = ev.clustering_accuracy(ev.majority_labels(assigned)).collect()[0].accuracy
    top = pts.groupBy("label").count().agg(F.max("count")).collect()[0][0] / 400
    assert acc >= top


def test_partitioning_does_not_change_the_fit(spark):
    pts = _points(spark, 3)
    a = fit_kmeans(pts, 4, seed=9)
    b = fit_kmeans(pts.repartition(7), 4, seed=9)
    assert a.iterations == b.iterations and a.counts == b.counts
    for (ca, va), (cb, vb) in zip(a.centroids, b.centroids):
        assert ca == cb and np.allclose(va, vb, rtol=1e-12)
    both = lloyd(pts, {"a": a.centroids}, max_iter=1)
    assert both["a"].converged


def test_same_partition_as_spark_ml_on_separated_blobs(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # Made-up, well-separated blobs: any sound k-means finds the same groups.
    rnd = np.random.default_rng(11)
    centers = np.array([[0, 0, 0], [100, 0, 0], [0, 100, 0], [0, 0, 100]], dtype=float)
    which = rnd.integers(0, 4, 300)
    x = centers[which] + rnd.normal(0, 1, size=(300, 3))
    pts = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(300)], "point_id bigint, features array<double>")
    init = [(j, [float(v) for v in x[int(np.argmax(which == j))]]) for j in range(4)]
    mine = assign_nearest(pts, fit_kmeans(pts, 4, init=init).centroids)
    model = KMeans(k=4, seed=1, featuresCol="v").fit(pts.withColumn("v", array_to_vector("features")))
    theirs = model.transform(pts.withColumn("v", array_to_vector("features")))

    def groups(df, col):
        out: dict = {}
        for r in df.select("point_id", col).collect():
            out.setdefault(r[col], set()).add(r.point_id)
        return {frozenset(g) for g in out.values()}

    assert groups(mine, "cluster_id") == groups(theirs, "prediction")
