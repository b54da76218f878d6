"""Fits on scaled channels against the NumPy loop, in any unit."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators.labels import attach_labels
from centroidal.plans import scaling
from centroidal.plans.scoring import valid_readings
from centroidal.sources import tables
from tests.lloyd_numpy import distances, lloyd, seed_order


def test_scaled_fit_matches_numpy(spark, sf001, tmp_path):
    out = f"{tmp_path}/fit"
    rows = {r.cluster_id: r for r in scaling.cluster_scaled_readings_job(spark, sf001, out).collect()}

    readings = valid_readings(spark, sf001).select("point_id", "features")
    points = readings.orderBy("point_id").collect()
    ids, x = np.array([r.point_id for r in points]), np.array([r.features for r in points])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    start = {c: z[at] for c, at in enumerate(seed_order(ids, 42, 7))}
    cents, counts, steps, converged = lloyd(z, start)
    before = lloyd(z, start, steps - 1)[0] if steps > 1 else start
    order = sorted(before)
    own = np.array(order)[distances(z, np.stack([before[c] for c in order]), "euclidean").argmin(axis=1)]
    labels = {r.point_id: r.label for r in attach_labels(readings, tables.annotations(spark, sf001)).collect()}
    assert sorted(rows) == sorted(cents)
    for c, row in rows.items():
        assert (row.n, row.iterations, row.converged) == (counts[c], steps, converged)
        assert np.allclose(row.centroid, x[own == c].mean(axis=0), rtol=1e-8, atol=1e-8)
        votes = Counter(labels[i] for i in ids[own == c].tolist() if i in labels)
        top = min(votes.items(), key=lambda v: (-v[1], v[0]), default=(None, 0))
        assert (row.labeled, row.cluster_label, row.votes) == (votes.total(), *top)

    scale, model = scaling.saved_scaled_model(spark.read.parquet(f"{out}/model"))
    again = scaling.assign_scaled(readings, scale, model).orderBy("point_id").collect()
    near = distances(z, np.stack([cents[c] for c in sorted(cents)]), "euclidean").min(axis=1)
    assert np.allclose([r.distance for r in again], near)
    assert spark.read.parquet(f"{out}/quarantine").count() == tables.readings(spark, sf001).count() - len(x)


def test_constant_channels_and_units(spark):
    rows = [(i, [float(i), 5.0, float(i % 2)]) for i in range(6)]
    points = spark.createDataFrame(rows, "point_id long, features array<double>")
    scale = scaling.channel_scale(points, 3)
    assert scale.means[1] == 5.0 and scale.deviations[1] == 0.0
    values = [r[0] for r in points.orderBy("point_id").select(scale.scaled()).collect()]
    assert {v[1] for v in values} == {0.0}
    assert scale.unscaled(values[3]) == pytest.approx(rows[3][1])
    other = points.withColumn("features", F.transform("features", lambda v: v * 1000))
    same = [r[0] for r in other.orderBy("point_id").select(scaling.channel_scale(other, 3).scaled()).collect()]
    assert np.allclose(same, values)
    with pytest.raises(ValueError, match="no valid point"):
        scaling.channel_scale(points.limit(0), 3)
