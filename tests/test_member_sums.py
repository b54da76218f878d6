"""Sums of cluster members, taken over batches of points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from centroidal.operators.member_sums import member_sums


@pytest.mark.parametrize("metric", ["euclidean", "squared_euclidean", "manhattan"])
def test_many_models_are_summed_in_one_pass(metric):
    rng = np.random.default_rng(3)
    points, weight = rng.integers(-3, 4, (9000, 3)).astype(float), rng.integers(0, 4, 9000).astype(float)
    # Made-up models of 1 to 12 centroids; whole coordinates give many equal distances.
    runs = [(k, [(2 * c, row) for c, row in enumerate(rng.integers(-3, 4, (k, 3)).astype(float).tolist())]) for k in range(1, 13)]
    batches = [pa.RecordBatch.from_arrays([*map(pa.array, points[i : i + 5000].T), pa.array(weight[i : i + 5000])], ["x0", "x1", "x2", "w"]) for i in (0, 5000)]
    found = {(r["run"], r["cluster_id"]): r for r in pa.Table.from_batches(member_sums(runs, 3, metric, True)(batches)).to_pylist()}

    seen = 0
    for run, model in runs:
        gap = points[:, None] - np.array([c for _, c in model])
        away = np.abs(gap).sum(axis=2) if metric == "manhattan" else (gap * gap).sum(axis=2)
        away = np.sqrt(away) if metric == "euclidean" else away
        for i, (cluster, _) in enumerate(model):
            own = away.argmin(axis=1) == i
            if weight[own].sum():
                row, seen = found[run, cluster], seen + 1
                assert row["n"] == weight[own].sum()
                assert [row[f"s{j}"] for j in range(3)] == (points[own] * weight[own, None]).sum(axis=0).tolist()
                assert row["distance"] == pytest.approx((away[own, i] * weight[own]).sum())
    assert len(found) == seen


def test_no_points_give_no_rows():
    assert sum(map(len, member_sums([(0, [(0, [1.0])])], 1, "euclidean")([]))) == 0
