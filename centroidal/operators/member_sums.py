"""Per-cluster sums of points under one or several models, a batch of points at a time.

The time for a batch grows with the number of centroids alone, however many models they
belong to. The code that runs in tasks travels with the job, so executors need NumPy and
PyArrow but no installed copy of this package."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Points compared at once, few enough for their distances to stay in a core's cache.
BLOCK_ROWS = 4096


def member_sums(runs: Sequence[tuple[int, Sequence[tuple[int, Sequence[float]]]]], dim: int, metric: str, weighted: bool = False):
    """A task over batches with columns ``x0 .. x{dim-1}`` (and ``w``). It gives one row
    for each model in ``runs`` and each cluster with members: ``(run, cluster_id, n,
    distance, s0 .. s{dim-1})``, all sums over the members."""
    if metric not in ("euclidean", "squared_euclidean", "manhattan"):
        raise ValueError(f"unknown metric {metric!r}")
    models = [(run, sorted(model)) for run, model in runs]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((dim + 2, len(model))) for _, model in models]
        for batch in batches:
            columns = np.stack([batch[i].to_numpy(zero_copy_only=False) for i in range(dim + weighted)])
            for start in range(0, len(batch), BLOCK_ROWS):
                block = columns[:, start : start + BLOCK_ROWS]
                for (_, model), total in zip(models, totals):
                    _add(block[:dim], block[dim] if weighted else None, [c for _, c in model], metric, total)
        rows = np.concatenate([total[:, total[0] > 0] for total in totals], axis=1)
        names = [(run, c) for (run, model), total in zip(models, totals) for (c, _), n in zip(model, total[0]) if n > 0]
        keys = [pa.array([name[i] for name in names], pa.int32()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, rows)], ["run", "cluster_id", "n", "distance", *(f"s{i}" for i in range(dim))])

    return run


def _add(points: np.ndarray, weight: np.ndarray | None, centroids: list[Sequence[float]], metric: str, total: np.ndarray) -> None:
    """Add the points to the sums of their nearest centroid, of equally near ones the first."""
    near, best = np.zeros(points.shape[1], np.intp), _distance(points, centroids[0], metric)
    for i, centroid in enumerate(centroids[1:], 1):
        distance = _distance(points, centroid, metric)
        np.copyto(near, i, where=distance < best)
        np.minimum(best, distance, out=best)
    total[0] += np.bincount(near, weight, len(centroids))
    for row, values in zip(total[1:], (best, *points)):
        row += np.bincount(near, values if weight is None else values * weight, len(centroids))


def _distance(points: np.ndarray, centroid: Sequence[float], metric: str) -> np.ndarray:
    """Added up in the order of the coordinates, as column expressions do, so that ties agree."""
    total, gap = np.zeros((2, points.shape[1]))
    for x, c in zip(points, centroid):
        np.subtract(x, c, out=gap)
        total += np.abs(gap, out=gap) if metric == "manhattan" else np.multiply(gap, gap, out=gap)
    return np.sqrt(total, out=total) if metric == "euclidean" else total
