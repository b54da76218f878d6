"""Lloyd's k-means over a points DataFrame.

Design
------
* The valid points are projected to scalar coordinate columns and persisted
  once; each step is one fresh, shallow plan over that cache, so lineage never
  grows with the step count and a lost cache block is rebuilt from the scan.
* The model is k centroids. They travel to the executors with the task code (no
  join, no shuffle of points), where NumPy assigns a batch of points at a time.
  Only the k per-cluster sums come back to the driver: one small aggregate per step.
* Several fits over the same points (a sweep over k, restarts from several
  seeds) advance together: one pass per step assigns every point under every
  still-running model and aggregates per ``(run, cluster)``. The number of
  passes is the longest fit's step count, not the sum over fits.

Semantics
---------
A step assigns each point to its nearest centroid (ties to the lowest id),
replaces each centroid by the mean of its members, and drops clusters that got
no member for good; the others keep their ids. A step converges when no
cluster was dropped and every centroid moved by at most ``tol`` in L1, the
bound included. The loop stops at the first converged step or after
``max_iter`` steps, and the last state is returned either way.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import MAX_DOUBLE, Metric, invalid_reason
from centroidal.operators.assign import nearest
from centroidal.operators.centroids import DEFAULT_TOL, sample_centroids
from centroidal.operators.member_sums import member_sums
from centroidal.sources.tables import collect_centroids, spread

Model = list[tuple[int, list[float]]]


@dataclass
class FitState:
    """State of one fit: current centroids, the member counts of the last
    step, steps run and whether the last step converged.

    ``assigned_to`` are the centroids that the last step assigned points to,
    before it moved them: assigning to them again gives the members that
    ``counts`` counts and the current centroids are the means of."""

    centroids: Model
    assigned_to: Model = field(default_factory=list)
    counts: dict[int, int] = field(default_factory=dict)
    iterations: int = 0
    converged: bool = False
    done: bool = False


def l1(a: Sequence[float], b: Sequence[float]) -> float:
    if len(a) != len(b):
        return MAX_DOUBLE
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += abs(x - y)
    return total


def settled(old: Model, new: Model, tol: float) -> bool:
    """True if a step dropped no cluster and moved every centroid by at most ``tol`` in L1."""
    before = dict(old)
    return len(new) == len(old) and all(l1(before[c], v) <= tol for c, v in new)


def check_parameters(k: int | None = None, max_iter: int = 20) -> None:
    if k is not None and k < 1:
        raise ValueError("k must be at least 1")
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")


def coordinate_frame(points: DataFrame, dim: int, weight: str | None = None) -> DataFrame:
    """The valid points reduced to columns ``x0 .. x{dim-1}`` (and ``w``),
    spread over at least the default parallelism so every core takes part.

    Vectors that fail the check (null, not ``dim`` long, holding a null or a
    non-finite value) are dropped in the same scan: a null distance would
    otherwise win every nearest-centroid comparison.
    """
    cols = [F.expr(f"get(features, {i})").alias(f"x{i}") for i in range(dim)]
    if weight is not None:
        cols.append(F.coalesce(F.col(weight).cast("double"), F.lit(0.0)).alias("w"))
    return spread(points.where(invalid_reason("features", dim).isNull()).select(*cols))


def _step_aggregate(
    coords: DataFrame, runs: Sequence[tuple[int, Model]], dim: int, metric: str | Metric, weighted: bool
) -> list:
    """What the members of every cluster add up to under every model: ``(run, cluster_id,
    s0 .. s{dim-1}, n)``, and with a built-in metric their ``distance`` to the centroid."""
    names = [f"x{i}" for i in range(dim)]
    if isinstance(metric, str):
        sums = ["n", "distance", *(f"s{i}" for i in range(dim))]
        schema = "run int, cluster_id int, " + ", ".join(f"{s} double" for s in sums)
        parts = coords.mapInArrow(member_sums(runs, dim, metric, weighted), schema)
        return parts.groupBy("run", "cluster_id").agg(*[F.sum(s).alias(s) for s in sums]).collect()
    choices = F.array(
        *[F.struct(F.lit(run_id).alias("run"), nearest(names, model, metric)["cluster_id"].alias("cluster_id")) for run_id, model in runs]
    )
    tagged = coords.withColumn("_a", F.explode(choices)).select("_a.*", *coords.columns)
    times = " * w" if weighted else ""
    aggs = [F.expr(f"sum({x}{times})").alias(f"s{i}") for i, x in enumerate(names)] + [F.expr("sum(w)" if weighted else "count(1)").alias("n")]
    return tagged.groupBy("run", "cluster_id").agg(*aggs).collect()


def lloyd(
    points: DataFrame,
    inits: Mapping[Hashable, Model],
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
    metric: str | Metric = "euclidean",
    weight: str | None = None,
    on_step: Callable[[Hashable, int, Model, dict[int, int]], None] | None = None,
    coords: DataFrame | None = None,
) -> dict[Hashable, FitState]:
    """Run one or several fits from their starting models.

    ``points`` holds valid vectors in ``features`` (and a ``weight`` column
    when given, counting each row that many times). ``on_step`` is called
    after every step of every fit with the new centroids, to save snapshots.
    """
    check_parameters(None, max_iter)
    keys = list(inits)
    states = {key: FitState(centroids=[(int(c), list(map(float, v))) for c, v in inits[key]]) for key in keys}
    dims = {len(v) for st in states.values() for _, v in st.centroids}
    if len(dims) != 1:
        raise ValueError(f"starting centroids must share one length, got {sorted(dims)}")
    dim = dims.pop()
    owned = coords is None
    if owned:
        coords = coordinate_frame(points, dim, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(max_iter):
            active = [(i, key) for i, key in enumerate(keys) if not states[key].done]
            if not active:
                break
            rows = _step_aggregate(coords, [(i, states[key].centroids) for i, key in active], dim, metric, weight is not None)
            by_run: dict[int, list] = {}
            for r in rows:
                by_run.setdefault(int(r["run"]), []).append(r)
            for i, key in active:
                st = states[key]
                new: Model = []
                counts: dict[int, int] = {}
                for r in sorted(by_run.get(i, []), key=lambda r: r["cluster_id"]):
                    n = r["n"]
                    new.append((int(r["cluster_id"]), [r[f"s{j}"] / n for j in range(dim)]))
                    counts[int(r["cluster_id"])] = int(round(n)) if weight is not None else int(n)
                converged = settled(st.centroids, new, tol)
                st.centroids, st.assigned_to, st.counts = new, st.centroids, counts
                st.iterations += 1
                st.converged = converged
                st.done = converged or st.iterations >= max_iter
                if on_step is not None:
                    on_step(key, st.iterations, new, counts)
    finally:
        if owned:
            coords.unpersist()
    return states


def fit_result(spark, state: FitState) -> DataFrame:
    """The final clusters of a fit: ``(cluster_id, centroid, n, iterations, converged)``."""
    rows = [
        (cid, vec, state.counts.get(cid, 0), state.iterations, state.converged) for cid, vec in state.centroids
    ]
    return spark.createDataFrame(
        rows, "cluster_id int, centroid array<double>, n bigint, iterations int, converged boolean"
    )


def seeded_model(points: DataFrame, k: int, seed: int) -> Model:
    """Starting centroids drawn by :func:`sample_centroids` from the vectors that are
    not empty and hold finite values alone; no such vector is an error."""
    finite = F.forall("features", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    model = collect_centroids(sample_centroids(points.where(finite & (F.size("features") > 0)), k, seed))
    if not model:
        raise ValueError("no valid point to fit")
    return model


def fit_kmeans(
    points: DataFrame,
    k: int,
    max_iter: int = 20,
    tol: float = DEFAULT_TOL,
    seed: int = 42,
    init: Model | None = None,
    metric: str | Metric = "euclidean",
    weight: str | None = None,
    on_step: Callable[[Hashable, int, Model, dict[int, int]], None] | None = None,
) -> FitState:
    """One fit from seeded (or explicit ``init``) centroids; see the module notes."""
    check_parameters(k, max_iter)
    model = init if init is not None else seeded_model(points, k, seed)
    if not model:
        raise ValueError("no starting centroid")
    return lloyd(points, {0: model}, max_iter, tol, metric, weight, on_step)[0]


def sse_per_run(points: DataFrame, models: Mapping[Hashable, Model], dim: int) -> dict[Hashable, float]:
    """Sum over points of the squared Euclidean distance to the nearest
    centroid, for several models in one pass."""
    keys = list(models)
    total = dict.fromkeys(keys, 0.0)
    for r in _step_aggregate(coordinate_frame(points, dim), list(enumerate(models.values())), dim, "squared_euclidean", False):
        total[keys[r["run"]]] += r["distance"]
    return total
