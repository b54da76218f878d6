"""Separation, timelines, model comparison and file audits against plain rules."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from centroidal.operators import landed_files
from centroidal.operators.episodes import cluster_episodes
from centroidal.operators.silhouette import cluster_silhouette
from centroidal.plans import reports, scoring
from tests.compare import assert_same


def _all_pairs_silhouette(x: np.ndarray, own: np.ndarray) -> dict:
    clusters = sorted(set(own.tolist()))
    sizes = {c: int((own == c).sum()) for c in clusters}
    scores: dict = {c: [] for c in clusters}
    for v, c in zip(x, own.tolist()):
        total = {d: float(((x[own == d] - v) ** 2).sum()) for d in clusters}
        b = min((total[d] / sizes[d] for d in clusters if d != c), default=None)
        a = total[c] / (sizes[c] - 1) if sizes[c] > 1 else None
        scores[c].append(None if b is None else 0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return {c: (sizes[c], None if None in scores[c] else sum(scores[c]) / sizes[c]) for c in clusters}


def test_silhouette_equals_all_pairs(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    assigned = scoring.assigned_readings(spark, tables_dir).select("features", "cluster_id").collect()
    want = _all_pairs_silhouette(np.array([r.features for r in assigned]), np.array([r.cluster_id for r in assigned]))
    got = {r.cluster_id: (r.n, r.silhouette) for r in reports.cluster_silhouette_job(spark, tables_dir).collect()}
    assert {c: n for c, (n, _) in got.items()} == {c: n for c, (n, _) in want.items()}
    for c, (_, score) in want.items():
        assert got[c][1] == pytest.approx(score, abs=1e-9)


def test_silhouette_of_odd_clusters(spark):
    def scores(rows, model):
        assigned = spark.createDataFrame(rows, "features array<double>, cluster_id int")
        return {r.cluster_id: (r.n, r.silhouette) for r in cluster_silhouette(assigned, model).collect()}

    model = [(0, [0.0]), (1, [5.0]), (2, [90.0])]
    assert scores([([0.0], 0), ([0.0], 0), ([4.0], 1)], model) == {0: (2, 1.0), 1: (1, 0.0)}
    assert scores([([1.0], 0), ([2.0], 0)], model) == {0: (2, None)}
    assert scores([([3.0], 0), ([3.0], 0), ([3.0], 1), ([3.0], 1)], model) == {0: (2, 0.0), 1: (2, 0.0)}
    assert scores([], model) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql_statements(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same(reports.cluster_episodes_job(spark, tables_dir), tables_dir, reports.CLUSTER_EPISODES_SQL)
    assert_same(reports.compare_saved_models_job(spark, tables_dir), tables_dir, reports.MODEL_COMPARISON_SQL, places=2)


def test_episodes_cross_ranges(spark, scratch):
    # Made-up readings for the test: one device has most of them and stays long in a cluster.
    rng, start = random.Random(3), dt.datetime(2026, 3, 1)
    rows, cluster = [], 0
    for i in range(3000):
        cluster = rng.randrange(3) if rng.random() < 0.004 else cluster
        rows.append((i, "a" if i % 10 else rng.choice(["b", "B", " b", None]), start + dt.timedelta(minutes=i // 3), cluster))
    want = []
    for source in {r[1] for r in rows} - {None}:
        of_source = sorted((r for r in rows if r[1] == source), key=lambda r: (r[2], r[0]))
        for c, run in itertools.groupby(of_source, key=lambda r: r[3]):
            run = list(run)
            want.append((run[0][0], source, c, run[0][2], run[-1][2], len(run)))
    rng.shuffle(rows)
    readings = spark.createDataFrame(rows, "point_id long, source string, observed_at timestamp, cluster_id int")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = cluster_episodes(readings, f"{scratch}/runs").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got)) == sorted(want)
    assert spark.read.parquet(f"{scratch}/runs").where("source = 'a'").select("range").distinct().count() > 3


def test_models_without_usable_centroids(spark):
    points = spark.createDataFrame([([0.0, 1.0],), ([5.0, 5.0],), (None,), ([1.0],)], "features array<double>")
    truth = spark.createDataFrame([(1, [0.0, 1.0], "idle")], "line_order long, features array<double>, label string")
    schema = "model_id string, step int, cluster_id int, centroid array<double>"
    rows = [("b", 2, 0, [0.0, 0.0]), ("b", 2, 1, [5.0, 5.0, 5.0]), ("a", 1, 3, [0.0, 1.0]), ("c", 1, 0, [float("nan"), 0.0])]
    got = reports.compare_models(points, truth, spark.createDataFrame(rows, schema), 2).orderBy("model_id").collect()
    assert [(r.model_id, r.model_step, r.clusters, round(r.sse, 9), r.labeled, r.misclassified, r.accuracy, r.best) for r in got] == [
        ("a", 1, 1, 41.0, 1, 0, 1.0, True),
        ("b", 2, 1, 51.0, 1, 0, 1.0, False),
    ]
    empty = reports.compare_models(points.where("false"), truth, spark.createDataFrame(rows[:1], schema), 2).collect()
    assert [tuple(r) for r in empty] == [("b", 2, 1, 0.0, 0, 0, None, True)]
    assert reports.compare_models(points, truth, spark.createDataFrame(rows[3:], schema), 2).collect() == []


def _plain_audit(lines: list) -> list:
    files: dict = {}
    for r in sorted(lines, key=lambda r: (r.file_path, r.line_no, r.line_id)):
        files.setdefault(r.file_path, []).append(r)
    originals: dict = {}
    landed = {path: min(r.landed_at for r in rows) for path, rows in files.items()}
    for path in sorted(files, key=lambda p: (landed[p], p.encode())):
        originals.setdefault(tuple(r.value for r in files[path]), path)
    found = []
    for path, rows in files.items():
        original = originals[tuple(r.value for r in rows)]
        found.append((path, landed[path], len(rows), None if original == path else original))
    return sorted(found, key=repr)


def test_reordered_partial_and_respelled_files_are_no_copies(spark, monkeypatch):
    monkeypatch.setattr(landed_files, "BLOCK", 4)
    values = [f"{i % 5},2" for i in range(11)]
    swapped = [*values[:2], values[3], values[2], *values[4:]]
    # Made-up files for the test, all landed on one day but for the last.
    files = {"z": values, "b": values, "c": swapped, "d": values[:-1], "e": [v.replace("2", "2.0") for v in values], "a": values}
    rows = [(100 * f + i, path, 10 * i if path == "b" else i, v, dt.datetime(2026, 3, 2 if path == "a" else 1), None) for f, (path, vs) in enumerate(files.items()) for i, v in enumerate(vs)]
    rows += [(900 + i, "t", 1, v, dt.datetime(2026, 3, 5), "blank") for i, v in enumerate(values)]  # one line number for all
    lines = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, value string, landed_at timestamp, reason string")
    got = {r.file_path: (r.copy_of, r.n_rejected) for r in landed_files.audit_files(lines).collect()}
    assert got == {"a": ("b", 0), "b": (None, 0), "c": (None, 0), "d": (None, 0), "e": (None, 0), "z": ("b", 0), "t": ("b", 11)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_drift_matches_sql_statement(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same(reports.daily_model_drift_job(spark, tables_dir), tables_dir, reports.DAILY_DRIFT_SQL)


def test_daily_drift_without_earlier_readings(spark):
    day = dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc)
    rows = [(day, 0, 2.0), (day, 1, 4.0), (day + dt.timedelta(days=1), 1, 0.0)]
    assigned = spark.createDataFrame(rows, "observed_at timestamp, cluster_id int, distance double")
    at = int(day.timestamp()) * 1_000_000
    found = {r.day.day: tuple(r)[1:] for r in reports.daily_drift(assigned, at).collect()}
    assert found == {4: (2, 3.0, None, None), 5: (1, 0.0, None, None)}
    found = {r.day.day: tuple(r)[1:] for r in reports.daily_drift(assigned, at + 1).collect()}
    assert found == {4: (2, 3.0, 1.0, 0.0), 5: (1, 0.0, 0.0, 0.5)}
    assert reports.daily_drift(assigned.limit(0), at).count() == 0
