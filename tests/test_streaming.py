"""Streaming jobs over files that land in chunks, restarted after each chunk."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from centroidal.sources import text as tx
from centroidal.sources.buckets import BucketTable, replace_by
from centroidal.streaming import ingest, learning, scoring

MODEL = [(0, [0.0] * 8), (1, [10.0] * 8)]
SCHEMA = "point_id bigint, source string, features array<double>, observed_at timestamp, ingested_at timestamp"


def _readings(spark, start: int, n: int, hour: int):
    # Made-up sensor readings for the test; every seventh one holds a NaN.
    t0 = dt.datetime(2026, 3, 1, hour, 0, 0)
    rows = []
    for i in range(start, start + n):
        feats = [float(i % 2) * 10.0] * 8 if i % 7 else [float("nan")] + [1.0] * 7
        rows.append((i, "dev", feats, t0, t0 + dt.timedelta(seconds=5)))
    return spark.createDataFrame(rows, SCHEMA)


def test_assign_stream_is_exactly_once_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    src = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*")
    runs = 0
    for chunk, (start, hour) in enumerate([(0, 1), (50, 2), (100, 3)]):
        _readings(spark, start, 50, hour).write.parquet(f"{landing}/chunk-{chunk}")
        for _ in range(2):
            q = scoring.start_assign_stream(
                src, MODEL, "m", 3, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ckpt", {"availableNow": True}
            )
            q.awaitTermination()
            runs += 1
    out = scoring.read_batches(spark, f"{scratch}/out", scoring.ASSIGNMENT_SCHEMA)
    bad = scoring.read_batches(spark, f"{scratch}/bad", scoring.QUARANTINE_SCHEMA)
    assert out.count() == out.select("point_id").distinct().count()
    assert out.count() + bad.count() == 150
    assert bad.where(F.col("reason") != "non_finite").count() == 0
    assert {r.cluster_id for r in out.where("point_id % 2 = 1").collect()} == {1}


def test_cluster_sizes_continue_after_restart(spark, scratch):
    landing = f"{scratch}/landing"
    src = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*")
    for chunk, (start, hour) in enumerate([(0, 1), (50, 2)]):
        _readings(spark, start, 50, hour).write.parquet(f"{landing}/chunk-{chunk}")
        scoring.start_cluster_sizes_stream(src, MODEL, f"{scratch}/sizes", f"{scratch}/ckpt", {"availableNow": True}).awaitTermination()
    sizes = {r.cluster_id: r.n for r in scoring.read_cluster_sizes(spark, f"{scratch}/sizes").collect()}
    valid = [i for i in range(100) if i % 7]
    assert sizes == {0: sum(1 for i in valid if i % 2 == 0), 1: sum(1 for i in valid if i % 2 == 1)}


@pytest.mark.parametrize("start", [scoring.start_cluster_sizes_stream, scoring.start_hourly_counts_stream, scoring.start_late_window_counts])
def test_counts_keep_a_part_of_state_for_each_core(spark, scratch, start):
    _readings(spark, 0, 50, 1).write.parquet(f"{scratch}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 24)
    try:
        src = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/landing")
        query = start(src, MODEL, f"{scratch}/out", f"{scratch}/ckpt", trigger={"availableNow": True})
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == spark.sparkContext.defaultParallelism


def test_late_windows_drop_readings_after_close(spark, scratch):
    landing = f"{scratch}/landing"
    src = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*")
    for chunk, (start, hour) in enumerate([(0, 1), (50, 9), (100, 1), (150, 12)]):
        _readings(spark, start, 50, hour).write.parquet(f"{landing}/chunk-{chunk}")
        scoring.start_late_window_counts(src, MODEL, f"{scratch}/w", f"{scratch}/ckpt", "2 hours", trigger={"availableNow": True}).awaitTermination()
    got = scoring.read_batches(spark, f"{scratch}/w", scoring.WINDOW_SCHEMA)
    hour1 = got.where(F.hour("window_start") == 1).agg(F.sum("n")).collect()[0][0]
    assert hour1 == sum(1 for i in range(50) if i % 7)


def test_truth_merge_keeps_latest_line_per_vector(spark, scratch):
    landing = f"{scratch}/landing"
    schema = "line_id bigint, file_path string, line_no bigint, value string"
    src = spark.readStream.schema(schema).parquet(f"{landing}/*")
    # Made-up truth lines for the test.
    chunks = [
        [(1, "t.csv", 1, "1,2,idle"), (2, "t.csv", 2, "3,4,running"), (3, "t.csv", 3, "junk")],
        [(5, "t.csv", 5, "1,2,Wartung"), (4, "t.csv", 4, "-0.0,0,off")],
        [(6, "t.csv", 6, "0.0,0.0,idle"), (7, "t.csv", 7, "5")],
    ]
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/chunk-{i}")
        ingest.start_truth_merge(src, f"{scratch}/labels", f"{scratch}/bad", f"{scratch}/ckpt", {"availableNow": True}).awaitTermination()
    labels = {tuple(r.features): (r.label, r.line_order, r.n_lines) for r in ingest.read_labels(spark, f"{scratch}/labels").collect()}
    assert labels[(1.0, 2.0)] == ("Wartung", 5, 2)
    assert labels[(3.0, 4.0)] == ("running", 2, 1)
    zero = [v for k, v in labels.items() if k in ((0.0, 0.0), (-0.0, 0.0))]
    assert len(zero) == 1 and zero[0] == ("idle", 6, 2)
    bad = scoring.read_batches(spark, f"{scratch}/bad", ingest.REJECTS_SCHEMA)
    assert sorted(r.line_id for r in bad.collect()) == [3, 7]


def test_truth_merge_parses_each_line_once(spark, scratch, monkeypatch):
    """Parsing is counted on made-up lines; the quarantine and the labels share it."""
    parsed, classify = spark.sparkContext.accumulator(0), tx.classify_truth_lines

    def counted(line):
        parsed.add(1)
        return line

    count = F.udf(counted, "string").asNondeterministic()
    for module in (tx, ingest):
        monkeypatch.setattr(module, "classify_truth_lines", lambda lines: classify(lines.withColumn("value", count("value"))), raising=False)
    schema = "line_id bigint, file_path string, line_no bigint, value string"
    rows = [(1, "a.csv", 1, "1,2,idle"), (2, "a.csv", 2, "no comma"), (3, "a.csv", 3, "3,4,running")]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/landing/chunk-0")
    src = spark.readStream.schema(schema).parquet(f"{scratch}/landing/*")
    ingest.start_truth_merge(src, f"{scratch}/labels", f"{scratch}/bad", f"{scratch}/ckpt", {"availableNow": True}).awaitTermination()
    assert ingest.read_labels(spark, f"{scratch}/labels").count() == 2 and parsed.value == 3


def test_point_ingest_stream(spark, scratch):
    landing = f"{scratch}/landing"
    schema = "line_id bigint, file_path string, line_no bigint, value string, landed_at timestamp"
    src = spark.readStream.schema(schema).parquet(f"{landing}/*")
    t = dt.datetime(2026, 3, 2)
    rows = [(1, "a.csv", 1, "1,2,3,4,5,6,7,8", t), (2, "a.csv", 2, "temp_c,x", t), (3, "a-retry.csv", 1, "1,2,3,4,5,6,7,8", t)]
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(f"{landing}/chunk-{i}")
        ingest.start_point_ingest(src, f"{scratch}/p", f"{scratch}/q", f"{scratch}/ckpt", {"availableNow": True}).awaitTermination()
    pts = scoring.read_batches(spark, f"{scratch}/p", ingest.POINTS_SCHEMA)
    assert sorted(r.point_id for r in pts.collect()) == [1, 3]
    q = scoring.read_batches(spark, f"{scratch}/q", ingest.REJECTS_SCHEMA).collect()
    assert [(r.line_id, r.reason) for r in q] == [(2, "not_numeric")]


def test_hourly_stream_equals_batch_counts(spark, scratch):
    from centroidal.plans.scoring import hourly_cluster_counts
    from centroidal.operators.assign import assign_nearest
    from centroidal.operators.validate import valid_points

    landing = f"{scratch}/landing"
    src = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*")
    chunks = [_readings(spark, 0, 40, 1), _readings(spark, 40, 40, 5), _readings(spark, 80, 40, 1)]
    for i, df in enumerate(chunks):
        df.write.parquet(f"{landing}/chunk-{i}")
        scoring.start_hourly_counts_stream(src, MODEL, f"{scratch}/h", f"{scratch}/ckpt", {"availableNow": True}).awaitTermination()
    streamed = sorted(tuple(r) for r in scoring.read_latest(spark, f"{scratch}/h").collect())
    everything = chunks[0].unionByName(chunks[1]).unionByName(chunks[2])
    batch = hourly_cluster_counts(assign_nearest(valid_points(everything), MODEL))
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_upsert_stream_keeps_one_row_per_reading(spark, scratch):
    landing = f"{scratch}/landing"
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")

    def run(checkpoint, model, model_id):
        scoring.start_upsert_stream(
            src, model, model_id, 3, f"{scratch}/t", f"{scratch}/{checkpoint}", {"availableNow": True}, bucket_ids=20
        ).awaitTermination()
        good, bad = scoring.read_scored(spark, f"{scratch}/t")
        return sorted(map(tuple, good.collect())), sorted(map(tuple, bad.collect()))

    for chunk, first in enumerate([0, 40, 30]):  # the last chunk repeats ids of both others
        _readings(spark, first, 50, chunk + 1).coalesce(2).write.parquet(f"{landing}/chunk-{chunk}")
        good, bad = run("ckpt", MODEL, "m")
    ids = range(90)
    assert [r[0] for r in good] == [i for i in ids if i % 7] and bad == [(i, "non_finite") for i in ids if i % 7 == 0]
    assert all(r[1:] == (r[0] % 2, 0.0, "m", 3) for r in good)
    assert run("ckpt", MODEL, "m") == run("second-pass", MODEL, "m") == (good, bad)
    moved, _ = run("third-pass", [(4, [1.0] * 8)], "other")
    assert [r[0] for r in moved] == [r[0] for r in good] and {r[1] for r in moved} == {4} and {r[3] for r in moved} == {"other"}


def test_update_rewrites_only_its_buckets(spark, scratch):
    table = BucketTable(spark, f"{scratch}/t", "id long, v string")

    def rows(*pairs):
        return spark.createDataFrame([(i, v, i // 10) for i, v in pairs], "id long, v string, bucket long")

    assert table.read().collect() == []
    table.update(rows((1, "a"), (11, "b"), (21, "c")), replace_by("id"), 0)
    before = set(spark.read.parquet(f"{scratch}/t/rows").inputFiles())
    assert table.update(rows((11, "x"), (12, "y")), replace_by("id"), 1) == [1]
    assert len(set(spark.read.parquet(f"{scratch}/t/rows").inputFiles()) - before) == 1
    now = [(1, "a"), (11, "x"), (12, "y"), (21, "c")]
    assert sorted(map(tuple, table.read().collect())) == now
    total = lambda stored, new: stored.unionByName(new).groupBy("id", "bucket").agg(F.concat_ws("", F.sort_array(F.collect_list("v"))).alias("v"))
    for _ in range(3):  # repeating the newest update starts from the state before it
        BucketTable(spark, f"{scratch}/t", "id long, v string").update(rows((1, "z")), total, 2)
        assert sorted(map(tuple, table.read().collect())) == [(1, "az"), *now[1:]]


def test_learning_stream_learns_each_reading_once(spark, scratch):
    landing = f"{scratch}/landing"
    src = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*")
    start = [(0, [1.0] * 8), (1, [8.0] * 8), (2, [-500.0] * 8)]

    def learn():
        return learning.start_learning_stream(
            src, start, f"{scratch}/learned", f"{scratch}/bad", f"{scratch}/ckpt", {"availableNow": True}, start_weight=10
        ).awaitTermination()

    for chunk in range(3):
        _readings(spark, 50 * chunk, 50, 1).write.parquet(f"{landing}/chunk-{chunk}")
        learn()
        learn()  # nothing new has landed
    learned = {r.cluster_id: r for r in learning.read_learned(spark, f"{scratch}/learned").collect()}
    valid = [i for i in range(150) if i % 7]
    odd = sum(i % 2 for i in valid)
    assert [learned[c].n for c in range(3)] == [len(valid) - odd, odd, 0]
    want = [10 / (10 + len(valid) - odd), (80 + 10 * odd) / (10 + odd), -500.0]
    for c in range(3):
        assert learned[c].centroid == pytest.approx([want[c]] * 8)
    assert scoring.read_batches(spark, f"{scratch}/bad", scoring.QUARANTINE_SCHEMA).count() == 150 - len(valid)


def test_repeated_batch_is_not_learned_twice(spark, scratch):
    landing = f"{scratch}/landing"
    src = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*")
    _readings(spark, 0, 50, 1).write.parquet(f"{landing}/chunk-0")
    results = []
    for run in range(2):  # a new checkpoint numbers the same batch 0 again
        learning.start_learning_stream(
            src, MODEL, f"{scratch}/learned", f"{scratch}/bad", f"{scratch}/ckpt-{run}", {"availableNow": True}
        ).awaitTermination()
        results.append(learning.read_learned(spark, f"{scratch}/learned").orderBy("cluster_id").collect())
    assert results[0] == results[1]
