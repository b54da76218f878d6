"""Streaming jobs over arriving readings against a fixed saved model.

Sinks are written from ``foreachBatch`` into one folder per micro-batch id
(``batch_id=<n>``), overwritten on replay, so a restart after a crash rewrites
the same batch instead of appending it twice; the checkpoint keeps the source
offsets and aggregation state. The model is inlined as literals, as in batch
scoring, so no join with a static table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centroidal.functions.vectors import invalid_reason
from centroidal.operators.assign import assign_nearest
from centroidal.sources.buckets import BucketTable, replace_by
from centroidal.sources.versioned import read_latest, write_version

Model = Sequence[tuple[int, Sequence[float]]]


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:09d}"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch folders of an append sink, as one table."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/batch_id=*")


def start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_counts(counts: DataFrame, mode: str, write, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a stream of counts per cluster, whose state is small beside its input.

    Every batch loads and saves each partition of the state, so there is one for every
    core at most. A query keeps the settings that it started with, and its checkpoint
    keeps the number of partitions."""
    spark, setting = counts.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        return start(counts.writeStream.outputMode(mode).foreachBatch(write), checkpoint, trigger)
    finally:
        spark.conf.set(setting, before)


ASSIGNMENT_SCHEMA = "point_id bigint, cluster_id int, distance double, model_id string, model_step int"
QUARANTINE_SCHEMA = "point_id bigint, reason string"


def start_assign_stream(
    readings: DataFrame,
    model: Model,
    model_id: str,
    model_step: int,
    sink: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    dim: int = 8,
) -> StreamingQuery:
    """Append each valid reading's assignment to ``sink`` and each invalid
    reading with its reason to ``quarantine``, exactly once across restarts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select("point_id", "features", invalid_reason("features", dim).alias("reason"))
        tagged.persist()
        try:
            valid = tagged.where(F.col("reason").isNull())
            assign_nearest(valid.select("point_id", "features"), model).select(
                "point_id",
                "cluster_id",
                "distance",
                F.lit(model_id).alias("model_id"),
                F.lit(model_step).cast("int").alias("model_step"),
            ).write.mode("overwrite").parquet(batch_path(sink, batch_id))
            tagged.where(F.col("reason").isNotNull()).select("point_id", "reason").write.mode("overwrite").parquet(
                batch_path(quarantine, batch_id)
            )
        finally:
            tagged.unpersist()

    return start(readings.writeStream.foreachBatch(write), checkpoint, trigger)


SCORED_SCHEMA = f"{ASSIGNMENT_SCHEMA}, reason string"


def start_upsert_stream(
    readings: DataFrame,
    model: Model,
    model_id: str,
    model_step: int,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    dim: int = 8,
    bucket_ids: int = 1_000_000,
) -> StreamingQuery:
    """Keep one current row per reading: its assignment, or why it has none.

    A reading that comes again, from a repeated batch, an earlier run or after another
    model, replaces its row; of one batch's rows with equal id the last to be ingested
    counts. Rows are kept in buckets of ``bucket_ids`` neighbouring ids, which grow with
    time of arrival, so a batch rewrites its newest buckets and those of late repeats."""
    scored = BucketTable(readings.sparkSession, table_dir, SCORED_SCHEMA)

    def write(batch: DataFrame, _batch_id: int) -> None:
        last = batch.groupBy("point_id").agg(F.max(F.struct("ingested_at", "features")).alias("r")).select("point_id", "r.features")
        tagged = last.withColumn("reason", invalid_reason("features", dim))
        valid = F.col("reason").isNull()
        rows = assign_nearest(tagged, model).select(
            "point_id",
            F.when(valid, F.col("cluster_id")).alias("cluster_id"),
            F.when(valid, F.col("distance")).alias("distance"),
            F.when(valid, F.lit(model_id)).alias("model_id"),
            F.when(valid, F.lit(model_step)).cast("int").alias("model_step"),
            "reason",
            F.floor(F.col("point_id") / bucket_ids).alias("bucket"),
        ).persist()
        try:
            scored.update(rows, replace_by("point_id"))
        finally:
            rows.unpersist()

    return start(readings.writeStream.foreachBatch(write), checkpoint, trigger)


def read_scored(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """The table of :func:`start_upsert_stream`: current assignments, and the quarantine
    of invalid readings ``(point_id, reason)``."""
    rows = BucketTable(spark, table_dir, SCORED_SCHEMA).read()
    return rows.where("reason IS NULL").drop("reason"), rows.where("reason IS NOT NULL").select("point_id", "reason")


SIZES_SCHEMA = "cluster_id int, n bigint, mean_distance double, last_observed_at timestamp"


def start_cluster_sizes_stream(
    readings: DataFrame, model: Model, sink: str, checkpoint: str, trigger: dict | None = None, dim: int = 8
) -> StreamingQuery:
    """Running per-cluster counts, mean distance and latest observation time.

    The running totals are streaming aggregation state (one row per cluster)
    kept in the checkpoint; every batch writes the complete k-row result as
    a new version of the ``sink`` table, so a restart continues the counts.
    """
    valid = readings.where(invalid_reason("features", dim).isNull())
    scored = assign_nearest(valid.select("features", "observed_at"), model)
    sizes = scored.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("distance").alias("total_distance"), F.max("observed_at").alias("last_observed_at")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("cluster_id", "n", (F.col("total_distance") / F.col("n")).alias("mean_distance"), "last_observed_at")
        write_version(out.coalesce(1), sink, batch_id)

    return start_counts(sizes, "complete", write, checkpoint, trigger)


def read_cluster_sizes(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, sink)


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, cluster_id int, n bigint"


def start_late_window_counts(
    readings: DataFrame,
    model: Model,
    sink: str,
    checkpoint: str,
    lateness: str = "2 hours",
    window: str = "1 hour",
    trigger: dict | None = None,
    dim: int = 8,
) -> StreamingQuery:
    """Hourly per-cluster counts by observation time, each window emitted once
    when the watermark (largest ``observed_at`` seen minus ``lateness``) passes
    its end; readings for a window that has closed are dropped by Spark."""
    valid = readings.where(invalid_reason("features", dim).isNull())
    scored = assign_nearest(valid.select("features", "observed_at"), model)
    counts = (
        scored.withWatermark("observed_at", lateness)
        .groupBy(F.window("observed_at", window).alias("w"), "cluster_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cluster_id", "n")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(sink, batch_id))

    return start_counts(counts, "append", write, checkpoint, trigger)


def start_hourly_counts_stream(
    readings: DataFrame,
    model: Model,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    late_after: str = "1 hour",
    dim: int = 8,
) -> StreamingQuery:
    """Hourly per-cluster counts by observation time, kept as streaming state
    with no lateness cut-off: a reading counts in the window of its
    ``observed_at`` however late it arrives, so the final table equals the
    batch count. The state holds one row per (hour, cluster), and each batch
    writes the full table as a new version of ``sink``."""
    valid = readings.where(invalid_reason("features", dim).isNull())
    scored = assign_nearest(valid.select("features", "observed_at", "ingested_at"), model)
    late = F.col("ingested_at") > F.col("observed_at") + F.expr(f"INTERVAL {late_after}")
    counts = scored.groupBy(F.window("observed_at", "1 hour").start.alias("window_start"), "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(late, F.lit(1))).alias("n_late")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, sink, batch_id)

    return start_counts(counts, "complete", write, checkpoint, trigger)
