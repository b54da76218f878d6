"""Streaming ingestion of landed text lines.

Point lines are parsed and checked per micro-batch and appended to a points
sink and a quarantine sink. Truth lines are merged into a labels table keyed
by vector: each batch's accepted lines are reduced to one row per vector and
merged into the buckets that hold these vectors (a later line wins). Updates
are numbered by the batch id, so a replayed batch gives the same table. Both
use the checkpoint for exactly-once results across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centroidal.functions.vectors import normalized
from centroidal.sources.buckets import BucketTable
from centroidal.sources.text import classify_truth_lines, ingest_point_lines, ingest_truth_lines_from
from centroidal.streaming.scoring import batch_path, start

POINTS_SCHEMA = "point_id bigint, file_path string, line_no bigint, features array<double>, landed_at timestamp"
REJECTS_SCHEMA = "line_id bigint, file_path string, line_no bigint, reason string"
LABELS_SCHEMA = "features array<double>, label string, line_order bigint, n_lines bigint"


def start_point_ingest(
    lines: DataFrame, points_sink: str, quarantine: str, checkpoint: str, trigger: dict | None = None, dim: int = 8
) -> StreamingQuery:
    """Parse, check and append landed point lines; rejects keep their reason."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            points, rejected = ingest_point_lines(batch, dim)
            points.write.mode("overwrite").parquet(batch_path(points_sink, batch_id))
            rejected.write.mode("overwrite").parquet(batch_path(quarantine, batch_id))
        finally:
            batch.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def _latest_per_vector(lines: DataFrame) -> DataFrame:
    """One row per vector: the line with the largest ``line_order``, and all ``n_lines``."""
    winner = F.max_by(F.struct("line_order", "features", "label"), "line_order")
    merged = lines.groupBy("bucket", normalized("features").alias("key")).agg(winner.alias("w"), F.sum("n_lines").alias("n_lines"))
    return merged.select("w.features", "w.label", "w.line_order", "n_lines", "bucket")


def start_truth_merge(
    lines: DataFrame, labels_dir: str, quarantine: str, checkpoint: str, trigger: dict | None = None, buckets: int = 64
) -> StreamingQuery:
    """Merge landed truth lines into the labels table as they arrive. ``buckets`` is set
    when the table is new, and stays."""
    labels = BucketTable(lines.sparkSession, labels_dir, LABELS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_truth_lines(batch).persist()  # parsed once for both tables
        accepted, rejected = ingest_truth_lines_from(classified)
        bucket = F.pmod(F.xxhash64(normalized("features")), F.lit(buckets))
        latest = _latest_per_vector(accepted.select("*", F.lit(1).alias("n_lines"), bucket.alias("bucket"))).persist()
        try:
            rejected.write.mode("overwrite").parquet(batch_path(quarantine, batch_id))
            labels.update(latest, lambda stored, new: _latest_per_vector(stored.unionByName(new)), batch_id)
        finally:
            latest.unpersist()
            classified.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def read_labels(spark: SparkSession, labels_dir: str) -> DataFrame:
    return BucketTable(spark, labels_dir, LABELS_SCHEMA).read()
