"""A saved model that goes on learning from readings as they arrive.

Each batch is assigned to the centroids that the batch before left, and each centroid then
moves to the mean of all that it stands for: its starting weight and every reading
learned into it so far. Earlier readings are not read again, as their count and mean say
all that the rule needs. Batches are summed up by cluster, so what reaches the stream's
own process is one row a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centroidal.functions.vectors import invalid_reason
from centroidal.operators.assign import assign_nearest, model_dim
from centroidal.operators.centroids import cluster_sums
from centroidal.sources.versioned import latest_version, read_latest, write_version
from centroidal.streaming.scoring import Model, batch_path, start

LEARNED_SCHEMA = "cluster_id int, centroid array<double>, n bigint"


def start_learning_stream(
    readings: DataFrame,
    model: Model,
    learned_dir: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    start_weight: int = 100,
    steps: int = 5,
) -> StreamingQuery:
    """Learn each valid reading once, starting from ``model``, which stays as it is.

    Every batch saves the model ``(cluster_id, centroid, n)`` as a new version under
    ``learned_dir``; ``n`` counts the readings learned into a centroid. Invalid readings
    go to ``quarantine`` with their reason. A batch that is repeated after a failure
    starts from the version below its own, so nothing is learned twice.
    ``start_weight`` is how many readings a starting centroid counts for: it keeps a small
    first batch from carrying the model away. A batch is assigned up to ``steps`` times,
    each time to the centroids that it would leave, and learned as the last time says."""
    spark, dim = readings.sparkSession, model_dim(model)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = latest_version(spark, learned_dir, below=batch_id)
        known = {c: (list(v), 0) for c, v in model}
        if before is not None:
            known = {r.cluster_id: (r.centroid, r.n) for r in spark.read.parquet(before).collect()}
        tagged = batch.select("point_id", "features", invalid_reason("features", dim).alias("reason")).persist()
        try:
            rejected = tagged.where(F.col("reason").isNotNull()).select("point_id", "reason")
            rejected.write.mode("overwrite").parquet(batch_path(quarantine, batch_id))
            valid = tagged.where(F.col("reason").isNull()).select("features")
            learned = known
            for _ in range(steps):
                near = assign_nearest(valid, sorted((c, v) for c, (v, _) in learned.items()))
                moved = dict(known)
                for r in cluster_sums(near, dim).collect():
                    centroid, n = known[r.cluster_id]
                    weight = start_weight + n
                    mean = [(c * weight + t) / (weight + r.n) for c, t in zip(centroid, r.total, strict=True)]
                    moved[r.cluster_id] = mean, n + r.n
                settled, learned = moved == learned, moved
                if settled:
                    break
        finally:
            tagged.unpersist()
        rows = [(c, v, n) for c, (v, n) in sorted(learned.items())]
        write_version(spark.createDataFrame(rows, LEARNED_SCHEMA).coalesce(1), learned_dir, batch_id)

    return start(readings.writeStream.foreachBatch(write), checkpoint, trigger)


def read_learned(spark: SparkSession, learned_dir: str) -> DataFrame:
    """The model after the last finished batch."""
    return read_latest(spark, learned_dir)
