"""Loading the input tables and saved model snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "readings")


def annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "annotations")


def models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "models")


def snapshots(models_df: DataFrame) -> DataFrame:
    """Model snapshots with identical repeated rows counted once.

    Rows equal in ``(model_id, step, cluster_id)`` are copies, so one of each
    key is kept; the aggregate keeps the plan free of a sort.
    """
    return models_df.groupBy("model_id", "step", "cluster_id").agg(
        F.first("centroid").alias("centroid"), F.max("saved_at").alias("saved_at")
    )


def model_centroids(models_df: DataFrame, model_id: str, step: int | None = None) -> DataFrame:
    """Centroids ``(cluster_id, centroid, step)`` of one model at ``step``, or at
    its largest saved step when ``step`` is None."""
    m = snapshots(models_df.where(F.col("model_id") == model_id))
    if step is None:
        last = m.agg(F.max("step").alias("step"))
        m = m.join(last, "step")
    else:
        m = m.where(F.col("step") == step)
    return m.select("cluster_id", "centroid", "step")


def collect_centroids(centroids: DataFrame) -> list[tuple[int, list[float]]]:
    """Bring a model's k centroids to the driver, ordered by ``cluster_id``."""
    rows = centroids.select("cluster_id", "centroid").collect()
    return sorted((int(r.cluster_id), [float(x) for x in r.centroid]) for r in rows)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the
    context), where jobs keep intermediate tables and streaming progress."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/centroidal/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over at least the default parallelism, so a small input
    read as one split still uses every core and writes several part files.
    Inputs that already have enough partitions are left as they are."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def first_by_order(
    df: DataFrame,
    keys: list[str],
    order_cols: list,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each key group in the given order.

    Written as ``row_number() <= n`` so Spark plans a partial group limit
    before the shuffle: a hot group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
