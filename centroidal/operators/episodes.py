"""A timeline per device: unbroken stays in one cluster.

Readings are dealt by ranges of (source, time), so a device with a large part of all
readings is spread over many tasks. Each task finds the stays within its range; those at
the edges of ranges, two for each range at most, are then joined with their neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.sources.tables import scratch_path

EPISODE = ["first_point_id", "source", "cluster_id", "started_at", "ended_at", "n"]


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """One row for the parts of each stay, which follow each other in time."""
    first = F.struct("started_at", "first_point_id")
    return rows.groupBy("source", "cluster_id", *keys).agg(
        F.min(first).alias("first"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n")
    ).select("source", "cluster_id", *keys, "first.*", "ended_at", "n")


def cluster_episodes(assigned: DataFrame, scratch: str | None = None) -> DataFrame:
    """``(first_point_id, source, cluster_id, started_at, ended_at, n)``: the longest runs
    of readings of one source in one cluster, in the order of ``observed_at`` and
    ``point_id``. Readings without a source are left out.

    The stays within ranges are kept as a table under ``scratch``, by default in the
    shared checkpoint folder.
    """
    spark = assigned.sparkSession
    columns = ["source", "observed_at", "point_id", "cluster_id"]
    ranged = assigned.where(F.col("source").isNotNull()).select(*columns).repartitionByRange("source", "observed_at", "point_id")
    by_time = Window.partitionBy("range", "source").orderBy("observed_at", "point_id")
    changes = F.coalesce((F.lag("cluster_id").over(by_time) != F.col("cluster_id")).cast("int"), F.lit(0))
    runs = (
        ranged.withColumn("range", F.spark_partition_id())
        .withColumn("changed", changes)
        .withColumn("run", F.sum("changed").over(by_time))
        .withColumn("last", F.max("run").over(Window.partitionBy("range", "source")))
        .withColumn("n", F.lit(1).cast("long"))
        .withColumnsRenamed({"point_id": "first_point_id", "observed_at": "started_at"})
        .withColumn("ended_at", F.col("started_at"))
    )
    path = scratch or scratch_path(spark, "episodes")
    _merged(runs, "range", "run", "last").write.parquet(path)
    found = spark.read.parquet(path)

    at_edge = (F.col("run") == 0) | (F.col("run") == F.col("last"))
    in_order = Window.partitionBy("source").orderBy("range", "run")
    follows = (F.col("run") == 0) & (F.lag("cluster_id").over(in_order) == F.col("cluster_id"))
    edges = found.where(at_edge).withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("stay", F.sum("new").over(in_order))
    return found.where(~at_edge).select(*EPISODE).union(_merged(edges, "stay").select(*EPISODE))
