"""Answers to a large set of queries, found a bounded block of queries at a time.

A search runs over all rows once for each block, and a block is small enough to
travel with the task code. Blocks and answers are tables in the shared checkpoint
folder, so a failed block is the only one to repeat."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.sources.tables import scratch_path


def answered_in_blocks(queries: DataFrame, size: int, answer: Callable[[pa.Table], DataFrame], schema: str) -> DataFrame:
    """The rows that `answer` finds for every block of about `size` queries, with the
    number of their `block`. `schema` is that of the answers."""
    spark, path = queries.sparkSession, scratch_path(queries.sparkSession, "query-blocks")
    count = queries.count()
    blocks = -(-count // size)
    if blocks:  # dealt in turn, so blocks are equally long whatever the queries hold
        queries.repartition(blocks).withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(f"{path}/queries")
    for block in range(blocks):
        asked = spark.read.parquet(f"{path}/queries").where(F.col("block") == block).drop("block").toArrow()
        answer(asked).write.parquet(f"{path}/answers/block={block}")
    if not blocks:
        return spark.createDataFrame([], f"{schema}, block int")
    return spark.read.schema(f"{schema}, block int").parquet(f"{path}/answers")
