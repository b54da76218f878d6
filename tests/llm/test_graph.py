"""Connected components of links that many tasks read."""

from __future__ import annotations

import random
import time
from pathlib import Path

from pyspark.sql import functions as F

from centroidal.llm import graph


def test_components_of_long_chains_and_stars(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS", 50)
    rng = random.Random(2)
    names = rng.sample(range(-(10**12), 10**12), 900)
    chain, star, ring = names[:500], names[500:700], names[700:]
    links = [*zip(chain, chain[1:]), *((star[0], x) for x in star[1:]), *zip(ring, ring[1:] + ring[:1]), (ring[3], ring[3]), (chain[1], chain[0])]
    rng.shuffle(links)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = graph.components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got)) == sorted((x, min(group)) for group in (chain, star, ring) for x in group)
    assert graph.components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []


def test_a_saved_table_leaves_no_shuffle_files(spark):
    folders = [f.toString() for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def files():
        return {f for folder in folders for f in Path(folder).rglob("shuffle_*.data")}

    before, setting = files(), spark.conf.get(graph.CLEANUP, None)
    table = graph.saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sums")
    for _ in range(50):  # Spark deletes them in the background
        if files() <= before:
            break
        time.sleep(0.2)
    assert files() <= before and table.count() == 7
    assert spark.conf.get(graph.CLEANUP, None) == setting
