"""Versioned Parquet table folders for upserts without a table format.

A table is a folder of complete versions ``v=<n>``; a version counts once its
``_SUCCESS`` marker is written, so readers never see a half-written one. An
upsert writes the next version from the previous one and the new rows. When a
version number is given (a streaming batch id), the write is idempotent: a
replayed batch rebuilds the same version from the version below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path
    root = path_cls(table_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return {}
    found = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(path_cls(st.getPath(), "_SUCCESS")):
            found[int(name[2:])] = st.getPath().toString()
    return found


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> str | None:
    """Path of the highest finished version (under ``below`` when given)."""
    versions = {n: p for n, p in _versions(spark, table_dir).items() if below is None or n < below}
    return versions[max(versions)] if versions else None


def version_number(path: str) -> int:
    return int(path.rstrip("/").rpartition("v=")[2])


def read_versions(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of all finished versions, for a table whose versions add to each other."""
    paths = _versions(spark, table_dir).values()
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no finished version under {table_dir}")
    return spark.read.parquet(path)


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    target = f"{table_dir.rstrip('/')}/v={version:09d}"
    df.write.mode("overwrite").parquet(target)
    return target


def upsert_by_key(
    spark: SparkSession,
    new_rows: DataFrame,
    table_dir: str,
    key: str,
    version: int | None = None,
) -> str:
    """Write a new version holding the previous version's rows whose ``key``
    is not among ``new_rows``, plus ``new_rows``; return its path."""
    if version is None:
        existing = _versions(spark, table_dir)
        version = max(existing) + 1 if existing else 0
    current = latest_version(spark, table_dir, below=version)
    merged = new_rows
    if current is not None:
        old = spark.read.parquet(current)
        merged = old.join(new_rows.select(key), key, "left_anti").unionByName(new_rows)
    return write_version(merged, table_dir, version)
