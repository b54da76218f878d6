"""Headerless text formats: point lines, truth lines, centroid lines and the
nested-tuple assignment lines of a finished run.

The parsers take a DataFrame of lines (``value`` plus an id column), so they
work the same on files read with ``spark.read.text`` and on line tables that
were already landed. Strict readers fail the job with an error that names a
bad line; lenient ones split lines into accepted rows and a quarantine with a
reason per line. Numbers are parsed a batch of lines at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.functions.numbers import (
    format_vector,
    parse_vector,
    point_line_reason,
    strict_vector,
)
from centroidal.functions.vectors import normalized

# The form of one assignment line: (c1,...,cd,(x1,...,xd,1))
ASSIGNMENT_PATTERN = r"^\((.*),\((.*),1\)\)\z"
# A truth line splits at its last comma into vector text and a raw label.
TRUTH_PATTERN = r"(?s)^(.*),([^,]*)\z"


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(line_id, file_path, line_no, value, landed_at)``.

    ``line_id`` is assigned on the scan, before any shuffle, and increases
    within a file; it is unique but depends on how the files were split.
    ``line_no`` is unknown for split files and left null; ``landed_at`` is the
    file's modification time. ``file_order`` orders lines as the files read
    (path, then block within the file, then line), which split packing does
    not preserve for ``line_id``.
    """
    line_id = F.monotonically_increasing_id()
    return spark.read.text(path).select(
        line_id.alias("line_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        "value",
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.struct(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            line_id.alias("line"),
        ).alias("file_order"),
    )


def read_points(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Strict point scan: ``(point_id, features)``; any blank line or
    non-numeric field fails the read. NaN and Infinity parse as such; length
    and finiteness are checked later by the vector check."""
    parsed = lines.select(F.col(id_col).alias("point_id"), parse_vector("value").alias("_p"))
    vectors = parsed.select("point_id", strict_vector(F.col("_p"), F.col("point_id"), "point line").alias("features"))
    return vectors.where(F.col("features").isNotNull())  # a filter can't be pruned, so every read checks its lines


def read_labeled_points(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Strict truth scan: ``(line_order, features, label)``; the label is the
    raw text after the last comma. A line without a comma or with a bad
    vector part fails the read."""
    has_comma = F.col("value").contains(",")
    vec_text = F.regexp_extract("value", TRUTH_PATTERN, 1)
    label = F.regexp_extract("value", TRUTH_PATTERN, 2)
    parsed = lines.withColumn("_p", parse_vector(vec_text))
    bad_id = F.col(id_col)
    features = F.when(
        ~has_comma, F.raise_error(F.concat(F.lit("truth line without a comma "), bad_id.cast("string"))).cast("array<double>")
    ).otherwise(strict_vector(F.col("_p"), bad_id, "truth line"))
    return parsed.select(F.col(id_col).alias("line_order"), features.alias("features"), label.alias("label")).where(F.col("features").isNotNull())


def classify_point_lines(lines: DataFrame, dim: int = 8) -> DataFrame:
    """Point lines with ``features`` (when usable) and ``reason`` (null when
    the line becomes a valid vector): ``blank``, ``not_numeric``,
    ``wrong_length`` or ``non_finite``, the first that applies."""
    return lines.withColumn("_p", parse_vector("value")).select(
        *[c for c in lines.columns],
        point_line_reason(F.col("_p"), dim).alias("reason"),
        F.col("_p.values").alias("features"),
    )


def ingest_point_lines(lines: DataFrame, dim: int = 8) -> tuple[DataFrame, DataFrame]:
    """Split landed point lines into accepted points and a quarantine.

    Returns ``(points, rejected)``: points ``(point_id, file_path, line_no,
    features, landed_at)`` and rejects ``(line_id, file_path, line_no,
    reason)``. Identical lines, also from retried files, stay separate rows.
    """
    return ingest_point_lines_from(classify_point_lines(lines, dim))


def ingest_point_lines_from(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`ingest_point_lines` over lines already classified by
    :func:`classify_point_lines` (for instance a persisted frame)."""
    points = classified.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("point_id"), "file_path", "line_no", "features", "landed_at"
    )
    rejected = classified.where(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no", "reason")
    return points, rejected


def classify_truth_lines(lines: DataFrame) -> DataFrame:
    """Truth lines with ``features``, raw ``label`` and ``reason`` (null when
    accepted): ``no_comma``, ``blank`` or ``not_numeric``."""
    vec_text = F.regexp_extract("value", TRUTH_PATTERN, 1)
    with_p = lines.withColumn("_p", parse_vector(vec_text))
    reason = (
        F.when(~F.col("value").contains(","), F.lit("no_comma"))
        .when(F.col("_p.n_fields") == 0, F.lit("blank"))
        .when(~F.col("_p.numeric"), F.lit("not_numeric"))
    )
    return with_p.select(
        *lines.columns,
        reason.alias("reason"),
        F.col("_p.values").alias("features"),
        F.regexp_extract("value", TRUTH_PATTERN, 2).alias("label"),
    )


def ingest_truth_lines(lines: DataFrame, order: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """Accepted truth lines ``(line_order, features, label)`` and rejects
    ``(line_id, file_path, line_no, reason)``; ``order`` names the column that
    tells a later line from an earlier one."""
    return ingest_truth_lines_from(classify_truth_lines(lines), order)


def ingest_truth_lines_from(classified: DataFrame, order: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """:func:`ingest_truth_lines` over lines already classified by
    :func:`classify_truth_lines` (for instance a persisted frame)."""
    accepted = classified.where(F.col("reason").isNull()).select(F.col(order).alias("line_order"), "features", "label")
    rejected = classified.where(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no", "reason")
    return accepted, rejected


def parse_assignment_lines(lines: DataFrame) -> DataFrame:
    """Assignment lines with ``centroid`` and ``features`` parsed, and
    ``ok`` telling whether the line has the nested-tuple form with numbers."""
    parts = {name: parse_vector(F.regexp_extract("value", ASSIGNMENT_PATTERN, i)) for i, name in ((1, "_c"), (2, "_p"))}
    c, p = F.col("_c"), F.col("_p")
    ok = F.col("value").rlike(ASSIGNMENT_PATTERN) & c["numeric"] & p["numeric"] & (c["n_fields"] > 0) & (p["n_fields"] > 0)
    return lines.withColumns(parts).select(
        *lines.columns,
        ok.alias("ok"),
        F.when(ok, c["values"]).alias("centroid"),
        F.when(ok, p["values"]).alias("features"),
    )


def number_centroids(df: DataFrame, keys: list[str], centroid: str = "centroid") -> DataFrame:
    """Distinct centroids per key group, numbered ``0, 1, ...`` in ascending
    lexicographic order of their coordinates (``-0.0`` equal to ``0.0``).
    The window runs over distinct centroids only: k rows per run."""
    distinct = df.select(*keys, normalized(centroid).alias("_ckey")).distinct()
    w = Window.partitionBy(*keys).orderBy("_ckey")
    return distinct.select(*keys, "_ckey", (F.dense_rank().over(w) - 1).cast("int").alias("cluster_id"))


def read_assignments(run_lines: DataFrame, strict: bool = True) -> DataFrame:
    """Assignment lines of finished runs: ``(run_id, line_id, cluster_id,
    centroid, features)``.

    A run is finished when it has centroid lines. Every part file is read. A
    malformed line of a finished run fails the read when ``strict``.
    """
    finished = run_lines.where(F.col("kind") == "centroids").select("run_id").distinct()
    lines = run_lines.where(F.col("kind") == "assignments").join(finished, "run_id", "left_semi")
    parsed = parse_assignment_lines(lines.select("run_id", "line_id", "value"))
    if strict:
        bad = parsed.where(~F.col("ok")).select("line_id").limit(1).collect()
        if bad:
            raise ValueError(f"malformed assignment line {bad[0].line_id}")
    parsed = parsed.where("ok")
    keyed = parsed.withColumn("_ckey", normalized("centroid"))
    ids = number_centroids(keyed, ["run_id"])
    return keyed.join(ids, ["run_id", "_ckey"]).select("run_id", "line_id", "cluster_id", "centroid", "features")


def read_centroids(run_lines: DataFrame) -> DataFrame:
    """Centroid lines of every run: ``(run_id, cluster_id, centroid)``,
    numbered per run in ascending lexicographic order, equal centroids in
    line order. A line that does not parse fails the read."""
    lines = run_lines.where(F.col("kind") == "centroids").withColumn("_p", parse_vector("value"))
    with_run = lines.select(
        "run_id", "line_id", strict_vector(F.col("_p"), F.col("line_id"), "centroid line").alias("centroid")
    )
    w = Window.partitionBy("run_id").orderBy(normalized("centroid"), F.col("line_id"))
    return with_run.select("run_id", (F.row_number().over(w) - 1).cast("int").alias("cluster_id"), "centroid")


def centroid_lines(centroids: DataFrame) -> DataFrame:
    """One text line per centroid: coordinates joined by commas, each printed
    with the fewest digits that read back to the same double."""
    return centroids.withColumn("line", format_vector("centroid"))


def assignment_lines(assigned: DataFrame, centroids: Sequence[tuple[int, Sequence[float]]], features: str = "features") -> DataFrame:
    """One ``(c1,...,cd,(x1,...,xd,1))`` line per point of ``assigned``, with the
    centroid of its ``cluster_id``. Each centroid is printed once, not for every point."""
    model = assigned.sparkSession.createDataFrame(centroids, "cluster_id int, centroid array<double>")
    printed = F.broadcast(centroid_lines(model).select("cluster_id", F.col("line").alias("_centroid")))
    line = F.concat(F.lit("("), "_centroid", F.lit(",("), format_vector(features), F.lit(",1))"))
    return assigned.join(printed, "cluster_id").withColumn("line", line).drop("_centroid")


def write_lines(
    lines: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Write the ``line`` column as text part files; fails when ``path``
    exists unless ``mode='overwrite'``."""
    writer = lines.select(*(partition_by or []), "line").write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
