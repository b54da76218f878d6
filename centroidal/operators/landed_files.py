"""Landed text files: what they hold, and which of them repeat an earlier one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines of a file that are numbered together.
BLOCK = 100_000
#: Checksums are numbers below this prime; three of them tell files apart.
PRIME = (1 << 31) - 1
SEEDS = (1, 2, 3)


def _sum(column: Column | str) -> Column:
    return F.sum(column) % PRIME


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per ``file_path``: ``landed_at`` (the smallest), ``n_lines``, ``n_accepted`` (lines
    without a ``reason``) and ``fingerprint``, which is equal for files that hold the same
    values in the same order, by ``line_no`` and then ``line_id``, and differs otherwise.

    A file is summed up in blocks of line numbers, so a huge one is spread over tasks. A
    line adds its hash times its place to a checksum. A block's places count from 1; the
    lines before the block then add their number times the sum of its hashes.
    """
    block = F.floor(F.col("line_no") / BLOCK)
    order = Window.partitionBy("file_path", "block").orderBy("line_no", "line_id")
    hashes = {s: F.pmod(F.xxhash64(F.lit(s), "value"), F.lit(PRIME)) for s in SEEDS}
    placed = lines.select(
        "file_path", block.alias("block"), "line_no", "line_id", "landed_at", F.col("reason").isNull().alias("accepted"),
        *[h.alias(f"h{s}") for s, h in hashes.items()],
    ).withColumn("place", F.row_number().over(order).cast("long") % PRIME)
    blocks = placed.groupBy("file_path", "block").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("accepted"),
        *[_sum(f"h{s}").alias(f"h{s}") for s in SEEDS],
        *[_sum(F.col(f"h{s}") * F.col("place") % PRIME).alias(f"p{s}") for s in SEEDS],
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)) % PRIME
    return blocks.withColumn("before", before).groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"), F.sum("n").alias("n_lines"), F.sum("accepted").alias("n_accepted"),
        F.array(F.sum("n"), *[_sum((F.col(f"p{s}") + F.col("before") * F.col(f"h{s}")) % PRIME) for s in SEEDS]).alias("fingerprint"),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """``(file_path, landed_at, n_lines, n_accepted, n_rejected, copy_of)`` for every file of
    ``lines(file_path, line_no, line_id, value, landed_at, reason)``.

    Of equal files the first to land is the original, ties to the smallest path;
    ``copy_of`` names it for the others. White space and number style count.
    """
    files = file_fingerprints(lines)
    originals = files.groupBy("fingerprint").agg(F.min(F.struct("landed_at", "file_path")).alias("original"))
    path = F.col("original.file_path")
    return files.join(originals, "fingerprint").select(
        "file_path", "landed_at", "n_lines", "n_accepted", (F.col("n_lines") - F.col("n_accepted")).alias("n_rejected"),
        F.when(path != F.col("file_path"), path).alias("copy_of"),
    )
