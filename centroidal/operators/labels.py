"""Ground-truth labels keyed by vector value.

Vectors are compared element by element with ``-0.0`` equal to ``0.0`` (the
``exact`` rule), or as sets of values whatever their order or repetition (the
loose ``value_set`` rule). Among repeated vectors the latest line wins. Truth
is reduced to one row per key before any lookup, so a lookup never multiplies
points. Both reductions are two-phase aggregates: a hot vector (the all-zero
one) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import normalized, value_set


def match_key(features: str = "features", match: str = "exact") -> Column:
    if match == "exact":
        return normalized(features)
    if match == "value_set":
        return value_set(features)
    raise ValueError(f"match must be 'exact' or 'value_set', not {match!r}")


def _per_key(truth: DataFrame, match: str, order: str, with_labels: bool = False) -> DataFrame:
    """Truth reduced to one row per vector key: ``(key, w, n_lines, n_labels
    [, labels])`` where ``w`` is the struct of the latest line.

    Two aggregation levels, both combined map-side: first per (key, label),
    which also yields the distinct labels, then per key.
    """
    keyed = truth.select(
        match_key("features", match).alias("key"), F.col(order).alias("line_order"), "features", "label"
    )
    per_label = keyed.groupBy("key", "label").agg(
        F.max_by(F.struct("line_order", "features"), "line_order").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    latest = F.struct(
        F.col("top.line_order").alias("line_order"), F.col("top.features").alias("features"), "label"
    )
    aggs = [
        F.max_by(latest, "top.line_order").alias("w"),
        F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_labels"),
    ]
    if with_labels:
        aggs.append(F.array_sort(F.collect_list("label")).alias("labels"))
    return per_label.groupBy("key").agg(*aggs)


def latest_labels(truth: DataFrame, match: str = "exact", order: str = "line_order") -> DataFrame:
    """One row per vector key: ``(key, line_order, features, label, n_lines, n_labels)``.

    ``truth`` holds ``(line_order, features, label)``; the row with the largest
    ``line_order`` of each key gives label and features. Labels are kept and
    compared exactly.
    """
    return _per_key(truth, match, order).select(
        "key", "w.line_order", "w.features", "w.label", "n_lines", "n_labels"
    )


def label_conflicts(truth: DataFrame, match: str = "exact") -> DataFrame:
    """Vector keys holding at least two distinct labels, with the sorted list
    of those labels (bounded by the distinct labels of one vector)."""
    return _per_key(truth, match, "line_order", with_labels=True).where(F.col("n_labels") >= 2).select(
        F.col("w.line_order").alias("line_order"),
        F.col("w.features").alias("features"),
        "n_lines",
        "labels",
        F.col("w.label").alias("latest_label"),
    )


def attach_labels(
    points: DataFrame,
    truth: DataFrame,
    match: str = "exact",
    on_missing: str = "drop",
) -> DataFrame:
    """Each point with the label of its vector: the point's columns plus
    ``label`` and ``line_order``.

    ``on_missing='drop'`` leaves unlabelled points out; ``'null'`` keeps them
    with null labels; ``'error'`` fails the job when a point has no label.
    The truth side is reduced to one row per key first, so no point gains a
    row; the join strategy (broadcast or sort-merge, with skew splitting of a
    hot key) is left to adaptive execution, which sees the real sizes.
    """
    labels = latest_labels(truth, match).select("key", "label", "line_order")
    keyed = points.withColumn("_key", match_key("features", match))
    how = "inner" if on_missing == "drop" else "left"
    out = keyed.join(labels, keyed["_key"] == labels["key"], how).drop("_key", "key")
    if on_missing == "error":
        out = out.withColumn(
            "label",
            F.when(
                F.col("line_order").isNull(),
                F.raise_error(F.concat(F.lit("no truth label for point "), F.col("point_id").cast("string"))),
            ).otherwise(F.col("label")),
        )
    elif on_missing not in ("drop", "null"):
        raise ValueError("on_missing must be 'drop', 'null' or 'error'")
    return out


def unlabeled_points(points: DataFrame, truth: DataFrame, match: str = "exact") -> DataFrame:
    """Points whose vector has no truth label (an anti-join)."""
    keys = latest_labels(truth, match).select("key")
    keyed = points.withColumn("_key", match_key("features", match))
    return keyed.join(keys, keyed["_key"] == keys["key"], "left_anti").drop("_key")


def value_set_groups(truth: DataFrame) -> DataFrame:
    """Per value set: rows holding it and the distinct vectors that share it."""
    per_vector = truth.groupBy(value_set("features").alias("key"), normalized("features").alias("vec")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_vector.groupBy("key").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_vectors"))


def merge_labels(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new truth rows into existing ones, one row per vector.

    ``base`` and ``updates`` hold ``(line_order, features, label)``; every
    update is newer than every base row. Returns ``(features, label, origin,
    n_rows)`` with ``origin`` naming the input of the winning row.
    """
    both = base.select(F.lit(0).alias("origin_rank"), "line_order", "features", "label").unionByName(
        updates.select(F.lit(1).alias("origin_rank"), "line_order", "features", "label")
    )
    keyed = both.select(normalized("features").alias("key"), "origin_rank", "line_order", "features", "label")
    return keyed.groupBy("key").agg(
        F.max_by(F.struct("features", "label", "origin_rank"), F.struct("origin_rank", "line_order")).alias("w"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(
        F.col("w.features").alias("features"),
        F.col("w.label").alias("label"),
        F.when(F.col("w.origin_rank") == 1, F.lit("update")).otherwise(F.lit("base")).alias("origin"),
        "n_rows",
    )
