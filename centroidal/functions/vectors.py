"""Column builders for dense vectors stored as ``array<double>``.

Everything here returns a :class:`pyspark.sql.Column`, so the work stays in the
JVM and inside whole-stage code generation wherever the dimension is known and
the expressions can be unrolled.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest finite double: the shift of a centroid that vanished or changed length.
MAX_DOUBLE = sys.float_info.max

# Above this dimension the unrolled forms would make plans too large to compile
# well, so the array forms based on higher-order functions take over.
UNROLL_LIMIT = 128

Metric = Callable[[Sequence[Column], Sequence[Column]], Column]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinates(features: Column | str, dim: int) -> list[Column]:
    """The first ``dim`` elements of a vector column as scalar columns."""
    f = _col(features)
    return [F.get(f, i) for i in range(dim)]


def literal_coordinates(values: Sequence[float]) -> list[Column]:
    return [F.lit(float(v)) for v in values]


def _left_sum(terms: Sequence[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def squared_euclidean(x: Sequence[Column], c: Sequence[Column]) -> Column:
    """Sum of squared differences, added left to right."""
    return _left_sum([(a - b) * (a - b) for a, b in zip(x, c, strict=True)])


def euclidean(x: Sequence[Column], c: Sequence[Column]) -> Column:
    """Euclidean distance, the square root of :func:`squared_euclidean`."""
    return F.sqrt(squared_euclidean(x, c))


def manhattan(x: Sequence[Column], c: Sequence[Column]) -> Column:
    """Sum of absolute differences, added left to right."""
    return _left_sum([F.abs(a - b) for a, b in zip(x, c, strict=True)])


def _squared(x: Sequence[Column], c: Sequence[Column]) -> Column:
    return squared_euclidean(x, c)


METRICS: dict[str, Metric] = {"euclidean": euclidean, "manhattan": manhattan, "squared_euclidean": _squared}


def resolve_metric(metric: str | Metric) -> Metric:
    """Turn a metric name into its builder; a callable is taken as it is.

    A caller's metric takes two equally long lists of scalar columns (point and
    centroid coordinates) and returns a double column, so it is inlined into the
    plan like the built-in ones.
    """
    if callable(metric):
        return metric
    try:
        return METRICS[metric]
    except KeyError:
        raise ValueError(f"unknown metric {metric!r}; use one of {sorted(METRICS)} or a callable") from None


def l1_shift(old: Column | str, new: Column | str) -> Column:
    """L1 movement between two vectors, or the largest double when ``new`` is
    null or the two lengths differ."""
    o, n = _col(old), _col(new)
    summed = F.aggregate(
        F.zip_with(o, n, lambda a, b: F.abs(a - b)), F.lit(0.0), lambda s, v: s + v
    )
    return F.when(n.isNull() | o.isNull() | (F.size(o) != F.size(n)), F.lit(MAX_DOUBLE)).otherwise(summed)


def normalized(features: Column | str) -> Column:
    """The vector with ``-0.0`` turned into ``0.0``, the key for value equality."""
    return F.transform(_col(features), lambda v: v + F.lit(0.0))


def value_set(features: Column | str) -> Column:
    """The distinct values of a vector in ascending order, ``-0.0`` as ``0.0``.

    Two vectors with the same value set hold the same numbers whatever their
    order or repetition.
    """
    return F.array_sort(F.array_distinct(normalized(features)))


def invalid_reason(features: str, dim: int) -> Column:
    """First reason a vector cannot be clustered, or null when it is valid.

    ``null_vector``, ``wrong_length`` (not exactly ``dim`` elements),
    ``null_element`` and ``non_finite`` (NaN or an infinity), in that order.
    The element checks are unrolled for short vectors so they stay in
    generated code.
    """
    f = f"`{features}`"
    if dim <= UNROLL_LIMIT:
        xs = [f"get({f}, {i})" for i in range(dim)]
        has_null = " OR ".join(f"{x} IS NULL" for x in xs)
        non_finite = " OR ".join(f"isnan({x}) OR abs({x}) = double('inf')" for x in xs)
    else:
        has_null = f"exists({f}, x -> x IS NULL)"
        non_finite = f"exists({f}, x -> isnan(x) OR abs(x) = double('inf'))"
    return F.expr(
        f"CASE WHEN {f} IS NULL THEN 'null_vector' WHEN size({f}) != {dim} THEN 'wrong_length' "
        f"WHEN {has_null} THEN 'null_element' WHEN {non_finite} THEN 'non_finite' END"
    )


def sql_double(v: float) -> str:
    """A double as SQL literal text that parses back to the same value."""
    v = float(v)
    if v != v or v in (float("inf"), float("-inf")):
        return f"CAST('{'NaN' if v != v else ('Infinity' if v > 0 else '-Infinity')}' AS DOUBLE)"
    return f"({v!r}D)"


def sql_distance(metric: str, xs: Sequence[str], cs: Sequence[str]) -> str:
    """SQL text of a built-in metric between coordinate expressions, summed
    left to right. Text is parsed once on the JVM, which keeps plan building
    cheap even for thousands of terms."""
    if metric == "euclidean":
        return "sqrt(" + " + ".join(f"(({x}) - {c}) * (({x}) - {c})" for x, c in zip(xs, cs, strict=True)) + ")"
    if metric == "squared_euclidean":
        return "(" + " + ".join(f"(({x}) - {c}) * (({x}) - {c})" for x, c in zip(xs, cs, strict=True)) + ")"
    if metric == "manhattan":
        return "(" + " + ".join(f"abs(({x}) - {c})" for x, c in zip(xs, cs, strict=True)) + ")"
    raise ValueError(f"unknown metric {metric!r}")


def sql_array_distance(metric: str, x: str, c: str) -> str:
    """SQL text of a built-in metric between two array expressions."""
    if metric in ("euclidean", "squared_euclidean"):
        body = f"aggregate(zip_with({x}, {c}, (a, b) -> (a - b) * (a - b)), 0D, (s, v) -> s + v)"
        return f"sqrt({body})" if metric == "euclidean" else body
    if metric == "manhattan":
        return f"aggregate(zip_with({x}, {c}, (a, b) -> abs(a - b)), 0D, (s, v) -> s + v)"
    raise ValueError(f"unknown metric {metric!r}")
