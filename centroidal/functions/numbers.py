"""Parsing and printing of the comma-separated number text used by point,
truth, centroid and assignment files.

Parsing accepts what a JVM ``Double.parseDouble`` accepts for plain decimals
(sign, digits with an optional point, optional exponent, an optional trailing
type letter) and, where asked, ``NaN`` and ``Infinity`` with an optional sign.
Printing writes doubles the way a JVM prints them, with the fewest significant
digits that read back to the same double. Both work on batches of lines. Their code runs
in tasks and travels with the job, so executors need no installed copy of this package.
"""

from __future__ import annotations

import re
import sys
from math import inf, isfinite, nan

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A finite decimal: optional sign, digits with an optional point (or a point and
# digits), optional exponent, optional trailing d, D, f or F.
DECIMAL = re.compile(rb"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?")
# Non-finite spellings a JVM parses; case matters.
SPECIAL = {sign + name: value for name, value in ((b"NaN", nan), (b"Infinity", inf)) for sign in (b"", b"+")} | {b"-NaN": nan, b"-Infinity": -inf}
# Characters trimmed from both ends of a field: everything up to U+0020.
TRIMMED = bytes(range(0x21))
# Lines of these characters alone hold decimals wherever Python reads a number.
PLAIN = re.compile(rb"[0-9+\-.eE, ]*")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _value(field: bytes) -> float | None:
    decimal = DECIMAL.fullmatch(field)
    if not decimal:
        return SPECIAL.get(field)
    value = float(decimal[1])
    return value if isfinite(value) else None


def _values(line: bytes) -> list[float | None]:
    """The numbers between the commas, without empty fields at the end (as
    ``String.split`` drops them); None for a field that is no number, or too large."""
    line = line.rstrip(b",")
    fields = line.split(b",") if line else []
    if PLAIN.fullmatch(line):
        try:
            values = [float(field) for field in fields]
            if inf not in values and -inf not in values:
                return values
        except ValueError:
            pass
    return [_value(field.strip(TRIMMED)) for field in fields]


def parse_vector(text: Column | str) -> Column:
    """Struct describing the comma-separated fields of a text, each trimmed:

    ``n_fields``, ``numeric`` (every field is a decimal within the range of
    doubles, NaN or Infinity), ``finite`` (no NaN or Infinity among them) and
    ``values`` (the doubles, null for a field that is no such number).

    Select it as a column before using its parts: each mention parses the text. It
    counts as non-deterministic, so that a filter on its parts doesn't parse it again.
    """

    @F.arrow_udf("array<double>")
    def parsed(lines: pa.Array) -> pa.Array:
        return pa.array([None if line is None else _values(line) for line in lines.to_pylist()], pa.list_(pa.float64()))

    # An array of one, so that the line is parsed once and described from its values.
    return F.transform(
        F.array(parsed.asNondeterministic()(_col(text).cast("binary"))),
        lambda v: F.struct(
            F.size(v).alias("n_fields"),
            F.forall(v, lambda x: x.isNotNull()).alias("numeric"),
            F.forall(v, lambda x: F.abs(x) < F.lit(inf)).alias("finite"),
            v.alias("values"),
        ),
    )[0]


def point_line_reason(parsed: Column, dim: int) -> Column:
    """Why a parsed point line cannot become a valid vector, null if it can."""
    return (
        F.when(parsed["n_fields"] == 0, F.lit("blank"))
        .when(~parsed["numeric"], F.lit("not_numeric"))
        .when(parsed["n_fields"] != dim, F.lit("wrong_length"))
        .when(~parsed["finite"], F.lit("non_finite"))
    )


def strict_vector(parsed: Column, line_id: Column, what: str = "line") -> Column:
    """The parsed vector, or a task failure naming the line when it has no
    fields or a field that is not a number."""
    bad = (parsed["n_fields"] == 0) | ~parsed["numeric"]
    message = F.concat(F.lit(f"unparseable {what} "), line_id.cast("string"))
    return F.when(bad, F.raise_error(message).cast("array<double>")).otherwise(parsed["values"])


def _text(v: float) -> str:
    if v == 0 or 1e-3 <= abs(v) < 1e7:
        return repr(v)
    if not isfinite(v):
        return "NaN" if v != v else "Infinity" if v > 0 else "-Infinity"
    digits, exponent = np.format_float_scientific(v, trim="0").split("e")
    return f"{digits}E{int(exponent)}"


def format_double(v: Column | str) -> Column:
    """Print a double as a JVM does, with the fewest digits that round-trip.

    Plain notation with at least one digit after the point when
    ``1e-3 <= |v| < 1e7``; otherwise one digit, a point, more digits and
    ``E`` with the exponent (``1.0E-4``). Zeros, NaN and infinities print as
    ``0.0``, ``-0.0``, ``NaN``, ``Infinity`` and ``-Infinity``.
    """

    @F.arrow_udf("string")
    def run(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else _text(v) for v in values.to_pylist()], pa.string())

    return run(_col(v))


def format_vector(features: Column | str) -> Column:
    """Comma-joined text of a vector's numbers, as :func:`format_double` prints
    them, without spaces; null elements are left out."""

    @F.arrow_udf("string")
    def run(vectors: pa.Array) -> pa.Array:
        return pa.array([None if v is None else ",".join([_text(x) for x in v if x is not None]) for v in vectors.to_pylist()], pa.string())

    return run(_col(features))
