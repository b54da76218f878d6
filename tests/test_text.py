"""Number printing and parsing, line classification, strict reads and text
round trips."""

from __future__ import annotations

import math
import random
import re
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from centroidal.functions.numbers import format_double, format_vector
from centroidal.plans import history
from centroidal.sources import text as tx


def jvm_text(v: float) -> str:
    """How a JVM prints a double, from Python's shortest repr."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(v)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    e10 = len(digits) + exp - 1
    s = "-" if v < 0 else ""
    if 1e-3 <= abs(v) < 1e7:
        if e10 >= 0:
            return s + ds[: e10 + 1].ljust(e10 + 1, "0") + "." + (ds[e10 + 1 :] or "0")
        return s + "0." + "0" * (-e10 - 1) + ds
    return s + ds[0] + "." + (ds[1:] or "0") + "E" + str(e10)


def test_format_double_is_shortest_jvm_text(spark):
    rnd = random.Random(7)
    vals = [21.5, 1800.0, 0.0, -0.0, 1e-4, 1.2345e7, 1e7, 9999999.0, 0.001, 0.000999, 1e23, 2.82879384806159e17, 0.1 + 0.2]
    vals += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(64)))[0] for _ in range(2000)]
    vals += [round(rnd.uniform(-3000, 3000), 3) for _ in range(2000)]
    vals = [v for v in vals if not (math.isnan(v) or abs(v) < 1e-300)]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = df.select("v", format_double("v").alias("s")).collect()
    bad = [(r.v, r.s) for r in got if r.s != jvm_text(r.v)]
    assert not bad, bad[:5]
    back = df.select(format_double("v").cast("double").alias("b"), "v").where("b != v OR b IS NULL").count()
    assert back == 0


def test_the_smallest_doubles_print_with_the_fewest_digits(spark):
    row = spark.createDataFrame([([5e-324, None, 1.5, 1e-310],)], "v array<double>").select(format_vector("v"), format_double(F.get("v", 0))).first()
    assert list(row) == ["5.0E-324,1.5,1.0E-310", "5.0E-324"]


# Made-up point lines, some deliberately malformed (header, junk, byte-order
# mark, decimal commas), with the reason each should get.
LINES = [
    ("1,2,3,4,5,6,7,8", None),
    (" 1.5 ,1e3,2,3,4,5,6,7,", None),
    ("1.5d,2F,+3,-.5,7.,1e-3,0,-0.0", None),
    ("", "blank"),
    (",,,", "blank"),
    ("   ", "not_numeric"),
    ("temp_c,vib_mm_s,current_a,pressure_bar,rpm,power_kw,humidity_pct,noise_db", "not_numeric"),
    ("1,,2,3,4,5,6,7", "not_numeric"),
    ("nan,1,2,3,4,5,6,7", "not_numeric"),
    ("0x1p3,1,2,3,4,5,6,7", "not_numeric"),
    ("1,2,3,4,5,6,7,8,\r", "not_numeric"),  # the last field isn't empty before it is trimmed
    ("1e999,1,2,3,4,5,6,7", "not_numeric"),
    ("﻿1,2,3,4,5,6,7,8", "not_numeric"),
    ("1,2,3,4,5,6,7", "wrong_length"),
    ("1,2,3,4,5,6,7,8,9", "wrong_length"),
    ("1,5,2,5,3,5,4,5,5,5,6,5,7,5,8,5", "wrong_length"),
    ("NaN,1,2,3,4,5,6,7", "non_finite"),
    ("-Infinity,1,2,3,4,5,6,7", "non_finite"),
]


def _lines_df(spark, values):
    # Made-up file paths and line values for the test.
    rows = [(i + 1, "landing/x.csv", i + 1, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_path string, line_no bigint, value string, landed_at timestamp")


def test_point_line_reasons(spark):
    df = _lines_df(spark, [v for v, _ in LINES])
    got = {r.line_id: r.reason for r in tx.classify_point_lines(df).collect()}
    assert [got[i + 1] for i in range(len(LINES))] == [reason for _, reason in LINES]
    points, rejected = tx.ingest_point_lines(df)
    assert points.count() + rejected.count() == len(LINES)
    first = points.where("point_id = 2").collect()[0]
    assert first.features == [1.5, 1000.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]


def test_strict_read_fails_on_bad_line(spark):
    good = _lines_df(spark, ["1,2,,", " 1.5 ,1e3", "NaN,Infinity"])
    assert [r.features for r in tx.read_points(good).orderBy("point_id").collect()][:2] == [[1.0, 2.0], [1.5, 1000.0]]
    for bad in ["", "x,y", "1,,2", "1,2,\r", "1e999"]:
        with pytest.raises(Exception, match="unparseable point line"):
            tx.read_points(_lines_df(spark, ["1,2", bad])).collect()


def test_strict_reads_fail_without_the_vector(spark):
    lines = spark.createDataFrame([(1, "1,2,a"), (2, "x")], "line_id long, value string")
    for read, column in ((tx.read_points, "point_id"), (tx.read_labeled_points, "line_order")):
        with pytest.raises(Exception, match="line"):
            read(lines).count()
        with pytest.raises(Exception, match="line"):
            read(lines).select(column).collect()


def test_assignment_line_ends_at_its_last_parenthesis(spark):
    lines = _lines_df(spark, ["(1,2,(3,4,1))", "(1,2,(3,4,1))\r", "(1,2,(3,1e999,1))"])
    assert [r.ok for r in tx.parse_assignment_lines(lines).orderBy("line_id").collect()] == [True, False, False]


def test_truth_lines_split_at_last_comma(spark):
    df = _lines_df(spark, ["1,2,a", "1,2, b ", "1,2,", "5", "idle", "1;2;x", ""])
    got = {r.line_id: (r.reason, r.label) for r in tx.classify_truth_lines(df).collect()}
    assert got[1] == (None, "a") and got[2] == (None, " b ") and got[3] == (None, "")
    assert got[4][0] == "no_comma" and got[5][0] == "no_comma" and got[6][0] == "no_comma" and got[7][0] == "no_comma"
    with pytest.raises(Exception, match="truth line"):
        tx.read_labeled_points(df).collect()


def test_ingest_matches_python_rule(spark, sf001):
    """The accepted/rejected split of every landed line, against a plain
    Python statement of the rule."""
    number = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$")
    special = re.compile(r"^[+-]?(NaN|Infinity)$")

    def reason(value: str):
        fields = value.split(",")
        while fields and fields[-1] == "":
            fields.pop()
        fields = [f.strip("".join(chr(c) for c in range(0x21))) for f in fields]
        if not fields:
            return "blank"
        if not all(number.match(f) or special.match(f) for f in fields):
            return "not_numeric"
        if len(fields) != 8:
            return "wrong_length"
        if any(special.match(f) for f in fields):
            return "non_finite"
        return None

    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    want = {r.line_id: reason(r.value) for r in lines.select("line_id", "value").collect()}
    got = {r.line_id: r.reason for r in tx.classify_point_lines(lines).select("line_id", "reason").collect()}
    assert got == want


def test_centroid_text_round_trip(spark, sf001, scratch):
    lines = history.write_centroids_job(spark, sf001, out_dir=f"{scratch}/c")
    got = {(r.model_id, r.cluster_id): r.line for r in lines.collect()}
    final = history.final_centroids(spark.read.parquet(f"{sf001}/models.parquet")).collect()
    for r in final:
        parsed = [float(x) for x in got[(r.model_id, r.cluster_id)].split(",")]
        assert parsed == list(r.centroid)
    written = spark.read.text(f"{scratch}/c")
    assert written.count() == len(final)
    assert written.select("model_id").distinct().count() == 6
    with pytest.raises(Exception):
        history.write_centroids_job(spark, sf001, out_dir=f"{scratch}/c")
    history.write_centroids_job(spark, sf001, out_dir=f"{scratch}/c", mode="overwrite")


def test_assignment_text_round_trip(spark, sf001, scratch):
    from centroidal.plans import scoring

    lines = scoring.write_assignments_job(spark, sf001, out_dir=f"{scratch}/a")
    back = tx.parse_assignment_lines(tx.lines_from_files(spark, f"{scratch}/a"))
    assert back.where("NOT ok").count() == 0
    assert len(spark.read.text(f"{scratch}/a").inputFiles()) > 1
    members = back.groupBy(F.col("centroid")).agg(F.count(F.lit(1)).alias("n")).select("n").collect()
    sizes = lines.groupBy("cluster_id").count().collect()
    assert sorted(r.n for r in members) == sorted(r["count"] for r in sizes)
    features = {tuple(r.features) for r in back.select("features").collect()}
    valid = {tuple(r.features) for r in scoring.valid_readings(spark, sf001).select("features").collect()}
    assert features == valid


def test_later_truth_file_wins(spark, scratch):
    # Made-up truth files for the test; the second file relabels a vector.
    spark.createDataFrame([("1,2,a",), ("3,4,b",)], "value string").coalesce(1).write.text(f"{scratch}/t/part=0")
    spark.createDataFrame([("1,2,z",)], "value string").coalesce(1).write.text(f"{scratch}/t/part=1")
    accepted, _ = tx.ingest_truth_lines(tx.lines_from_files(spark, f"{scratch}/t"), "file_order")
    from centroidal.operators.labels import latest_labels

    got = {tuple(r.features): r.label for r in latest_labels(accepted).collect()}
    assert got == {(1.0, 2.0): "z", (3.0, 4.0): "b"}


NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$")
SPECIAL = re.compile(r"^[+-]?(NaN|Infinity)$")
TRIM = "".join(chr(c) for c in range(0x21))


def _fields(text: str) -> list[str]:
    fields = text.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return [f.strip(TRIM) for f in fields]


def _value(f: str) -> float:
    if SPECIAL.match(f):
        return float(f.replace("Infinity", "inf"))
    return float(f.rstrip("dDfF"))


def test_each_line_is_parsed_once(spark):
    """Filters and columns that use a parsed line share one parse, for every kind of line."""
    lines = spark.createDataFrame([], "line_id bigint, file_path string, line_no bigint, value string, landed_at timestamp")
    written = tx.parse_assignment_lines(lines).where("ok").select("line_id", "centroid", "features")
    for parsed, texts in ((tx.ingest_point_lines(lines)[0], 1), (tx.ingest_truth_lines(lines)[0], 1), (written, 2)):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"\bparsed\(", plan)) == texts, plan
