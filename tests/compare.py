"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["readings", "annotations", "models", "reading_lines", "annotation_lines", "run_lines"]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v + 0.0, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)) and type(v).__name__ in ("Decimal", "int"):
        return int(v)
    return v


def rows_of(records, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in records), key=repr)


def assert_same(spark_df, tables_dir: str, sql: str, places: int = 6) -> None:
    cols, expected = duck(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = rows_of(spark_df.collect(), places)
    want = rows_of(expected, places)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
