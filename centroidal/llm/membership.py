"""Joins of large rows with a list of ids that few of them are in.

A bitmap of fixed size holds a hash of every listed id. Rows whose id isn't in it
are decided where they are read; only the others are shuffled and joined. The
bitmap stays at `BITS` bits for any list: a longer list lets more rows through to
the join, and the result is the same."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.llm.words import mix

BITS = 1 << 25


def _bits(ids: pa.Array) -> np.ndarray:
    return mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) >> np.uint64(64 - BITS.bit_length() + 1)


def _listed(ids: DataFrame, key: str):
    """A column function that is true for all ids of the list and for few others."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(BITS, dtype=bool)
        for batch in batches:
            bits[_bits(batch[key])] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bits"])

    packed = np.zeros(BITS // 8, dtype=np.uint8)
    for row in ids.select(F.col(key).cast("long").alias(key)).coalesce(4).mapInArrow(collect, "bits binary").toLocalIterator():
        packed |= np.frombuffer(row.bits, dtype=np.uint8)

    @F.arrow_udf("boolean")
    def run(column: pa.Array) -> pa.Array:
        at = _bits(column)
        return pa.array((packed[at >> np.uint64(3)] >> (7 - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1)

    return run


def maybe_in(rows: DataFrame, key: str, ids: DataFrame, ids_key: str) -> DataFrame:
    """All rows whose `key` is listed, and few others: what a join has to read."""
    return rows.where(_listed(ids, ids_key)(rows[key]))


def without(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose `key` isn't in the column `key` of `ids`; null keys stay."""
    listed = _listed(ids, key)
    rest = rows.where(listed(rows[key])).join(ids.hint("merge"), key, "left_anti")
    return rows.where(~listed(rows[key])).union(rest.select(*rows.columns))
