"""Tables in buckets, whose updates rewrite only the buckets that they touch.

A bucket has two slots, and a small versioned map names the current slot of each. An
update writes the new rows of its buckets to the slots that aren't current, and then
makes all of them current at once with the next version of the map. A run that fails in
between leaves the table as it was. No row is kept more than twice, and a reader's rows
stay in place until the second update of their bucket after it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.sources.versioned import latest_version, version_number, write_version

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def replace_by(*key: str) -> Merge:
    """Merge rule of an upsert: new rows take the place of stored ones with equal ``key``."""
    return lambda stored, new: stored.join(new.select(*key), list(key), "left_anti").unionByName(new)


class BucketTable:
    """A table of ``schema`` under ``path``. Each row's ``bucket``, a whole number, must
    follow from its key; buckets of up to some million rows keep updates small."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._maps: list[str] = []  # versions of the map that this object wrote

    def _slots(self, below: int | None = None) -> tuple[dict[int, int], int]:
        path = latest_version(self.spark, f"{self.path}/slots", below)
        if path is None:
            return {}, -1
        rows = self.spark.read.schema("bucket long, slot int").parquet(path).collect()
        return {r.bucket: r.slot for r in rows}, version_number(path)

    def _read(self, slots: dict[int, int]) -> DataFrame:
        schema = f"{self.schema}, bucket long, slot int"
        if not slots:
            return self.spark.createDataFrame([], schema).drop("slot")
        paths = [f"{self.path}/rows/bucket={b}/slot={s}" for b, s in slots.items()]
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*paths).drop("slot")

    def read(self) -> DataFrame:
        """The current rows, without their buckets."""
        return self._read(self._slots()[0]).drop("bucket")

    def update(self, rows: DataFrame, merge: Merge, version: int | None = None) -> list[int]:
        """Merge ``rows``, which have a ``bucket``, into the table; returns the buckets written.

        ``merge(stored, new)`` gets the stored rows of these buckets and returns what they
        hold from now on, at least one row for each. With a ``version``, the update starts
        from the state before that version, so that repeating the newest one changes
        nothing. ``rows`` is read several times: persist it."""
        slots, last = self._slots(version)
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        if touched:
            target = {b: 1 - slots.get(b, 1) for b in touched}
            merged = merge(self._read({b: slots[b] for b in touched if b in slots}), rows)
            dealt = merged.join(F.broadcast(self.spark.createDataFrame(list(target.items()), "bucket long, slot int")), "bucket")
            writer = dealt.repartition("bucket").write.partitionBy("bucket", "slot").mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/rows")
            slots |= target
        current = self.spark.createDataFrame(list(slots.items()), "bucket long, slot int")
        self._maps.append(write_version(current.coalesce(1), f"{self.path}/slots", last + 1 if version is None else version))
        self._forget()
        return touched

    def _forget(self) -> None:
        """Remove maps that this object wrote, but for the newest two: repeating an
        update needs the one before it."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        while len(self._maps) > 2:
            old = self._maps.pop(0)
            if old not in self._maps:
                path = hadoop(old)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
