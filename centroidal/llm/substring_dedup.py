"""Remove passages that stand earlier in the corpus, exactly and at any length.

A window of `WINDOW` consecutive words is repeated when the same words also start
earlier: in a text with a smaller id, or further up in the same text. Every word that a
repeated window covers is removed; windows are judged on the texts as they came.

Windows are not shuffled one by one. Each has a seed, the smallest hash of its short
word runs, so equal windows have equal seeds. Neighbouring windows with the same seed
form a segment, and only segments whose seed occurs again go on:

* equal segments are repeated as a whole, except the first one;
* segments that share a seed but differ, first occurrences alone, are dealt by seed to
  shards. Each shard is a compressed index of its segments, and backward search finds
  which of their windows stand earlier in it.

A passage that a third of all texts share is summed up before it is shuffled, and its
segments are joined by sort-merge, which Spark splits when one key is large. A shard that
a common seed makes too large is cut into parts, each with its own index; only windows
that are the first of their kind in such a part are then compared across parts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.fm_index import FMIndex
from centroidal.llm.graph import saved
from centroidal.llm.membership import maybe_in
from centroidal.llm.words import Words, mix, pieces, split_words
from centroidal.sources.tables import table

WINDOW, RUN = 20, 4
SHARD_WORDS = 500_000
LONGEST = 4096  # windows of a segment that are indexed as one sequence
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _segments(words: Words) -> tuple[np.ndarray, ...]:
    """Row, first word, number of windows, seed and content hash of every segment, and
    whether its seed stands in it more than once, as in a text that repeats one word."""
    h, owner = words.hashes, words.owner()
    count = len(h) - WINDOW + 1
    if count <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    runs = np.zeros(len(h) - RUN + 1, dtype=np.uint64)
    for i in range(RUN):
        runs = runs * _ODD + h[i : len(h) - RUN + 1 + i]
    runs = mix(runs)
    best, place = runs[:count].copy(), np.arange(count)
    for i in range(1, WINDOW - RUN + 1):
        lower = runs[i : i + count] < best
        best = np.where(lower, runs[i : i + count], best)
        place = np.where(lower, np.arange(i, i + count), place)
    valid = owner[:count] == owner[WINDOW - 1 :]
    new, moved = valid.copy(), np.zeros(count, dtype=np.int64)
    new[1:] &= ~valid[:-1] | (best[1:] != best[:-1]) | (owner[1:count] != owner[: count - 1])
    moved[1:] = valid[1:] & ~new[1:] & (place[1:] != place[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], count)
    sizes = np.add.reduceat(valid, first) if len(first) else last
    sizes = np.minimum(sizes, last - first)
    loops = np.add.reduceat(moved, first) > 0 if len(first) else np.zeros(0, dtype=bool)
    powers = np.full(len(h) + 1, _ODD, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    inverse = np.full(len(h) + 1, np.uint64(pow(int(_ODD), -1, 1 << 64)), dtype=np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * powers[:-1])])
    content = mix((sums[first + sizes + WINDOW - 1] - sums[first]) * inverse[first] + sizes.astype(np.uint64))
    row = owner[first]
    return row, first - words.rows[row], sizes, best[first], content ^ mix(best[first]), loops


def _all_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        row, start, n, seed, content, loops = _segments(split_words(batch["text"]))
        columns = [batch["doc_id"].take(pa.array(row)), start.astype(np.int32), n.astype(np.int32), seed.view(np.int64), content.view(np.int64), loops]
        yield pa.RecordBatch.from_arrays([columns[0], *map(pa.array, columns[1:])], ["doc_id", "start", "n", "seed", "content", "loops"])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _asked_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the segments that `asked` lists for a text, long ones in pieces."""
    for batch in pieces(batches):
        words = split_words(batch["text"])
        asked, row = pc.list_flatten(batch["asked"]), pc.list_parent_indices(batch["asked"]).to_numpy()
        start, n = (pc.struct_field(asked, name).to_numpy().astype(np.int64) for name in ("start", "n"))
        cuts = -(-n // LONGEST)
        segment = np.repeat(np.arange(len(n)), cuts)
        skip = _ranges(np.zeros(len(n), dtype=np.int64), cuts) * LONGEST
        start, n = start[segment] + skip, np.minimum(n[segment] - skip, LONGEST)
        for at in range(0, len(n), LONGEST):
            some = slice(at, at + LONGEST)
            sizes = n[some] + WINDOW - 1
            hashes = words.hashes[_ranges(words.rows[row[segment[some]]] + start[some], sizes)]
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            columns = [
                batch["doc_id"].take(pa.array(row[segment[some]])),
                pa.array(start[some].astype(np.int32)),
                pc.struct_field(asked, "shard").take(pa.array(segment[some])),
                pc.struct_field(asked, "parts").take(pa.array(segment[some])),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "shard", "parts", "words"])


def _search_shard(shard: pa.Table) -> pa.Table:
    """Runs of windows that stand earlier in the shard. Where the shard is one of several
    parts, also each other window, with its hash."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    words = shard["words"].combine_chunks()
    hashes = words.flatten().to_numpy().view(np.uint64)
    ends = np.cumsum(pc.list_value_length(words).to_numpy())
    places, again = FMIndex(hashes, ends).repeats(WINDOW)
    segment = np.searchsorted(ends + np.arange(len(ends)), places)
    at = places - segment  # each earlier segment has one end mark
    start = shard["start"].to_numpy()[segment] + at - np.concatenate([[0], ends])[segment]
    old = np.flatnonzero(again)
    new = np.ones(len(old), dtype=bool)
    new[1:] = (np.diff(old) != 1) | (np.diff(segment[old]) != 0)
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(old)))
    first = np.flatnonzero(~again) if shard["parts"][0].as_py() > 1 else np.zeros(0, dtype=np.int64)
    window = np.zeros(len(first), dtype=np.uint64)
    for i in range(WINDOW):
        window = window * _ODD + hashes[at[first] + i]
    chosen = np.concatenate([old[runs], first])
    columns = {
        "doc_id": shard["doc_id"].take(pa.array(segment[chosen])),
        "start": pa.array(start[chosen].astype(np.int32)),
        "n": pa.array(np.concatenate([lengths, np.ones(len(first), dtype=np.int64)]).astype(np.int32)),
        "window": pa.array(np.concatenate([np.zeros(len(runs), np.int64), mix(window).view(np.int64)]), mask=np.arange(len(chosen)) < len(runs)),
    }
    return pa.table(columns)


def _dealt(segments: DataFrame, shard_words: int) -> DataFrame:
    """`segments` with the `shard` that each belongs to and the `parts` its seed's share
    of the words is cut into, so that an index holds about `shard_words` at most."""
    size = F.col("n") + WINDOW - 1
    total = segments.agg(F.sum(size)).first()[0] or 0
    dealt = segments.withColumn("bucket", F.pmod(F.xxhash64("seed"), F.lit(2 * total // shard_words + 1)))
    large = dealt.groupBy("bucket").agg(F.ceil(F.sum(size) / shard_words).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("doc_id", "start"), parts)
    return dealt.join(saved(large, "large"), "bucket", "left").select("doc_id", "start", "n", F.xxhash64("bucket", part).alias("shard"), parts.alias("parts"))


def repeated_windows(documents: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """`(doc_id, start, n)`: runs of `n` windows, from word `start` on, that all stand
    earlier in the corpus. Ids are unique integers; null texts have no words.
    An index holds about `shard_words` words; the result is the same for any number."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    segments = texts.mapInArrow(_all_segments, "doc_id long, start int, n int, seed long, content long, loops boolean")
    # What occurs again is saved before each join: Spark splits a large key only where
    # neither side comes straight from an aggregate by that key.
    seeds = segments.groupBy("seed").agg(F.count("*").alias("times"), (F.max("loops") | (F.min("content") != F.max("content"))).alias("mixed"))
    seeds = saved(seeds.where("times > 1 or mixed").drop("times"), "seeds")
    again = saved(maybe_in(segments, "seed", seeds, "seed").join(seeds.hint("merge"), "seed").drop("loops"), "segments")
    placed = saved(_after_first(again, "content"), "placed")

    asked = _dealt(placed.where("mixed and not copy"), shard_words)
    asked = saved(asked.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "shard", "parts")).alias("asked")), "asked")
    near = maybe_in(texts, "doc_id", asked, "doc_id").join(asked.hint("merge"), "doc_id")
    words = near.mapInArrow(_asked_words, "doc_id long, start int, shard long, parts int, words array<long>")
    windows = saved(words.groupBy("shard").applyInArrow(_search_shard, "doc_id long, start int, n int, window long"), "windows")
    single = _after_first(windows.where("window is not null"), "window").where("copy")
    found = [placed.where("copy"), windows.where("window is null"), single]
    return reduce(DataFrame.union, [f.select("doc_id", "start", "n") for f in found])


def _after_first(rows: DataFrame, key: str) -> DataFrame:
    """`rows` with a column `copy`: whether the same `key` stands earlier."""
    place = F.struct("doc_id", "start")
    first = rows.groupBy(key).agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    joined = rows.join(saved(first, "first").hint("merge"), key, "left")
    return joined.withColumn("copy", F.coalesce(place != F.col("first"), F.lit(False))).drop("first", key)


def without_repeats(documents: DataFrame) -> DataFrame:
    """`(doc_id, n_words, n_removed, text)` for every document: the words that no
    repeated window covers, joined by single spaces."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cuts = saved(repeated_windows(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("cuts")), "cuts")
    return texts.join(cuts.hint("merge"), "doc_id", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        total, removed, kept = [], [], []
        for text, cuts in zip(batch["text"].to_pylist(), batch["cuts"].to_pylist()):
            words = (text or "").encode().split()
            gone = np.zeros(len(words) + 1, dtype=np.int32)
            for cut in cuts or ():
                gone[cut["start"]] += 1
                gone[cut["start"] + cut["n"] + WINDOW - 1] -= 1
            stay = np.cumsum(gone)[:-1] == 0
            total.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join(w for w, s in zip(words, stay) if s) if cuts else b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array([k.decode() for k in kept], pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as a digest."""
    kept = without_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
