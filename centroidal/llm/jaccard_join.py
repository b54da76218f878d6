"""Near-duplicate texts by exact Jaccard similarity of their word n-gram sets.

Two texts link when their sets share at least `percent` of their union. The join
loses no link and never lists the pairs of a group:

1. Texts with equal sets form one class, held by its smallest id.
2. Every set is cut into one more part than two linked sets of its size can
   differ in, so linked sets agree on at least one whole part. Sets that agree with
   others on fewer parts than a linked set must are left out. The rest are chained,
   part by part, into candidate groups, one row per set and part.
3. Each group's sets go into prefix trees over the global token order. Searches
   prune subtrees by the overlap that can still be reached, and skip sets that are
   connected already. A large group is cut into blocks, joined two at a time.

Texts that are null or have no words have an empty set and link with nothing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.graph import components, saved
from centroidal.llm.membership import maybe_in, without
from centroidal.llm.prefix_tree import PrefixTree
from centroidal.llm.words import mix, pieces, shingle_sets, split_words
from centroidal.sources.tables import table

#: Tokens in a block of sets that one task compares with itself or another block.
BLOCK_TOKENS = 750_000
#: Shares in which sets with many parts are matched.
SHARES = 3
#: Low bits of a set's fingerprint that give way to what its parts must agree on.
NEED_BITS = 16
#: Set classes that a task remembers, to send the parts of repeated texts once.
REMEMBERED = 200_000


def near_duplicates(documents: DataFrame, n: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text", shares: int = 1) -> DataFrame:
    """`(key, n_shingles, component_id)` for every row of `documents`.

    `component_id` is the smallest key that links reach, the row's own included.
    Keys are unique integers; other columns are ignored. The parts of sets are matched
    in so many `shares`, one after another: each needs that share of the disk for its
    shuffle, and cuts the texts anew."""
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    prints = saved(texts.mapInArrow(_prints(n), "id long, n long, high long, low long"), "set-prints")
    classes = prints.where("n > 0").groupBy("n", "high", "low").agg(F.min("id").alias("first"))

    parts = _agreeing([texts.mapInArrow(_parts(n, percent, share, shares), "part long, cut long") for share in range(shares)]).select("part", _node("cut").alias("node"))
    chained = parts.withColumn("before", F.lag("node").over(Window.partitionBy("part").orderBy("node")))
    groups = saved(components(chained.where("before <> node").select(F.col("node").alias("a"), F.col("before").alias("b"))), "groups")
    candidates = saved(
        classes.join(groups, _node("high") == groups.node).select(F.col("first").alias("id"), "n", F.col("component").alias("group")), "candidates"
    )
    texts = maybe_in(texts, "id", candidates, "id")
    links = saved(_compare(texts.join(_placed(candidates).hint("merge"), "id"), n, percent), "set-links")

    linked = components(links).select(F.col("node").alias("first"), "component")
    resolved = classes.join(linked, "first", "left").select("n", "high", "low", F.coalesce("component", "first").alias("component_id"))
    return prints.join(resolved, ["n", "high", "low"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def one_per_group(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that link to one with a smaller id; all columns kept."""
    groups = saved(near_duplicates(documents, n, percent, shares=SHARES).where("component_id <> doc_id").select("doc_id"), "copies")
    return without(documents, "doc_id", groups)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share 90 % of their three-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def _prints(n: int):
    """Set size and a 128-bit fingerprint of the set of every text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            tokens, rows = shingle_sets(split_words(batch["text"], lower=True), n)
            sums = [_row_sums(mix(tokens ^ np.uint64(seed)), rows) for seed in (11, 12)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(rows)), *(pa.array(s.view(np.int64)) for s in sums)], ["id", "n", "high", "low"])

    return run


def _row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return sums[rows[1:]] - sums[rows[:-1]]


def _size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower ends of size classes, wide enough that linked sets are in the same or in
    neighbouring classes. For each two neighbours: the parts that sets are cut into,
    and how many of them may be empty (one more part than that is always equal).

    Two ends lie above `largest`, so the values of a class that holds sets are the
    same for any `largest`: tasks that see other sets cut theirs alike."""
    ends = [1]
    while len(ends) < 3 or ends[-2] <= largest:
        ends.append(max(ends[-1] + 1, (ends[-1] - 1) * 100 // percent + 1))
    parts, spare = [], []
    for low, top in zip(ends, ends[2:]):
        differ = 2 * (top - 1) * (100 - percent) // (100 + percent)
        more = 0 if differ == 0 else 1
        while differ and more < 2 * (differ + 1 + more) * np.exp(-low / (differ + 1 + more)) + 1 and more < differ + 2:
            more += 1
        parts.append(differ + 1 + more if differ else 0)
        spare.append(more)
    return np.array(ends), np.array(parts), np.array(spare)


def _node(fingerprint: str) -> Column:
    """The bits of a set's fingerprint that its cuts keep."""
    return F.shiftright(fingerprint, NEED_BITS)


def _agreeing(shares: list[DataFrame]) -> DataFrame:
    """The parts of the sets that agree with other sets on as many parts as a linked
    set must. A passage that many texts share makes them agree on few parts only."""
    shared = reduce(DataFrame.union, [saved(_held_by_several(parts), "shared-parts") for parts in shares])
    need = F.col("cut").bitwiseAND((1 << NEED_BITS - 1) - 1)
    enough = saved(shared.groupBy("cut").agg(F.count("*").alias("agree")).where(F.col("agree") >= need).select("cut"), "agreeing")
    return maybe_in(shared, "cut", enough, "cut").join(enough.hint("merge"), "cut", "left_semi")


def _held_by_several(parts: DataFrame) -> DataFrame:
    """The parts that different sets have, once for each set."""
    of_part = Window.partitionBy("part")
    marked = parts.withColumn("before", F.lag("cut").over(of_part.orderBy("cut"))).withColumn("most", F.max("cut").over(of_part))
    new = F.when(F.col("before").isNull(), F.col("most") != F.col("cut")).otherwise(F.col("before") != F.col("cut"))
    return marked.where(new).select("part", "cut")


def _parts(n: int, percent: int, share: int = 0, shares: int = 1):
    """Fingerprints of the parts of every set, two rounds of parts each, since a set
    is compared with those of the size class below and above.

    Most of what the join shuffles are these rows, so they hold two numbers only. `cut`
    is the set's fingerprint, but for its low bits. The first of those tells the two
    rounds apart. The others are the number of parts that aren't empty and that a linked
    set has in common with it, or the most they can hold, which asks for less."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in pieces(batches):
            tokens, rows = shingle_sets(split_words(batch["text"], lower=True), n)
            prints = _row_sums(mix(tokens ^ np.uint64(11)), rows)
            fresh = np.array([not (p in seen or seen.add(p)) for p in prints.tolist()], dtype=bool)
            if len(seen) > REMEMBERED:
                seen.clear()
            sizes = np.diff(rows)
            ends, needed, spare = _size_bands(percent, int(sizes.max(initial=1)))
            kind = np.searchsorted(ends, sizes, side="right") - 1
            for band in (kind - 1, kind):
                # No parts where linked sets must be equal: their fingerprints find those.
                count = np.where(fresh & (band >= 0) & (sizes > 0), needed[np.maximum(band, 0)], 0)
                sums = _part_sums(tokens, rows, count, np.uint64(21))
                owner = np.repeat(np.arange(len(count)), count)
                place = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
                label = mix(np.uint64(1 << 40) * band[owner].astype(np.uint64) + place.astype(np.uint64))
                full, empty = np.flatnonzero(sums), np.flatnonzero(sums == 0)
                # Two sets with more empty parts than are spare may agree on empty ones
                # alone. Those are told apart by the parts of another cut.
                many = np.bincount(owner[empty], minlength=len(count)) > spare[np.maximum(band, 0)]
                empty = empty[many[owner[empty]]]
                second = np.where(many, count, 0)
                again, offset = _part_sums(tokens, rows, second, np.uint64(22)), np.cumsum(second)
                more = [mix(again[offset[o] - count[o] : offset[o]] + mix(label[e] + np.arange(1, count[o] + 1, dtype=np.uint64))) for e, o in zip(empty, owner[empty])]
                differ = np.minimum(needed[np.maximum(band, 0)] - 1 - spare[np.maximum(band, 0)], sizes * (100 - percent) // percent)
                need = np.clip(count - differ - np.bincount(owner[sums == 0], minlength=len(count)), 1, (1 << NEED_BITS - 1) - 1)
                low = (band & 1) << NEED_BITS - 1 | need
                cut = prints >> np.uint64(NEED_BITS) << np.uint64(NEED_BITS) | low.astype(np.uint64)
                keys = np.concatenate([mix(sums[full] + label[full]), *more])
                who = np.concatenate([owner[full], *(np.full(count[o], o) for o in owner[empty])]).astype(np.int64)
                mine = keys % np.uint64(shares) == share
                keys, who = keys[mine], who[mine]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(cut[who].view(np.int64))], ["part", "cut"])

    return run


def _part_sums(tokens: np.ndarray, rows: np.ndarray, count: np.ndarray, seed: np.uint64) -> np.ndarray:
    """Fingerprint of the tokens that fall in each of `count` parts of every row."""
    sizes = np.diff(rows)
    use = np.repeat(count > 0, sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)[use]
    scrambled = mix(tokens[use] ^ seed)
    part = (np.cumsum(count) - count)[owner] + ((scrambled >> np.uint64(33)).astype(np.int64) % np.maximum(count, 1)[owner])
    sums = np.zeros(int(count.sum()), dtype=np.uint64)
    np.add.at(sums, part, mix(scrambled))
    return sums


def _placed(candidates: DataFrame) -> DataFrame:
    """Give every candidate the tasks that compare it: `(id, group, task, i, j)`.

    Groups of up to one block share tasks, as many as their tokens need. A larger
    group has a task for every two of its blocks."""
    sizes = candidates.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_TOKENS).cast("int").alias("blocks"))
    shards = int((candidates.agg(F.sum("n")).first()[0] or 0) // BLOCK_TOKENS) + 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        candidates.join(sizes, "group")
        .select("id", "group", "blocks", block.alias("own"), other.alias("other"))
        .select(
            "id",
            "group",
            F.least("own", "other").alias("i"),
            F.greatest("own", "other").alias("j"),
            F.when(F.col("blocks") == 1, F.pmod("group", F.lit(shards))).otherwise(F.col("group")).alias("task"),
        )
    )


def _compare(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links `(a, b)` that connect the linked sets of every group."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            tokens, rows = shingle_sets(split_words(batch["text"], lower=True), n)
            packed = pa.array([tokens[a:b].tobytes() for a, b in zip(rows, rows[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "group", "task", "i", "j")), packed], ["id", "group", "task", "i", "j", "tokens"])

    def links(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by([("group", "ascending"), ("id", "ascending")])
        names, ids = (groups[c].to_numpy() for c in ("group", "id"))
        packed, found = groups["tokens"].to_pylist(), []
        cuts = np.flatnonzero(np.diff(names, prepend=names[:1] - 1, append=names[-1:] + 1))
        for lo, hi in zip(cuts, cuts[1:]):
            found += _connect(ids[lo:hi], [np.frombuffer(p, np.uint64) for p in packed[lo:hi]], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    schema = "id long, group long, task long, i int, j int, tokens binary"
    return texts.select("id", "text", "group", "task", "i", "j").mapInArrow(sets, schema).groupBy("task", "i", "j").applyInArrow(links, "a long, b long")


def _connect(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Search each set in the prefix tree of all and join what it finds.

    Tokens are ordered from rare to common within the group. Linked sets then share
    one of their first tokens, so passages that many texts share bring up no others."""
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(times), dtype=np.uint64)
    place[np.argsort(times, kind="stable")] = np.arange(len(times), dtype=np.uint64)
    sets = [np.sort(part) for part in np.split(place[token], np.cumsum([len(s) for s in sets])[:-1])]
    first = [s[: len(s) - -(-len(s) * percent // 100) + 1] for s in sets]
    holder, leading = np.repeat(np.arange(len(sets)), [len(f) for f in first]), np.concatenate(first)
    order = np.argsort(leading, kind="stable")
    holder, leading = holder[order], leading[order]

    tree, label = PrefixTree(sets), np.arange(len(sets))
    for i, tokens in enumerate(sets):
        lo, hi = np.searchsorted(leading, first[i], "left"), np.searchsorted(leading, first[i], "right")
        skip = np.ones(len(sets), dtype=bool)
        for a, b in zip(lo[hi - lo > 1], hi[hi - lo > 1]):
            skip[holder[a:b]] = False
        skip |= label == label[i]
        if not skip.all():
            for other in tree.search(tokens, percent, skip):
                label[label == label[other]] = label[i]
    root: dict[int, int] = {}
    for i, name in enumerate(label.tolist()):
        root.setdefault(name, i)
    return [(int(ids[i]), int(ids[root[name]])) for i, name in enumerate(label.tolist()) if root[name] != i]
