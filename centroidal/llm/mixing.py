"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal token counts. Slot i has the point i * phi
modulo 1, which falls into one source's stretch of the cumulative targets, so every
part of the schedule is close to the target shares. The documents of a source are
shuffled by a hash and laid end to end, again from the start when they run out; a
source's r-th slot takes the r-th block of that line.

Ranks and running totals come in two steps, over chunks and within each chunk, so
a source that holds most of the rows is spread over many tasks. All steps are
DataFrame expressions, and the order depends on ids alone, or on texts where ids are
null or repeat: reruns agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.graph import saved
from centroidal.llm.words import WORD
from centroidal.sources.tables import table

WEIGHTS, SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2
#: Words in a slot, and rows or slots in a chunk that one task ranks.
SLOT_WORDS, CHUNK = 4096, 20_000
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets for `sizes(source, source_size)`: `SHARE` of all words, by weight,
    at most `MOST_REPEATS` times a source's words.

    Sources are numbered by code point, null last, and the weights repeat over them.
    A source is capped when its cap is under its share of what the sources with a
    lower cap per weight leave. One row per source is ranked in one task."""
    everything = Window.orderBy("level", "place").rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    ranked = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.get(weights, F.col("place") % len(WEIGHTS)))
        .withColumn("cap", F.col("source_size") * float(MOST_REPEATS))
        .withColumn("level", F.col("cap") / F.col("weight"))
    )
    total = sizes.agg((F.sum("source_size") * SHARE).alias("all_words"))
    whole = ranked.agg(F.sum("weight").alias("all_weight")).crossJoin(total)
    left = F.col("all_words") - F.coalesce(F.sum("cap").over(everything), F.lit(0.0))
    heavy = F.col("all_weight") - F.coalesce(F.sum("weight").over(everything), F.lit(0.0))
    leveled = ranked.crossJoin(whole).withColumn("fair", left / heavy)
    water = leveled.where("fair <= level").agg(F.min_by("fair", F.struct("level", "place")).alias("water"))
    target = F.least("cap", F.coalesce(F.col("water"), F.col("level")) * F.col("weight"))
    return leveled.crossJoin(water).select("place", "source", "source_size", target.alias("target"))


def _running(df: DataFrame, group: str, chunk: str, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add `name`, the total of `amount` before each row of its group, in the order of
    chunks and then `order`. No task sees more than one chunk's rows or one group's chunks."""
    sums = df.groupBy(group, chunk).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, chunk, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(offsets, [group, chunk]).withColumn(name, F.col("_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).drop("_offset")


def schedule(spark: SparkSession, targets: DataFrame) -> DataFrame:
    """`(place, rank, slot)`: which source each slot of the mix draws from, and the
    slot's rank within its source. Every source gets just the slots that its target
    fills; those that its points miss stand at the end of the schedule."""
    need = F.ceil(F.round("target") / SLOT_WORDS)
    share = F.sum("target").over(Window.orderBy("place"))
    stretches = targets.where("target >= 0.5").select("place", need.alias("need"), (share - F.col("target")).alias("low"), share.alias("high"))
    slots, top = stretches.agg(F.sum("need"), F.max("high")).first()
    points = spark.range(int(slots or 0)).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1.0 * float(top or 0)).alias("point"))
    drawn = points.join(F.broadcast(stretches), (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
    ranked = _running(drawn.withColumn("chunk", F.floor(F.col("slot") / CHUNK)), "place", "chunk", [F.col("slot")], F.lit(1), "rank").where("rank < need")
    got = ranked.groupBy("place").agg(F.count("*").alias("got"))
    short = stretches.join(got, "place", "left").where("coalesce(got, 0) < need")
    late = short.select("place", F.explode(F.sequence(F.coalesce("got", F.lit(0)), F.col("need") - 1)).alias("rank"))
    return ranked.select("place", "rank", "slot").union(late.select("place", "rank", F.lit(int(slots or 0)).cast("long") + F.col("rank")))


def _numbered(documents: DataFrame, *kept: str) -> DataFrame:
    """Every document of `documents(doc_id, text, source)` with its `size` in words, a
    digest of its text and a `row` number of its own, since ids may be null or repeat."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = F.monotonically_increasing_id().alias("row")
    return saved(documents.select(row, "doc_id", "source", words.alias("size"), F.xxhash64("text").alias("digest"), *kept), "sizes")


def mixture(sizes: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """`(sized, pieces)` of the mix of numbered documents.

    `sized` has every document with its words, its source's words and target.
    `pieces` has `(row, slot, start, words)`: each slot's stretches of documents,
    from word `start` on. Null texts have no words and are never drawn."""
    spark = sizes.sparkSession
    targets = saved(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    sized = sizes.join(F.broadcast(targets), sizes.source.eqNullSafe(targets.source)).select("row", "doc_id", "digest", "size", "place", "source_size", "target")

    chunks = sizes.count() // CHUNK + 1
    mixed = F.when(F.col("doc_id").isNull(), F.xxhash64("digest", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    shuffled = sized.where("size > 0").withColumn("order", mixed).withColumn("chunk", F.pmod(F.shiftright("order", 20), F.lit(chunks)))
    lined = _running(shuffled, "place", "chunk", [F.col("order"), F.col("doc_id"), F.col("digest"), F.col("row")], F.col("size"), "begin")
    # A source's line runs through its documents up to the target, at most twice.
    laps = lined.withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))).withColumn("begin", F.col("begin") + F.col("lap") * F.col("source_size"))
    drawn = laps.withColumn("end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long"))).where("begin < end")
    ranks = F.sequence(F.floor(F.col("begin") / SLOT_WORDS), F.floor((F.col("end") - 1) / SLOT_WORDS))
    blocks = drawn.withColumn("rank", F.explode(ranks))
    low, high = F.greatest("begin", F.col("rank") * SLOT_WORDS), F.least("end", (F.col("rank") + 1) * SLOT_WORDS)
    pieces = blocks.join(schedule(spark, targets), ["place", "rank"]).select("row", "slot", (low - F.col("begin")).alias("start"), (high - low).alias("words"))
    return sized, pieces


def mixed_texts(documents: DataFrame) -> DataFrame:
    """The mix itself: `(slot, doc_id, source, start, words, text)`, to be read by slot.
    A stretch that is not a whole document has its words joined by single spaces."""
    numbered = _numbered(documents, "text")
    _, pieces = mixture(numbered)
    # A document's stretches are few beside its words, so each text is moved and split once.
    drawn = pieces.groupBy("row").agg(F.collect_list(F.struct("slot", "start", "words")).alias("stretches"))
    parted = F.exists("stretches", lambda s: s["words"] < F.col("size"))
    split = F.array(F.when(parted, F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))

    def cut(words: Column) -> Column:
        def text(s: Column) -> Column:
            part = F.array_join(F.slice(words, s["start"].cast("int") + 1, s["words"].cast("int")), " ")
            return F.when(s["words"] == F.col("size"), F.col("text")).otherwise(part)

        return F.transform("stretches", lambda s: s.withField("text", text(s)))

    stretches = numbered.join(drawn, "row").select("doc_id", "source", F.explode(F.flatten(F.transform(split, cut))).alias("s"))
    return stretches.select("s.slot", "doc_id", "source", "s.start", "s.words", "s.text")


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return words_taken(table(spark, tables_dir, "documents"))


def words_taken(documents: DataFrame) -> DataFrame:
    """`(doc_id, size, source_size, target, taken)` for every document."""
    sizes, pieces = mixture(_numbered(documents))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
