"""Secrets in texts: known forms by pattern, other keys by tests of randomness.

Known forms are assignments to a password-like name, access keys and long
hexadecimal runs. Any other long token of letters and digits is tested against the
smallest alphabet that it fits. A secret looks drawn at random from it: its counts
are uniform (chi-squared), digits, capitals and small letters alternate by chance
(runs) and neighbours are unrelated (serial correlation). Short ordinary names can
look so too. Each token's p-value is therefore the chance that an ordinary name of
its length comes as close to random in all three, and the Benjamini-Hochberg rule
over all tokens of the table bounds the share of false finds.

Everything is DataFrame expressions. Null texts are empty and hold nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.graph import saved
from centroidal.sources.tables import table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings by the pattern that a token fits, smallest alphabet first.
ENCODINGS = {
    "^[0-9a-f]+$": DIGITS + LOWER[:6],
    "^[0-9A-F]+$": DIGITS + UPPER[:6],
    "^[A-Z2-7]+$": UPPER + DIGITS[2:8],
    "^[0-9a-z]+$": DIGITS + LOWER,
    "^[0-9A-Z]+$": DIGITS + UPPER,
    "^[0-9A-Za-z]+$": UPPER + LOWER + DIGITS,
    "^.+$": UPPER + LOWER + DIGITS + "+/",
}
#: A sign of another kind than the one before; separators have no kind.
TURN = "(?=[0-9][A-Za-z]|[A-Z][0-9a-z]|[a-z][0-9A-Z])"
#: Closeness to random of ordinary names with one and with two cases of letters: its
#: mean at length 0, the mean's change with the root of the length, and its spread.
#: Measured on 60,000 paths, file names and identifiers of 20 to 120 signs.
ORDINARY = {False: (2.65, -1.37, 1.0), True: (4.0, -2.3, 1.5)}
#: Squared deviations from randomness that one random token in a thousand exceeds.
RANDOM_LIMIT = 16.3
FALSE_SHARE = 0.05
SPAN = "array<struct<start:int,end:int,found:string>>"


def spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as `(start, end, found)` in code points.

    Text between matches gives the positions: its lengths add up to the starts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda f, gap: F.struct(F.length(gap).alias("gap"), f.alias("found")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("all"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["found"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["all"], F.array(one)).alias("all"))

    return F.when(text.rlike(pattern), F.aggregate(pairs, empty, add, lambda done: done["all"])).otherwise(F.array().cast(SPAN))


def _turns(signs: str) -> tuple[float, float]:
    """Chance that a random sign is of another kind than the one before, and the
    covariance of that with the same for the next sign."""
    shares = [sum(sign in kind for sign in signs) / len(signs) for kind in (DIGITS, UPPER, LOWER)]
    chance = sum(share * (sum(shares) - share) for share in shares)
    return chance, sum(share * (sum(shares) - share) ** 2 for share in shares) - chance**2


def _encoding(signs: str) -> Column:
    values = {"turn": _turns(signs)[0], "follow": _turns(signs)[1]} | dict(zip(("mean", "slope", "spread"), ORDINARY[len(signs) > 36]))
    return F.struct(F.lit(signs).alias("alphabet"), *(F.lit(value).alias(name) for name, value in values.items()))


def _tested(tokens: DataFrame) -> DataFrame:
    """Add `random`, whether the tests take the token for random, and `p`."""
    encoding = F.coalesce(*(F.when(F.col("token").rlike(pattern), _encoding(signs)) for pattern, signs in ENCODINGS.items()))
    coded = (
        tokens.withColumn("token", F.translate("token", "-_", "+/"))
        .where(F.col("token").rlike("[0-9]") & F.col("token").rlike("[A-Za-z]"))
        .withColumn("encoding", encoding)
        .select("*", "encoding.*")
        .withColumn("codes", F.expr("transform(split(token, ''), c -> instr(alphabet, c) - 1)"))
        .withColumn("codes", F.expr("filter(codes, c -> c >= 0)"))
        .withColumn("n", F.size("codes").cast("double"))
        .withColumn("signs", F.length("alphabet").cast("double"))
    )
    squares = F.expr("aggregate(transform(array_distinct(codes), c -> power(size(filter(codes, d -> d = c)), 2)), 0D, (s, x) -> s + x)")
    pairs = F.expr("zip_with(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes) - 1), (a, b) -> struct(a, b))")
    measured = coded.withColumn("chi", squares * F.col("signs") / F.col("n") - F.col("n")).withColumn("pairs", pairs)
    products = F.expr("aggregate(pairs, 0D, (s, p) -> s + ((p.a + 0.5D) / signs - 0.5D) * ((p.b + 0.5D) / signs - 0.5D))")
    steps, turn = F.col("n") - 1, F.col("turn")
    uniform = F.sqrt(2 * F.greatest("chi", F.lit(0.0))) - F.sqrt(2 * F.col("signs") - 3)
    runs = (F.regexp_count("token", F.lit(TURN)) - steps * turn) / F.sqrt(steps * turn * (1 - turn) + 2 * (steps - 1) * F.col("follow"))
    serial = products * 12 / F.sqrt(steps)
    close = runs - uniform / 2 - serial / 2
    # Names repeat signs and stay in one kind; the opposite doesn't speak against a key.
    apart = F.greatest(uniform, F.lit(0.0)) ** 2 + F.least(runs, F.lit(0.0)) ** 2 + serial**2
    return measured.withColumn("random", apart <= RANDOM_LIMIT).withColumn(
        "p", _below((F.col("mean") + F.col("slope") * F.sqrt(steps) - close) / F.col("spread"))
    )


def _below(z: Column) -> Column:
    """Chance that a standard normal value is under `z` (polynomial 26.2.17 of
    Abramowitz and Stegun)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) * 0.3989422804 * series
    return F.when(z < 0, tail).otherwise(1 - tail)


def _random_spans(candidates: DataFrame) -> DataFrame:
    """`(_row, random)`: the tokens that pass the tests and the false-discovery rule."""
    tokens = candidates.select("_row", F.explode("tokens").alias("t")).select("_row", "t.start", "t.end", F.col("t.found").alias("token"))
    step = F.least(F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-30)))), F.lit(300)).cast("int")
    tested = _tested(tokens).withColumn("step", step)
    counts = tested.groupBy("step").agg(F.count("*").alias("n"))  # 301 rows at most
    ranked = counts.withColumn("rank", F.sum("n").over(Window.orderBy(F.desc("step")))).crossJoin(counts.agg(F.sum("n").alias("total")))
    limit = ranked.where(F.pow(F.lit(10.0), -F.col("step") / 10) <= FALSE_SHARE * F.col("rank") / F.col("total")).agg(F.min("step").alias("limit"))
    kept = tested.crossJoin(F.broadcast(limit)).where("random and step >= limit")
    return kept.groupBy("_row").agg(F.collect_list(F.struct("start", "end", F.lit(3).alias("kind"))).alias("random"))


def secrets(documents: DataFrame) -> DataFrame:
    """`(doc_id, spans)` for every document: `spans` holds `(start, end, kind)` by
    start, `kind` being a place in `KINDS`. Tokens inside a known form are its own.
    Ids may be null or repeat; other columns are ignored."""
    return _with_spans(documents, "doc_id").select("doc_id", "spans")


def _with_spans(documents: DataFrame, *kept: str) -> DataFrame:
    """The columns `kept` of every row, and its `spans`. Rows are told apart by a number
    that is saved with them; only those with tokens to test are joined."""
    text = F.coalesce("text", F.lit(""))
    named = F.filter(spans(text, ASSIGNED), lambda s: F.length(F.regexp_extract(s["found"], ASSIGNED, 1)) >= 6)
    known = [_of_kind(found, kind) for kind, found in enumerate((named, spans(text, ACCESS_KEY), spans(text, HEX)))]
    whole = F.struct(*(F.col(name) for name in kept)).alias("document")
    found = documents.select(whole, F.array_sort(F.concat(*known)).alias("known"), spans(text, TOKEN).alias("tokens"))
    apart = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    found = saved(found.select(F.monotonically_increasing_id().alias("_row"), "document", "known", apart.alias("tokens")), "secrets")
    tested = found.where(F.size("tokens") > 0)
    random = _random_spans(tested)
    ordered = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast("array<struct<start:int,end:int,kind:int>>"))))
    by_start = F.array_sort(F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    joined = tested.join(random, "_row", "left").select("document", by_start.alias("spans"))
    rest = found.where(F.size("tokens") == 0).withColumn("random", F.lit(None)).select("document", by_start.alias("spans"))
    return rest.union(joined).select("document.*", "spans")


def _of_kind(found: Column, kind: int) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _count(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def spans_text(found: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the known forms in every document, with a digest of their places."""
    base = spans_text(F.filter("spans", lambda s: s["kind"] < 3))
    return secrets(table(spark, tables_dir, "documents")).select("doc_id", *map(_count, range(3)), F.sha2(base.cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def redacted(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in `text` replaced by `mark`. Overlapping
    spans become one mark. All columns and rows are kept; texts without a secret,
    null ones too, stay as they are."""
    found = _with_spans(documents, *documents.columns)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], gap, F.when(span["start"] >= done["at"], mark).otherwise("")).alias("text"))

    clean = F.aggregate(F.col("spans"), start, cut, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).select(*documents.columns)
