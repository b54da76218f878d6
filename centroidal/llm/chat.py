"""Chat logs as training text, one text for each finished conversation.

A log often holds a conversation many times, once after every turn. Every turn has a
hash of its place, role and text, and the running XOR of those is a hash of the
conversation up to there. A conversation whose full hash is a shorter prefix of
another one is a snapshot of it and is left out; of equal ones the smallest id stays.

Turns run in the order of `turn`, then role, then text; repeated rows count once.
Null roles and texts are empty. Rows without a conversation id are left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.graph import saved
from centroidal.sources.tables import table

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its length, two hashes, and the full length."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text") for seed in (1, 2)]
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id",
        F.col("place").alias("n"),
        *(F.bit_xor(h).over(running).alias(name) for h, name in zip(hashes, ("high", "low"))),
        F.max("place").over(Window.partitionBy("conv_id")).alias("turns"),
    )


def final_conversations(conversations: DataFrame) -> DataFrame:
    """`(conv_id, turns)` of the conversations that no other one continues."""
    rows = conversations.where("conv_id is not null")
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    prefixes = saved(_prefixes(turns), "prefixes")
    key = ["n", "high", "low"]
    whole = prefixes.where("n = turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("n < turns").select(*key).distinct()
    return whole.join(continued, key, "left_anti").select("conv_id", F.col("n").alias("turns"))


def chat_texts(conversations: DataFrame, template: str = TURN) -> DataFrame:
    """`(conv_id, turns, text)`: each final conversation in the chat format. `template`
    is the text of one turn, with `{role}` and `{text}` where those go."""
    before, between, after = template.replace("{text}", "{role}").split("{role}")
    final = final_conversations(conversations)
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")
    line = lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(turn)), line), "")
    return rows.join(final, "conv_id").groupBy("conv_id").agg(F.first("turns").alias("turns"), text.alias("text"))


def chat_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format every final conversation."""
    return chat_texts(table(spark, tables_dir, "conversations"))
