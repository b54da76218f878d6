"""Cheapest repair of conversations whose turns were lost, cut, repeated or mislabelled.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs. Spark deals rows by conversation and sorts them by turn; a
task then reads its sorted rows as a stream and carries, across batches, the cheapest
way to each of four states. What it chose for each row takes four bytes. These bytes
and the rows wait for the conversation's end in memory, or in the task's temporary
files once a giant conversation passes `MEMORY`."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a conversation's rows, and of its choices, that stay in memory.
MEMORY = 32 << 20
#: Rows whose choices are read back at once, and rows in a batch of results.
CHUNK, BATCH = 1 << 18, 5000

INSERT, RELABEL, DELETE, CUT = 3, 3, 4, 3

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_MISSING = (0, 2, 1, 0)
_SOUND = ("su", "ua", "au")
#: A state that costs more than this above the cheapest can't win: two inserts and a deletion make up for any state.
_HOPELESS = 2 * INSERT + DELETE

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "position long, turn string, role string, text string, edit string"

_steps: dict[tuple, tuple] = {}


def _step(state: tuple, initial: str, fault: str) -> tuple:
    """From the cheapest ways to each state before a row to those after it.

    A way is `(cost, order)`: cost above the cheapest, and its place when the letters of
    its edits are sorted. Returns the new ways, their choices and what the cheapest added."""
    key = (state, initial, fault)
    if key in _steps:
        return _steps[key]
    ways: dict[int, tuple] = {}
    for before, way in enumerate(state):
        if way is None:
            continue
        at = before
        for inserts in range(3):
            cost, edits = way[0] + INSERT * inserts, "I" * inserts
            options = [(cost + DELETE, "D", at)]
            if fault not in ("blank", "duplicate"):
                cost += CUT if fault == "truncated" else 0
                options.append((cost + RELABEL, "R", _NEXT[at]))
                if (at, initial) in _KEPT:
                    options.append((cost, "K", _KEPT[at, initial]))
            for total, edit, after in options:
                found = (total, way[1], edits + edit, before << 4 | inserts << 2 | "DKR".index(edit))
                ways[after] = min(ways.get(after, found), found)
            at = _NEXT[at]
    least = min(way[0] for way in ways.values())
    ways = {after: way for after, way in ways.items() if way[0] <= least + _HOPELESS}
    order = sorted(ways, key=lambda after: ways[after][1:3])
    new = tuple((ways[s][0] - least, order.index(s)) if s in ways else None for s in range(4))
    _steps[key] = new, bytes(ways[s][3] if s in ways else 0 for s in range(4)), least
    return _steps[key]


class Conversation:
    """One conversation: rows go in by turn, edits come out once all are in."""

    def __init__(self, name: str | None):
        self.name, self.rows, self.cost = name, 0, 0
        self.state: tuple = ((0, 0), None, None, None)
        self.turns, self.choices = SpooledTemporaryFile(MEMORY), SpooledTemporaryFile(MEMORY)
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        self.illegal, self.distinct, self.first, self.last, self.initial = 0, 0, None, None, None

    def add(self, turn: str | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        self.illegal += self.rows > 0 and self.initial + initial not in _SOUND
        self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = self.first or turn, turn, self.distinct + 1
        self.state, choices, cost = _step(self.state, initial, fault)
        self.cost, self.rows, self.initial = self.cost + cost, self.rows + 1, initial
        self.choices.write(choices)
        pickle.dump((turn, role, text), self.turns)

    def edits(self) -> Iterator[tuple[str, str | None, str | None, str | None]]:
        """`(edit, turn, role, text)` in order; a deleted turn has only its number."""
        ends = [(way[0] + INSERT * n, way[1], n, at) for at, (way, n) in enumerate(zip(self.state, _MISSING)) if way]
        cost, _, inserts, end = min(ends)
        self.cost += cost
        at = self._trace(end)
        self.turns.seek(0)
        self.choices.seek(0)
        for _ in range(self.rows):
            turn, role, text = pickle.load(self.turns)
            choice = self.choices.read(4)[0]
            for _ in range(choice >> 2 & 3):
                at = _NEXT[at]
                yield "I", None, _ROLES[at], ""
            edit = "DKR"[choice & 3]
            if edit == "D":
                yield edit, turn, None, None
                continue
            at = _KEPT[at, role[:1]] if edit == "K" else _NEXT[at]
            yield edit, turn, role if edit == "K" else _ROLES[at], text
        for _ in range(inserts):
            at = _NEXT[at]
            yield "I", None, _ROLES[at], ""

    def _trace(self, at: int) -> int:
        """Follow the choices from the last row to the first, and leave each row's own at its place."""
        for start in range((self.rows - 1) // CHUNK * CHUNK, -1, -CHUNK):
            self.choices.seek(4 * start)
            block = bytearray(self.choices.read(4 * CHUNK))
            for i in range(len(block) - 4, -1, -4):
                block[i] = block[i + at]
                at = block[i] >> 4
            self.choices.seek(4 * start)
            self.choices.write(block)
        return at

    def report(self) -> tuple:
        audit, digest, between = [], hashlib.sha256(), b""
        for edit, _, role, text in self.edits():
            audit.append(edit)
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        gaps = int(self.last) - int(self.first) + 1 - self.distinct if self.distinct else 0
        counts = [self.faults[fault] for fault in ("blank", "duplicate", "truncated")]
        return self.name, gaps, *counts, self.illegal, self.cost, "".join(audit), digest.hexdigest()


def _conversations(batches: Iterable[pd.DataFrame]) -> Iterator[Conversation]:
    """Whole conversations from rows that arrive sorted, in batches of any length."""
    current = None
    for batch in batches:
        for name, turn, role, text, fault, real in zip(*(batch[c] for c in ("name", "turn", "role", "text", "fault", "real"))):
            if current is None or current.name != name:
                if current is not None:
                    yield current
                current = Conversation(name)
            if real:
                current.add(turn, role, text, fault)
    if current is not None:
        yield current


def _in_batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH:
            yield pd.DataFrame(waiting, columns=columns)
            waiting = []
    yield pd.DataFrame(waiting, columns=columns)


def _names(schema: str) -> list[str]:
    return ["name", *(column.split()[0] for column in schema.split(", "))]


def _reports(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _in_batches((c.report() for c in _conversations(batches)), _names(REPORT))


def _repaired(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for conversation in _conversations(batches):
            kept = (x for x in conversation.edits() if x[0] != "D")
            for position, (edit, turn, role, text) in enumerate(kept):
                yield conversation.name, position, turn, role, text, edit

    return _in_batches(rows(), _names(TURNS))


def _sorted(turns: DataFrame, also: DataFrame | None) -> DataFrame:
    """Rows with their first fault, dealt by conversation and sorted by turn.

    Repeated texts are found by a window over the same partitions, so no task has to
    remember the texts of a conversation."""
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("string").alias("name"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), space).alias("role"),
        F.coalesce(F.col("text").cast("string"), space).alias("text"),
        F.lit(True).alias("real"),
    )
    if also is not None:
        nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.union(also.select(F.col("conv_id").cast("string").alias("name"), *nothing, F.lit(False).alias("real")))
    same = Window.partitionBy("name", "role", "text", "real").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    by_turn = ["name", F.asc_nulls_first("turn"), "role", "text"]
    return rows.repartition("name").withColumn("fault", fault).sortWithinPartitions(*by_turn).withColumn("turn", F.col("turn").cast("string"))


def repair_report(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of `turns(conv_id, turn, role, text)`, and
    its cheapest repair.

    Returns `conv_id`; `gaps`, the turn numbers missing between the first and the last;
    the rows whose first fault is to be `blank`, `duplicate` (role and text stand in an
    earlier row) or `truncated` (no full stop, exclamation or question mark at the end);
    `illegal`, the neighbours whose roles can't follow each other; `cost` and `audit`,
    the cheapest edits by their initials, and of equally cheap ones the first in ASCII
    order; and `repaired_sha256` of the repaired `role:text` lines.

    Edits: Keep is free, Rerole to user or assistant and Insert of an empty turn cost 3,
    Delete costs 4 and is what blank and duplicate rows need; a truncated row that stays
    adds 3. Rows of equal turn are ordered by role and text, rows without a turn come
    first, a null role or text is one space, and a null `conv_id` is a conversation too.
    Conversations of `also(conv_id)` without any row are reported as empty."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    found = _sorted(turns, also).mapInPandas(_reports, f"name string, {REPORT}")
    return found.select(F.col("name").cast(kind).alias("conv_id"), *_names(REPORT)[1:])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: `(conv_id, position, turn, role, text, edit)`, with
    positions from 0 and no `turn` for inserted rows. Rules as in `repair_report`."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    found = _sorted(turns, None).mapInPandas(_repaired, f"name string, {TURNS}")
    return found.select(F.col("name").cast(kind).alias("conv_id"), "position", F.col("turn").cast("long").alias("turn"), "role", "text", "edit")
