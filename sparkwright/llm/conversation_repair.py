"""Cheapest repair of conversations whose turns are missing, repeated, cut short or in the wrong role.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Each turn can be kept, given the right role or
deleted, and empty turns can be inserted; every edit has an integer cost.  The
edits form a lattice whose nodes are (turns read, role of the last turn kept).

An auction finds the shortest path: every node has a price, the path grows from
its end to the cheapest next node while the prices allow it, and otherwise the
price of its last node rises and the path gives that node up.  In the end, the
arcs whose cost equals the difference of their prices are exactly those of the
cheapest repairs, so the first repair in alphabetical order is traced along them.

Turns reach Python as sorted streams, so memory doesn't grow with their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwright.llm.storage import bound_batches, stored

# Costs of the edits, and of not deleting a turn that was cut short.
DELETE, INSERT, REROLE, KEEP_CUT = 2, 5, 1, 5
# What the last turn kept was: none, system, user, assistant.  A user turn may follow
# all but a user turn; an assistant turn only follows that.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# Cost and edits that end a sound conversation after each of the four.
END_COSTS, END_EDITS = (0, 2 * INSERT, INSERT, 0), ("", "II", "I", "")
# Turns priced together; longer conversations are solved from the last block to the first.
BLOCK = 32
WHITE_SPACE = " \t\n\x0b\x0c\r"
REPAIR_FIELDS = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"""


def due_role(last: int) -> int:
    """The role, user or assistant, that may follow the last turn kept."""
    return ASSISTANT if last == USER else USER


def _edits(turn: str, last: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, turns read, role of the last turn kept) of each way on, in alphabetical order.

    ``turn`` is s, u, a or another letter by its role, upper case if it was cut
    short, or - if it must go.
    """
    ways = [("D", DELETE, 1, last), ("I", INSERT, 0, due_role(last))]
    if turn != "-":
        cut = KEEP_CUT if turn.isupper() else 0
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
        if role == due_role(last) or (role == SYSTEM and last == NONE):
            ways.append(("K", cut, 1, role))
        ways.append(("R", REROLE + cut, 1, due_role(last)))
    return ways


@lru_cache(maxsize=200_000)
def repair_block(turns: str, after: tuple[int, int, int, int]) -> tuple[tuple[int, str, int], ...]:
    """(cost, edits, role of the last turn kept) of the cheapest repair of some turns, from each role before them.

    ``after`` holds what the rest of the conversation costs after each role.
    """
    goal = 4 * len(turns) + 4
    arcs = [[(edit, cost, 4 * (at + read) + role) for edit, cost, read, role in _edits(turns[at], last)]
            for at in range(len(turns)) for last in range(4)]
    arcs += [[("", cost, goal)] for cost in after]
    price = [0] * (goal + 1)
    found = []
    for source in range(4):
        path = [source]
        while path[-1] != goal:
            node = path[-1]
            level, best = min((cost + price[to], to) for _, cost, to in arcs[node])
            if price[node] < level:
                price[node] = level
                if node != source:
                    path.pop()
            else:
                path.append(best)
        found.append((price[source] - price[goal], *_first_repair(arcs, price, source, goal)))
    return tuple(found)


def _first_repair(arcs: list[list[tuple[str, int, int]]], price: list[int], source: int, goal: int) -> tuple[str, int]:
    """The alphabetically first edits along tight arcs to the goal, and the role they end with."""
    dead: set[int] = set()
    trail = [(source, "")]
    while trail[-1][0] != goal:
        node = trail[-1][0]
        for edit, cost, to in arcs[node]:
            if price[node] == cost + price[to] and to not in dead:
                trail.append((to, edit))
                break
        else:
            dead.add(node)
            trail.pop()
    return "".join(edit for _, edit in trail), trail[-2][0] % 4


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits (D, I, K, R) of the cheapest repair of a whole conversation, the alphabetically first of them."""
    after, blocks = END_COSTS, []
    total = 0
    for start in reversed(range(0, len(turns), BLOCK)):
        # Only differences matter within a block, so alike blocks are solved once.
        least = min(after)
        total += least
        blocks.append(repair_block(turns[start:start + BLOCK], tuple(x - least for x in after)))
        after = tuple(cost for cost, _, _ in blocks[-1])
    last, edits = NONE, []
    for block in reversed(blocks):
        _, part, last = block[last]
        edits.append(part)
    return total + after[NONE], "".join(edits) + END_EDITS[last]


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Put the turns of each conversation in order: by turn, nulls first, then role and text."""
    return turns.sortWithinPartitions(F.asc("conv_id"), *first, F.asc_nulls_first("turn"), "role", "text")


def _plain(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def turn_fault() -> Column:
    """blank, duplicate, truncated or null: the first fault of a turn with ``text`` and whether it was ``seen``."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    return (F.when(trimmed == "", "blank").when(F.col("seen"), "duplicate")
            .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))


class _Conversation:
    """What is known of the conversation that a stream of turns is in."""

    def __init__(self) -> None:
        self.roles, self.marks, self.turns = [], [], []
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def add(self, turns: np.ndarray, roles: list[str], faults: list[str | None]) -> None:
        known = np.unique(turns)
        if len(known):
            # Turns come in order: their first, their last and how many differ.
            first, last, n = self.turns or (int(known[0]), None, 0)
            self.turns = [first, int(known[-1]), n + len(known) - (last == int(known[0]))]
        self.roles.append("".join(x[:1] or " " for x in roles))
        for role, fault in zip(self.roles[-1], faults):
            if fault:
                self.faults[fault] += 1
            self.marks.append("-" if fault in ("blank", "duplicate") else self._mark(role, fault is not None))

    @staticmethod
    def _mark(role: str, cut: bool) -> str:
        mark = role if role in "sua" else "x"
        return mark.upper() if cut else mark

    def summary(self) -> dict:
        first, last, n = self.turns or (0, -1, 0)
        roles = "".join(self.roles)
        cost, audit = cheapest_repair("".join(self.marks))
        return {"gaps": last - first + 1 - n, **self.faults, "cost": cost, "audit": audit,
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))}


def _runs(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of equal neighbouring values."""
    values = column.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(values)) + 1
    yield from zip([0, *edges.tolist()], [*edges.tolist(), len(values)])


def _with_fields(turns: DataFrame, fields: str) -> StructType:
    return StructType([turns.schema["conv_id"], *StructType.fromDDL(fields).fields])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Count the faults of each conversation and find its cheapest repair.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.  A
    null role or text reads as one space, turns without a number come first, and
    rows with the same number are ordered by role and text.  A null conv_id is a
    conversation of its own.  Returns one row per conversation: conv_id, gaps
    (missing turn numbers), blank, duplicate and truncated (turns by their first
    fault), illegal (neighbours in the wrong order of roles), cost, and audit,
    the edits in order: K keep, R change the role, D delete, I insert.
    """
    schema = _with_fields(turns, REPAIR_FIELDS)
    names = [x.name for x in schema.fields[1:]]
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    # The window keeps whole conversations where the first shuffle put them.
    judged = _in_order(_plain(turns).repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1))
    judged = judged.select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), turn_fault().alias("fault"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = None, None
        for batch in batches:
            done = []
            for start, stop in _runs(batch["conv_id"]) if len(batch) else ():
                part = batch.slice(start, stop - start)
                if held is None or part["conv_id"][0] != key:
                    if held:
                        done.append((key, held.summary()))
                    held, key = _Conversation(), part["conv_id"][0]
                held.add(part["turn"].drop_null().to_numpy(), part["role"].to_pylist(), part["fault"].to_pylist())
            yield _rows(done, batch.schema.field("conv_id").type, names)
        if held:
            yield _rows([(key, held.summary())], key.type, names)

    return judged.mapInArrow(run, schema)


def _rows(done: list[tuple[pa.Scalar, dict]], key_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = [pa.array([row[x] for _, row in done], pa.string() if x == "audit" else pa.int64()) for x in names]
    return pa.record_batch([pa.array([key.as_py() for key, _ in done], key_type), *columns], names=["conv_id", *names])


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, str | None, str]]:
    """(conv_id, role, text) of each repaired turn in order; a null role starts a conversation.

    The first row of a conversation holds its edits, so turns are repaired as they come.
    """
    key, edits, at, last = None, "", 0, NONE

    def inserted() -> Iterator[tuple[pa.Scalar, str, str]]:
        nonlocal at, last
        while edits[at:at + 1] == "I":
            at, last = at + 1, due_role(last)
            yield key, ROLES[last], ""

    for batch in batches:
        for conv_id, audit, role, text in zip(batch["conv_id"], *(batch[c].to_pylist() for c in ("audit", "role", "text"))):
            if audit is not None:
                key, edits, at, last = conv_id, audit, 0, NONE
                yield key, None, ""
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    yield key, role, text
                elif edit == "R":
                    last = due_role(last)
                    yield key, ROLES[last], text
            yield from inserted()


def _edited(turns: DataFrame, repairs: DataFrame, run: Callable, fields: str) -> DataFrame:
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                            F.lit("").alias("text"), "audit")
    rows = _plain(turns).withColumn("audit", F.lit(None).cast("string")).union(audits)
    return _in_order(rows.repartition("conv_id"), F.isnull("audit")).select("conv_id", "audit", "role", "text").mapInArrow(
        run, _with_fields(turns, fields))


def _batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows that start with a conversation's key, 1,000 at a time."""
    while some := list(islice(rows, 1000)):
        keys, *columns = zip(*some)
        yield pa.record_batch([pa.array([x.as_py() for x in keys], keys[0].type), *map(pa.array, columns)], names=names)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of each conversation after the edits that ``repair_conversations`` found for it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        position = 0
        for key, role, text in _apply_edits(batches):
            position = position + 1 if role else 0
            if role:
                yield key, position, role, text

    return _edited(turns, repairs, lambda batches: _batches(rows(batches), ["conv_id", "position", "role", "text"]),
                   "position long, role string, text string")


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each repaired conversation as lines of ``role:text``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key = digest = None
        for conv_id, role, text in _apply_edits(batches):
            if role is None:
                if digest:
                    yield key, digest.hexdigest()
                key, digest, join = conv_id, hashlib.sha256(), ""
            else:
                digest.update(f"{join}{role}:{text}".encode())
                join = "\n"
        if digest:
            yield key, digest.hexdigest()

    return _edited(turns, repairs, lambda batches: _batches(rows(batches), ["conv_id", "repaired_sha256"]),
                   "repaired_sha256 string")


def repair_with_digests(turns: DataFrame) -> DataFrame:
    """The faults, cost and edits of each conversation, and the digest of what the edits make of it."""
    repairs = stored(repair_conversations(bound_batches(turns)), "conversation-repairs")
    digests = repaired_digests(turns, repairs).withColumnRenamed("conv_id", "repaired_id")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id"))).drop("repaired_id")
