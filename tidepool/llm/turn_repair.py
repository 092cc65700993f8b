"""Repair the turns of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Each turn is kept, given another role or
deleted, and empty turns may be inserted; blank and repeated turns must go.
Of all cheapest ways, the one whose edits' initials (Delete, Insert, Keep,
Rerole) come first in the alphabet counts.

What remains to be paid from a turn on depends only on the role written last,
so it is a vector of four costs.  Less its minimum, there are few such vectors,
and a table holds where each block of four kinds of turns leads from each of
them.  A conversation is costed block by block from its end; then each block
is expanded backward again to trace its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import write_and_read

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
BLOCK = 4
BLANKS = " \t\n\x0b\f\r"

#: Initials of the roles that a conversation may have; any other role counts as the fourth kind.
ROLES = "sua"
#: Kinds of turns: fine ones by role, truncated ones by role, and those that must go.
KINDS, MUST_GO = 9, 8
#: The role written last: none, system, user or assistant; and the one that an inserted turn leads to.
NONE, SYSTEM, USER, ASSISTANT = range(4)
INSERTED = [USER, USER, ASSISTANT, USER]
NAMES = ["", "system", "user", "assistant"]
FORBIDDEN = 1 << 20

PLAN_COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
TURN_COLUMNS = "conv_id long, turn_no long, edit string, role string, text string"
DIGEST_COLUMNS = "conv_id long, repaired_sha256 string"
ROWS_PER_BATCH = 1000


def edits(kind: int, state: int) -> list[tuple[str, int, int]]:
    """(initial, cost, next state) of each edit that a turn allows, in order of initials."""
    out = [("D", DELETE, state)]
    if kind != MUST_GO:
        role, extra = kind % 4, UNFINISHED * (kind >= 4)
        keeps = {0: state == NONE, 1: state != USER, 2: state == USER, 3: False}[role]
        out += [("K", extra, role + 1)] * keeps + [("R", REROLE + extra, INSERTED[state])]
    return out


def with_inserts(costs: list[int]) -> list[int]:
    """Costs from each state if turns may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[INSERTED[s]]) for s, c in enumerate(costs)]
    return costs


class BlockTables:
    """Normalised cost vectors, and where one turn and each block of turns leads from each of them."""

    def __init__(self):
        self.vectors = [tuple(with_inserts([0, FORBIDDEN, FORBIDDEN, 0]))]
        number, to, cost = {self.vectors[0]: 0}, [], []
        for after in self.vectors:  # grows while it is walked
            to.append([])
            cost.append([])
            for kind in range(KINDS):
                before = with_inserts([min(c + after[t] for _, c, t in edits(kind, s)) for s in range(4)])
                least = min(before)
                vector = tuple(c - least for c in before)
                if vector not in number:
                    number[vector] = len(number)
                    self.vectors.append(vector)
                to[-1].append(number[vector])
                cost[-1].append(least)
        self.to, self.cost = to, cost
        one_to, one_cost = np.array(to), np.array(cost)
        block_to, block_cost = one_to, one_cost
        for _ in range(BLOCK - 1):  # put one more turn before every block
            longer = one_cost[block_to] + block_cost[:, :, None]
            block_to, block_cost = (x.transpose(0, 2, 1).reshape(len(to), -1) for x in (one_to[block_to], longer))
        self.block_to, self.block_cost = block_to.tolist(), block_cost.tolist()


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


@lru_cache(maxsize=1 << 16)
def trace(kinds: bytes, after: int, state: int) -> tuple[str, int]:
    """First edits by initials among the cheapest for some turns, and the state they end in.

    ``after`` numbers the cost vector behind the last of these turns.
    """
    t, behind = tables(), [after]
    for kind in reversed(kinds):
        behind.append(t.to[behind[-1]][kind])
    audit = ""
    for kind in kinds:
        here, following = t.vectors[behind.pop()], behind[-1]
        offset, ahead = t.cost[following][kind], t.vectors[following]
        while True:
            best = [(name, to) for name, cost, to in edits(kind, state) if cost + ahead[to] == here[state] + offset]
            if here[state] == INSERT + here[INSERTED[state]] and not (best and best[0][0] == "D"):
                audit, state = audit + "I", INSERTED[state]
            else:
                audit, state = audit + best[0][0], best[0][1]
                break
    return audit, state


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and initials of the edits that repair turns of these kinds."""
    t, vector, cost = tables(), 0, 0
    head = len(kinds) % BLOCK
    blocks = [kinds[i:i + BLOCK] for i in range(head, len(kinds), BLOCK)]
    behind = []
    for block in reversed(blocks):
        behind.append(vector)
        code = int("".join(map(str, block)), KINDS)
        cost += t.block_cost[vector][code]
        vector = t.block_to[vector][code]
    first, state = trace(kinds[:head], vector, NONE)
    for kind in reversed(kinds[:head]):
        cost += t.cost[vector][kind]
        vector = t.to[vector][kind]
    audit = [first]
    for block in blocks:
        part, state = trace(block, behind.pop(), state)
        audit.append(part)
    missing = {NONE: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]
    return cost + t.vectors[vector][NONE], "".join(audit) + "I" * missing


def judged_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first fault of each turn: blank, duplicate, truncated or null.

    Null roles and texts count as one space.  ``content`` digests the text, and
    orders turns with the same number and role.
    """
    d = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                     F.coalesce("text", F.lit(" ")).alias("text")).withColumn("content", F.sha2("text", 256))
    # Rows of one group are equal but for their turn, so a popular conversation is spread over many tasks.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "content").orderBy("turn")) > 1
    end = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    ends = d.select("conv_id", "turn", "role", "content", end.alias("end"))
    return ends.select("conv_id", "turn", "role", "content", F.when(F.col("end") == "", "blank").when(seen, "duplicate")
                       .when(~F.col("end").isin(".", "!", "?"), "truncated").alias("fault"))


def map_rows(d: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], columns: str) -> DataFrame:
    """What ``rows`` makes of the stream of a partition's rows."""
    names, kinds = zip(*(c.split() for c in columns.split(", ")))
    types = [{"long": pa.int64(), "string": pa.string()}[k] for k in kinds]

    def run(batches):
        out = iter(rows(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)))
        while some := list(islice(out, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], list(names))

    return d.mapInArrow(run, columns)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the cost and initials of the edits that repair it.

    ``gaps`` counts the numbers missing between the first and last turn;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles cannot follow each other.

    Null turns come first.  Null conversation ids form one conversation; other
    columns are ignored; an empty table gives an empty result.  Turns pass as a
    stream of which one byte each is kept, so a huge conversation fits in a task.
    """
    def rows(stream):
        for conv_id, found in groupby(stream, itemgetter(0)):
            kinds, numbers, first, last, before = bytearray(), 0, None, None, None
            faults, illegal = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}, 0
            for _, turn, role, fault in found:
                if turn is not None and turn != last:
                    numbers, last = numbers + 1, turn
                    first = turn if first is None else first
                faults[fault] += 1
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                kind = ROLES.find(before) % 4 if before else 3
                kinds.append(MUST_GO if fault in ("blank", "duplicate") else kind + 4 * (fault == "truncated"))
            gaps = last - first + 1 - numbers if numbers else 0
            yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal,
                   *cheapest_edits(bytes(kinds)))

    order = ["conv_id", "turn", "role", "content"]
    d = judged_turns(turns).repartition("conv_id").sortWithinPartitions(*order)
    return map_rows(d.select("conv_id", "turn", "role", "fault"), rows, PLAN_COLUMNS)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns that remain after the edits of ``plan_repairs``, each conversation's together and in order.

    ``edit`` tells whether a turn was kept (K), given another role (R) or
    inserted (I).  Conversations without turns have no rows.
    """
    def rows(stream):
        for conv_id, found in groupby(stream, itemgetter(0)):
            _, audit, *_ = next(found)
            state = turn_no = 0
            for edit in audit:
                role, text = (None, "") if edit == "I" else next(found)[2:]
                if edit == "D":
                    continue
                state = ROLES.index(role[0]) + 1 if edit == "K" else INSERTED[state]
                yield conv_id, turn_no, edit, role if edit == "K" else NAMES[state], text
                turn_no += 1
            for _ in found:
                raise ValueError(f"the plan of conversation {conv_id} was made for other turns")

    # A conversation's plan travels as a row before its turns.
    null = F.lit(None).cast("string")
    plans = plan.select("conv_id", "audit", null.alias("role"), null.alias("text"),
                        F.lit(None).cast("long").alias("turn"), null.alias("content"))
    d = turns.select(F.col("conv_id").cast("long"), null.alias("audit"), F.coalesce("role", F.lit(" ")).alias("role"),
                     F.coalesce("text", F.lit(" ")).alias("text"), F.col("turn").cast("long")).withColumn("content", F.sha2("text", 256))
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "content"]
    d = plans.unionByName(d).repartition("conv_id").sortWithinPartitions(*order)
    return map_rows(d.select("conv_id", "audit", "role", "text"), rows, TURN_COLUMNS)


def turn_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 over ``role:text`` of each conversation's turns, joined by newlines.

    ``repaired`` comes straight from ``repaired_turns``, whose order is used.
    """
    def rows(stream):
        for conv_id, found in groupby(stream, itemgetter(0)):
            digest, _, first = hashlib.sha256(), *next(found)
            digest.update(first.encode("utf-8"))
            for _, turn in found:
                digest.update(b"\n" + turn.encode("utf-8"))
            yield conv_id, digest.hexdigest()

    return map_rows(repaired.select("conv_id", F.concat("role", F.lit(":"), "text")), rows, DIGEST_COLUMNS)


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with a digest of each repaired conversation; one without turns has that of an empty text."""
    plan, _ = write_and_read(plan_repairs(turns), "turn-repairs")
    digests = turn_digests(repaired_turns(turns, plan)).withColumnRenamed("conv_id", "repaired")
    return (plan.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
            .select(*plan.columns, F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
