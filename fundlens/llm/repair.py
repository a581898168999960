"""Conversations brought to the form: perhaps a system turn, then user and assistant in turn.

Rows are kept, given another role or deleted, and empty turns are inserted, at
the least total cost. What the rest of a conversation costs depends on the
role before it, so it is a vector of four costs, one per grammar state. Less
its minimum, only a few such vectors exist. A table therefore holds, for
every block of four rows and every vector behind it, the vector before it and
the cost in between (the Four-Russians method). One lookup passes a block, from
a conversation's end to its start; then each block is expanded from its start,
where of equally cheap edits the first by name is taken.

A conversation's rows pass one task as a sorted stream, first without their
texts, which gives the edits, then with them. Two bytes a row are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.streams import in_batches, records

WHITE = " \t\n\x0b\f\r"
FAULTS = ("", "truncated", "blank", "duplicate")
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED = 1  # cost of a truncated row that stays
# States: nothing yet, after a system, a user and an assistant turn. A conversation may end in the first and last.
MOVES = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {"u": "user", "a": "assistant"}
AT_END = (0, 4, 2, 0)
TO_END = ("", "II", "I", "")
# A row as the edits see it: its role's initial and whether it is truncated, or that it must go.
SYMBOLS = [(initial, truncated) for initial in ("s", "u", "a", "") for truncated in (0, 1)]
GOES, NOTHING = len(SYMBOLS), len(SYMBOLS) + 1  # the last fills up a block
BLOCK = 4  # rows

EDITED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("fault", pa.string()),
                    ("old_turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
SUMMARY = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])


def before_row(symbol: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from each state before a row, given those behind it."""
    if symbol == NOTHING:
        return behind
    costs = [cost + COST[DELETE] for cost in behind]
    if symbol != GOES:
        initial, truncated = SYMBOLS[symbol]
        for state, moves in enumerate(MOVES):
            for role, to in moves.items():
                if role == initial:
                    costs[state] = min(costs[state], behind[to] + COST[KEEP] + truncated * TRUNCATED)
                if role in ROLES:
                    costs[state] = min(costs[state], behind[to] + COST[REROLE] + truncated * TRUNCATED)
    for _ in MOVES:  # any number of insertions
        costs = [min([cost, *(costs[to] + COST[INSERT] for role, to in moves.items() if role in ROLES)])
                 for cost, moves in zip(costs, MOVES, strict=True)]
    return tuple(costs)


class Tables(NamedTuple):
    vectors: list[tuple[int, ...]]  # all cost vectors, less their minimum; the first is that of an end
    before: np.ndarray  # [block, vector behind] -> vector before
    cost: np.ndarray  # [block, vector behind] -> what the minimum grows by


@cache
def tables() -> Tables:
    """The block tables, from all vectors that rows can lead to."""
    vectors, steps = [AT_END], []
    for behind in vectors:  # grows on the way
        for symbol in range(NOTHING + 1):
            costs = before_row(symbol, behind)
            least = min(costs)
            normal = tuple(cost - least for cost in costs)
            if normal not in vectors:
                vectors.append(normal)
            steps.append((vectors.index(normal), least))
    to, grows = np.array(steps).reshape(len(vectors), -1, 2).transpose(2, 1, 0)
    before, cost = to, grows
    for _ in range(BLOCK - 1):  # one more row in front
        before, cost = (to[:, before].reshape(-1, len(vectors)),
                        (grows[:, before] + cost).reshape(-1, len(vectors)))
    return Tables(vectors, before, cost)


@cache
def expanded(block: int, behind: int, state: int) -> tuple[str, int]:
    """The edits of a block's rows from ``state`` on, and the state after them."""
    symbols = [block // (NOTHING + 1) ** i % (NOTHING + 1) for i in reversed(range(BLOCK))]
    costs = [tables().vectors[behind]]
    for symbol in reversed(symbols):
        costs.insert(0, before_row(symbol, costs[0]))
    edits = ""
    for symbol, here, after in zip(symbols, costs, costs[1:], strict=False):
        if symbol == NOTHING:
            break
        initial, truncated = SYMBOLS[symbol] if symbol != GOES else ("", 0)
        while True:
            moves = MOVES[state]
            given = next(to for role, to in moves.items() if role in ROLES)
            if here[state] == after[state] + COST[DELETE]:
                edits += DELETE
            elif here[state] == here[given] + COST[INSERT]:
                edits, state = edits + INSERT, given
                continue
            elif initial in moves and here[state] == after[moves[initial]] + COST[KEEP] + truncated * TRUNCATED:
                edits, state = edits + KEEP, moves[initial]
            else:
                edits, state = edits + REROLE, given
            break
    return edits, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation's rows, the first by name of equally cheap ones."""
    padded = np.full(-len(symbols) % BLOCK + len(symbols), NOTHING)
    padded[:len(symbols)] = np.frombuffer(symbols, np.uint8)
    blocks = (padded.reshape(-1, BLOCK) @ (NOTHING + 1) ** np.arange(BLOCK)[::-1]).tolist()
    vectors, before, cost = tables()
    behind, total = [0], 0
    for block in reversed(blocks):
        total += int(cost[block, behind[-1]])
        behind.append(int(before[block, behind[-1]]))
    total += vectors[behind.pop()][0]
    edits, state = [], 0
    for block in blocks:
        found, state = expanded(block, behind.pop(), state)
        edits.append(found)
    return total, "".join(edits) + TO_END[state]


def symbol_of(role: str, fault: int) -> int:
    if fault > 1:
        return GOES
    initial = role[:1]
    return SYMBOLS.index((initial if initial and initial in "sua" else "", fault))


def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs whole conversations, whose rows come once without and once with texts."""
    def rows() -> Iterator[tuple]:
        for conv_id, twice in groupby(records(batches), itemgetter(0)):
            symbols, faults = bytearray(), bytearray()
            for with_text, same in groupby(twice, itemgetter(1)):
                if not with_text:
                    for *_, role, _, fault in same:
                        symbols.append(symbol_of(role, fault))
                        faults.append(fault)
                    continue
                _, edits = cheapest_edits(bytes(symbols))
                place, row, last = 0, 0, ""
                for name in edits:
                    role = "assistant" if last[:1] == "u" else "user"
                    turn = old_role = text = fault = None
                    if name != INSERT:
                        *_, turn, old_role, text, _ = next(same)
                        fault = FAULTS[faults[row]]
                        row += 1
                    if name == DELETE:
                        yield conv_id, None, name, fault, turn, old_role, None, None
                        continue
                    last = old_role if name == KEEP else role
                    yield conv_id, place, name, fault, turn, old_role, last, text or ""
                    place += 1

    return in_batches(rows(), EDITED)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``rows`` (conv_id, turn, role, text), edit by edit.

    Rows are taken in order of ``turn``, nulls first, ties by role and text. A
    row's fault is the first that holds: blank (no text but white space),
    duplicate (its role and text came before), truncated (the text's last
    character ends no sentence). Blank rows and duplicates are deleted; other
    rows are kept (K), given the role that fits (R, costs 2) or deleted (D, 3),
    and empty turns are inserted (I, 2). A truncated row that stays costs 1.

    Returns conv_id, place (in the repaired conversation, from 0; null for a
    deleted row), edit, fault, old_turn, old_role, role and text, in order. Roles
    count by their first letter: s, u or a; any other must change. A null role
    or text is an empty one. An empty table gives an empty result; other columns
    are not used.
    """
    text = F.coalesce("text", F.lit(""))
    found = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    found = found.withColumn("digest", F.sha2("text", 256)).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    end = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(end == "", 2).when(again, 3).when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1))
    order = ["conv_id", "with_text", "turn", "role", "digest", "fault"]
    twice = (found.withColumn("fault", fault).withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("text", F.when(F.col("with_text"), F.col("text"))).sortWithinPartitions(*order))
    return twice.select("conv_id", "with_text", "turn", "role", "text", "fault").mapInArrow(
        edit, "conv_id bigint, place bigint, edit string, fault string, old_turn bigint, old_role string, "
              "role string, text string")


def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums up the edits of whole conversations."""
    def rows() -> Iterator[tuple]:
        for conv_id, edits in groupby(records(batches), itemgetter(0)):
            digest, audit = hashlib.sha256(), []
            faults = dict.fromkeys(FAULTS, 0)
            illegal = cost = turns = 0
            first = last = before = None
            for _, place, name, fault, turn, old_role, role, text in edits:
                audit.append(name)
                cost += COST[name] + (TRUNCATED if fault == "truncated" and name != DELETE else 0)
                if place is not None:
                    digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                if name == INSERT:
                    continue
                faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            gaps = last - first + 1 - turns if turns else 0
            yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                   "".join(audit), digest.hexdigest())

    return in_batches(rows(), SUMMARY)


def repair_summaries(repaired: DataFrame) -> DataFrame:
    """Per conversation: faults of its rows, cost and initials of the edits, and a digest of the repaired turns.

    gaps counts the turn numbers missing between the first and last one, illegal
    the neighbouring rows whose roles don't follow each other. Takes the result of
    ``repair_conversations`` as it is, so nothing is sorted again.
    """
    return repaired.mapInArrow(summed, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                       "illegal bigint, cost bigint, audit string, repaired_sha256 string")
