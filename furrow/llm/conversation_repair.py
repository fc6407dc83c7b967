"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, from a user's to an assistant's. Turns can be
kept, given to the other speaker or deleted, and empty turns can be inserted.

The costs of finishing a conversation from each point of this pattern form a
vector, and after its least cost is taken off, few vectors remain. So the
effect of every block of ``BLOCK`` turns on every vector is tabulated once: a
conversation is then worked off from its end with one lookup per block. To
name the edits, the blocks are opened again from the beginning, each from the
vector behind it, which allows to take the first edit in alphabetical order
among equally cheap ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import saved, with_python_columns
from furrow.llm.turns import ordered_turns

REROLE_COST = 3
INSERT_COST = 3
DELETE_COST = 4
TRUNCATED_COST = 3
#: Turns in a tabulated block.
BLOCK = 4

ROLES = ["system", "user", "assistant"]
INITIALS = "sua"
SYSTEM, USER, ASSISTANT, OTHER = range(4)
#: Points of the pattern, and the point that each role leads to from there.
BEGIN, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = [{SYSTEM: AFTER_SYSTEM, USER: AFTER_USER}, {USER: AFTER_USER}, {ASSISTANT: AFTER_ASSISTANT}, {USER: AFTER_USER}]
#: A turn's symbol is its role plus four times its state; all turns that must go share one symbol.
SOUND, TRUNCATED, UNWANTED = range(3)
SYMBOLS = 4 * UNWANTED + 1

Vector = tuple[int, ...]


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in NEXT:
        costs = [min([costs[at], *(INSERT_COST + costs[to] for role, to in NEXT[at].items() if role != SYSTEM)]) for at in range(len(NEXT))]
    return costs


def choices(symbol: int, at: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn at a point of the pattern, in alphabetical order: letter, cost and the point reached."""
    yield "D", DELETE_COST, at
    state, role = divmod(symbol, 4)
    if state == UNWANTED:
        return
    extra = TRUNCATED_COST if state == TRUNCATED else 0
    if role in NEXT[at]:
        yield "K", extra, NEXT[at][role]
    for given in (USER, ASSISTANT):
        if given in NEXT[at]:
            yield "R", REROLE_COST + extra, NEXT[at][given]


class BlockTables:
    """Cost vectors, and what each symbol and each block of symbols makes of them."""

    def __init__(self) -> None:
        final = tuple(_with_inserts([0, float("inf"), float("inf"), 0]))
        self.vectors: list[Vector] = [final]
        number, steps = {final: 0}, []
        for vector in self.vectors:  # grows until no symbol leads to a new vector
            row = []
            for symbol in range(SYMBOLS):
                costs = _with_inserts([min(cost + vector[to] for _, cost, to in choices(symbol, at)) for at in range(len(NEXT))])
                least = min(costs)
                before = tuple(c - least for c in costs)
                if before not in number:
                    number[before] = len(self.vectors)
                    self.vectors.append(before)
                row.append((number[before], least))
            steps.append(row)
        self.before, self.cost = np.moveaxis(np.array(steps, np.int64), 2, 0)
        # One more symbol in front of every block: its code is the leading digit.
        self.block_before, self.block_cost = self.before, self.cost
        for _ in range(BLOCK - 1):
            cost = self.block_cost[:, None, :] + self.cost[self.block_before].transpose(0, 2, 1)
            self.block_before = self.before[self.block_before].transpose(0, 2, 1).reshape(len(steps), -1)
            self.block_cost = cost.reshape(len(steps), -1)
        self.edits = cache(self._edits)

    def _edits(self, behind: int, symbols: bytes, at: int) -> tuple[str, int]:
        """Cheapest edits of a block that starts ``at`` a point and has the vector ``behind`` it, and the point reached."""
        vectors = [behind]
        for symbol in reversed(symbols):
            vectors.append(int(self.before[vectors[-1], symbol]))
        letters = ""
        for symbol, now, after in zip(symbols, vectors[-1:0:-1], vectors[-2::-1], strict=True):
            spare = int(self.cost[after, symbol])
            edit = None
            while edit is None:
                due = self.vectors[now][at] + spare
                fitting = [x for x in choices(symbol, at) if x[1] + self.vectors[after][x[2]] == due]
                inserted = [("I", 0, to) for role, to in NEXT[at].items()
                            if role != SYSTEM and self.vectors[now][to] + INSERT_COST + spare == due]
                edit, _, at = min(fitting + inserted)
                letters += edit
                edit = None if edit == "I" else edit
        return letters, at

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """Least cost of a repair, and its edits: the first in alphabetical order."""
        digits = np.minimum(np.frombuffer(symbols, np.uint8), SYMBOLS - 1).astype(np.uint8)
        head, data = len(digits) % BLOCK, digits.tobytes()
        codes = digits[head:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
        vector, total, behind = 0, 0, []
        for code in codes[::-1]:
            behind.append(vector)
            total += int(self.block_cost[vector, code])
            vector = int(self.block_before[vector, code])
        behind.append(vector)
        for symbol in data[:head][::-1]:
            total += int(self.cost[vector, symbol])
            vector = int(self.before[vector, symbol])
        total += self.vectors[vector][BEGIN]
        letters, at = [], BEGIN
        for block in [data[:head], *(data[i:i + BLOCK] for i in range(head, len(data), BLOCK))]:
            found, at = self.edits(behind.pop(), block, at)
            letters.append(found)
        while self.vectors[0][at]:
            at = NEXT[at][_due(at)]
            letters.append("I")
        return int(total), "".join(letters)


def _due(at: int) -> int:
    """The speaker whose turn it is at a point of the pattern."""
    return ASSISTANT if at == AFTER_USER else USER


def repaired_roles(symbols: bytes, edits: str) -> list[dict]:
    """The turns that ``edits`` leave: the place of each, none for an inserted one, and its role where that is new."""
    turns, place, at = [], 0, BEGIN
    for edit in edits:
        place += edit != "I"
        if edit == "D":
            continue
        role = symbols[place - 1] % 4 if edit == "K" else _due(at)
        at = NEXT[at][role]
        turns.append({"place": None if edit == "I" else place, "role": None if edit == "K" else ROLES[role]})
    return turns


def _repairs() -> Callable[[list], tuple[list, ...]]:
    tables = BlockTables()
    sound = {INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")}

    def repair(conversations: list[list[dict]]) -> tuple[list, ...]:
        illegal, costs, audits, repaired = [], [], [], []
        for turns in conversations:
            symbols = bytes(t["symbol"] for t in turns)
            roles = np.frombuffer(symbols, np.uint8) % 4
            illegal.append(int((~np.isin(roles[:-1] * 4 + roles[1:], list(sound))).sum()))
            cost, edits = tables.repair(symbols)
            costs.append(cost)
            audits.append(edits)
            repaired.append(repaired_roles(symbols, edits))
        return illegal, costs, audits, repaired

    return repair


def repair_conversations(conversations: DataFrame, *, conv_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find what is wrong with each conversation and repair it at the least cost.

    The first table has one row per conversation: ``conv``; ``gaps``, the turn
    numbers missing between its first and last; ``blank``, ``duplicate`` and
    ``truncated``, its turns without text, with the role and text of an earlier
    one, or whose text does not end a sentence (each turn counts once, in this
    order); ``illegal``, its neighbouring turns that may not follow each
    other; ``cost``; and ``audit``, the edits in order: K(eep), R(erole),
    D(elete), I(nsert). The second table has the repaired turns: ``conv``,
    ``place`` from 0, ``role``, ``text``.

    Missing roles and texts are empty, turns without a number come first, and
    turns of one number go by role and text. Rows without a conversation
    belong to one of their own. Repeated rows are duplicates. Other columns
    are ignored; an empty table gives two empty ones. One task sees a number
    and a byte of each turn of a conversation, never its texts.
    """
    spark = conversations.sparkSession
    turns = saved(spark, ordered_turns(conversations, conv_column, turn_column, role_column, text_column), "turns")
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    faults = turns.select(
        "conv", "turn", "place", F.unhex(F.md5(F.concat_ws("\n", F.char_length("role"), "role", "text").cast("binary"))).alias("digest"),
        F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1))), F.lit(0)) - 1, F.lit(OTHER)).alias("speaker"),
        (ending == "").alias("blank"), (~ending.isin(".", "!", "?")).alias("truncated"))
    firsts = faults.groupBy(F.col("conv").alias("_conv"), F.col("digest").alias("_digest")).agg(F.min("place").alias("first"))
    faults = faults.join(firsts, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")))
    duplicate = ~F.col("blank") & (F.col("place") > F.col("first"))
    truncated = F.col("truncated") & ~F.col("blank") & ~duplicate
    state = F.when(F.col("blank") | duplicate, UNWANTED).when(truncated, TRUNCATED).otherwise(SOUND)
    found = faults.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.count_if("blank").alias("blank"), F.count_if(duplicate).alias("duplicate"), F.count_if(truncated).alias("truncated"),
        F.array_sort(F.collect_list(F.struct("place", (4 * state + F.col("speaker")).alias("symbol")))).alias("symbols"))
    report = saved(spark, with_python_columns(
        found, ["symbols"], "illegal long, cost long, audit string, repaired array<struct<place: long, role: string>>", _repairs,
        drop=("symbols",), setup=_repairs), "conversation-repairs")
    edits = report.select(F.col("conv").alias("_conv"), F.posexplode("repaired").alias("order", "edit"))
    repaired = edits.join(turns, F.col("_conv").eqNullSafe(F.col("conv")) & (F.col("edit.place") == F.col("place")), "left").select(
        F.col("_conv").alias("conv"), F.col("order").alias("place"), F.coalesce("edit.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report.drop("repaired"), repaired
