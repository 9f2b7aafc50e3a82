"""Repair of damaged conversations by a generalised LR parser with edits.

A conversation should be an optional system turn and then pairs of a user's and an assistant's turn. The parser reads turns
from left to right and keeps every edit open: keep a turn, give it the role that fits, delete it, or insert an
empty turn. Its stacks form one graph: stacks with equal tops share what follows, so of those only the one with
the least (cost, audit) goes on, where the audit is the string of edits so far. After each turn at most four tops are
left, and each needs one byte to name the top below it, so a conversation of any length takes linear time and little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off adds to the cost unless it is deleted.
TRUNCATED_COST = 3
SPACE = " \t\n\x0b\f\r"

#: The role grammar as a table: stack top after reductions, next role, new top.
START, SYSTEM, USER, PAIR = range(4)
_SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
_ACCEPT = {START, PAIR}
_WRITTEN = "ua"  # roles that an edit can give


def _inserted(top: int) -> dict[int, str]:
    """Tops reached from ``top`` by inserting turns, with the edits; more insertions only lead back to one of them."""
    found, now = {top: ""}, top
    while (new := next(_SHIFT[now, role] for role in _WRITTEN if (now, role) in _SHIFT)) not in found:
        found[new] = found[now] + INSERT
        now = new
    return found


def _actions(top: int, role: str, unusable: bool, truncated: bool) -> list[tuple[int, int, str]]:
    """New top, cost and edits for one turn read on ``top``: of those that lead to the same top, the least."""
    best: dict[int, tuple[int, str]] = {}
    for now, edits in _inserted(top).items():
        taken = [(now, DELETE)]
        if not unusable:
            taken += [(_SHIFT[now, role], KEEP)] if (now, role) in _SHIFT else []
            taken += [(_SHIFT[now, new], REROLE) for new in _WRITTEN if (now, new) in _SHIFT]
        for new, edit in taken:
            cost = len(edits) * COSTS[INSERT] + COSTS[edit] + (TRUNCATED_COST if truncated and edit != DELETE else 0)
            best[new] = min(best.get(new, (cost, edits + edit)), (cost, edits + edit))
    return [(new, *found) for new, found in best.items()]


_TABLE = {key: [_actions(top, *key) for top in range(4)] for key in product("sua-", (False, True), (False, True))}
_EDITS = sorted({edits for rows in _TABLE.values() for row in rows for _, _, edits in row})
_CODE = {edits: code << 2 for code, edits in enumerate(_EDITS)}


class Parser:
    """The stack graph of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.tops = [(START, 0, 0)]  # top, cost and rank; ranks sort the audits, of which none begins another
        self.below = bytearray()  # for each turn and top: the edits and the top below

    def read(self, role: str, unusable: bool, truncated: bool) -> None:
        table, best = _TABLE[role if role in "sua" and role else "-", unusable, truncated], {}
        for top, cost, rank in self.tops:
            for new, more, edits in table[top]:
                candidate = (cost + more, rank, edits, top)
                if new not in best or candidate < best[new]:
                    best[new] = candidate
        row = bytearray(4)
        ranks = {key: rank for rank, key in enumerate(sorted({found[1:3] for found in best.values()}))}
        self.tops = []
        for new, (cost, rank, edits, top) in best.items():
            row[new] = _CODE[edits] | top
            self.tops.append((new, cost, ranks[rank, edits]))
        self.below += row

    def finish(self) -> tuple[int, str]:
        """Cost and audit of the least repair."""
        cost, _, last, top = min((cost + len(edits) * COSTS[INSERT], rank, edits, top) for top, cost, rank in self.tops for end, edits in _inserted(top).items() if end in _ACCEPT)
        audit = [last]
        for at in range(len(self.below) - 4, -1, -4):
            code = self.below[at + top]
            audit.append(_EDITS[code >> 2])
            top = code & 3
        return cost, "".join(reversed(audit))


class _Report:
    """Counts of one conversation, whose turns come in order."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.parser = conv_id, Parser()
        self.faults, self.illegal, self.before = [0, 0, 0], 0, None
        self.first = self.last = None
        self.numbers = 0

    def read(self, turn: int | None, role: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if fault:
            self.faults[fault - 1] += 1
        if self.before is not None and self.before + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role
        self.parser.read(role, fault in (1, 2), fault == 3)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, *self.faults, self.illegal, *self.parser.finish()


_REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, done = None, []

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*done, strict=True), _REPORT, strict=True)], schema=_REPORT)

    for batch in batches:
        for conv_id, turn, initial, fault in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "initial", "fault")), strict=True):
            if now is None or now.conv_id != conv_id:
                if now:
                    done.append(now.row())
                now = _Report(conv_id)
            if fault is not None:
                now.read(turn, initial, fault)
        if done:
            yield rows()
            done = []
    if now:
        done = [now.row()]
        yield rows()


def _turns(turns: DataFrame) -> DataFrame:
    """``turns`` by conversation; one without role and text has no text here and stands for its conversation alone."""
    real = F.col("role").isNotNull() | F.col("text").isNotNull()
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.when(real, F.col("turn").cast("long")).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.when(real, F.coalesce("text", F.lit(""))).alias("text")).repartition("conv_id")


_ORDER = ["conv_id", "turn", "role", "text"]  # ascending, with nulls first


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, and the least edits that repair it.

    Turns are sorted by number, null first, then role and text. ``gaps`` counts missing numbers. Each turn has at most one
    fault: ``blank``, ``duplicate`` (said before in the same role) or ``truncated`` (its last character ends no sentence).
    ``illegal`` counts neighbours whose roles can't follow each other. ``cost`` and ``audit``, a string of ``K``, ``R``, ``D`` and ``I``,
    give the cheapest repair, of equal ones the first by letters.

    Roles count by their first letter. A null text is empty, a null role fits nowhere. A row with neither only names its
    conversation, which may thus have no turns and an empty audit. Rows without ``conv_id`` are left out; other columns are not read.
    A conversation is read by one task as a stream, since each edit depends on all before it.
    """
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(F.col("text").isNull(), None).when(end == "", 1).when(again, 2).when(~end.isin(".", "!", "?"), 3).otherwise(0)
    marked = _turns(turns).withColumn("fault", fault).sortWithinPartitions(*_ORDER, "fault")
    report = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return marked.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(_parse, report)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits that ``repair_plans`` found for the same ``turns``: conv_id, turn (from 1), role, text.

    A conversation of which nothing is left has no rows.
    """
    so_far = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    edits = plans.select("conv_id", F.posexplode(F.split("audit", "(?<=.)(?=.)")).alias("step", "edit")).where("edit <> ''")
    written = F.col("edit") != DELETE
    edits = edits.select("conv_id", "edit", F.count(F.when(F.col("edit") != INSERT, 1)).over(so_far).alias("place"), F.count(F.when(written, 1)).over(so_far).alias("number"),
                         F.count(F.when(written, 1)).over(Window.partitionBy("conv_id")).alias("n")).where(written)
    placed = _turns(turns).where("text is not null").withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*_ORDER[1:])))
    given = F.when((F.col("n") - F.col("number")) % 2 == 0, "assistant").otherwise("user")  # pairs end the conversation
    own = F.when(F.col("edit") == INSERT, None).otherwise(F.col("place"))
    both = edits.withColumn("place", own).join(placed, ["conv_id", "place"], "left")
    return both.select("conv_id", F.col("number").alias("turn"), F.when(F.col("edit") == KEEP, F.col("role")).otherwise(given).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
