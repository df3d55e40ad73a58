"""Cheapest repair of broken conversations by integer shortest paths.

A sound conversation is empty or holds pairs of a user's and an assistant's
turn, with at most one system turn ahead of them.  Turns may be kept, given
another role, deleted or inserted, each at a cost.  The cheapest repair is a
shortest path through a graph whose nodes are (turns read, role of the last turn
kept).  Every path has one integer as its weight:

    cost | letter 1 | letter 2 | ... | 0 | 0

The high digits carry the cost.  The low ones have a fixed width and spell the
edits (Delete, Insert, Keep, Rerole) in the order of their letters, with zeros
after the last one.  The smaller integer is therefore the cheaper repair and,
at equal cost, the one whose letters come first, so a plain minimum decides
everything.

Long conversations are read in blocks.  Between blocks, a path's letters give
way to their rank among the few paths that are left, which keeps the integers
short.  Turns are never gathered: a task reads each conversation twice in
order, first without texts to decide and then with them to edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskroll.sources.checkpoint import cut_lineage

#: Role of the last turn kept, also the code of a turn's role by its initial; 0 is none, or any other role.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = [None, "system", "user", "assistant"]
#: Whose turn follows.
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SOUND, TRUNCATED, USELESS = range(3)

LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
_DIGIT_BITS, _RANK_BITS = 3, 2
#: Turns read with integers of one width.
BLOCK = 64

WHITE_SPACE = " \t\n\x0b\x0c\r"


class Costs(NamedTuple):
    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  #: on top, for a truncated turn that stays


def _extend(weight: int, room: int, width: int, cost: int, letter: int) -> tuple[int, int]:
    """A path's weight and the digits that are left after one more edit."""
    room -= _DIGIT_BITS
    return weight + (cost << (width + _RANK_BITS)) + (letter << room), room


def _block_paths(turns: bytes, starts: dict[int, int], costs: Costs, last: bool) -> tuple[dict[int, int], int]:
    """Least weight by role of the last turn kept, after ``turns`` (4 x role + fault), and the width of the letters."""
    width = _DIGIT_BITS * (2 * len(turns) + 2)
    paths = {role: (start << width, width) for role, start in starts.items()}
    for turn in turns:
        initial, fault = divmod(turn, 4)
        extra = costs.truncated if fault == TRUNCATED else 0
        found: dict[int, tuple[int, int]] = {}
        for role, (weight, room) in paths.items():
            inserted = NEXT[role], *_extend(weight, room, width, costs.insert, INSERT)
            for at, before, left in ((role, weight, room), inserted):
                edits = [(at, costs.delete, DELETE)]
                if fault != USELESS:
                    edits.append((NEXT[at], costs.rerole + extra, REROLE))
                    if initial == NEXT[at] or (initial == SYSTEM and at == NONE):
                        edits.append((initial, costs.keep + extra, KEEP))
                for to, cost, letter in edits:
                    path = _extend(before, left, width, cost, letter)
                    found[to] = min(found.get(to, path), path)
        paths = found
    if last:
        ends = []
        for role, path in paths.items():
            for _ in range({USER: 1, SYSTEM: 2}.get(role, 0)):
                path = _extend(*path, width, costs.insert, INSERT)
            ends.append(path)
        paths = {NONE: min(ends)}
    return {role: weight for role, (weight, _) in paths.items()}, width


def cheapest_edits(turns: bytes, costs: Costs = Costs()) -> str:
    """Letters of the cheapest edits of a conversation, each turn given as 4 x role + fault."""
    starts, blocks = {NONE: 0}, []
    firsts = range(0, len(turns), BLOCK)
    for first in firsts:
        weights, width = _block_paths(turns[first : first + BLOCK], starts, costs, first == firsts[-1])
        came_from = {start & ((1 << _RANK_BITS) - 1): role for role, start in starts.items()}
        spelled = {role: weight & ((1 << (width + _RANK_BITS)) - 1) for role, weight in weights.items()}
        blocks.append({role: (came_from[low >> width], low & ((1 << width) - 1), width) for role, low in spelled.items()})
        rank = {role: i for i, role in enumerate(sorted(spelled, key=spelled.get))}
        starts = {role: (weight >> (width + _RANK_BITS) << _RANK_BITS) + rank[role] for role, weight in weights.items()}
    role, letters = NONE, []
    for block in reversed(blocks):
        role, low, width = block[role]
        digits = [low >> shift & 7 for shift in range(width - _DIGIT_BITS, -1, -_DIGIT_BITS)]
        letters.append("".join(LETTERS[d] for d in digits if d))
    return "".join(reversed(letters))


def _plan(turns: bytes, costs: Costs) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the edits, and the role that each one gives (0: the turn's own)."""
    letters = cheapest_edits(turns, costs)
    given, last, at = [], NONE, 0
    for letter in letters:
        given.append(NEXT[last] if letter in "IR" else NONE)
        if letter != "D":
            last = given[-1] or turns[at] // 4
        at += letter != "I"
    return np.frombuffer(letters.encode(), np.uint8), np.array(given, np.int8)


_short_plan = lru_cache(100_000)(_plan)


def repair(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Edits that make every conversation of ``turns`` (conv_id, turn, role, text) sound.

    A conversation's rows are read by turn, nulls first, then by role and text.
    The first fault that applies counts: ``blank`` (white space only),
    ``duplicate`` (role and text were seen earlier) or ``truncated`` (the last
    character is none of ``.!?``); blank and duplicate turns must go.  Null roles
    and texts count as empty, rows without a conv_id are one conversation, and
    other columns are ignored.

    Returns one row per edit, in order of ``step`` from 1: ``conv_id``,
    ``step``, the ``edit`` (D, I, K or R) and its ``cost``, and the turn with its
    ``role`` and ``text`` after the edit, its ``fault``, and ``illegal`` where its
    role cannot follow the one before it.  Rows with edit D are not part of the
    repaired conversation.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    by_place = Window.partitionBy("conv_id").orderBy("place")
    initial = F.substring("role", 1, 1)
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order)).select(
        "*", (F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1).alias("repeated"))
    pair = F.concat(F.lag(initial).over(by_place), initial)
    rows = rows.select(
        "conv_id", "turn", "role", "text", "place", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.when(trimmed == "", "blank").when(F.col("repeated"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    role_code = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for x in ("s", SYSTEM, "u", USER, "a", ASSISTANT)]), initial), F.lit(NONE))
    fault_code = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(USELESS)
    rows = rows.withColumn("code", (role_code * 4 + fault_code).cast("byte"))

    # Each turn once without its text, to decide, and once with it, after all turns of its conversation.
    named = ["turn", "role", "text", "illegal", "fault"]
    full = F.struct(F.lit(True).alias("edit"), *named)
    bare = F.struct(F.lit(False).alias("edit"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in named])
    twice = rows.select("conv_id", "place", "code", F.inline(F.array(bare, full))).sortWithinPartitions("conv_id", "edit", "place")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = _Conversation(costs)
        for batch in batches:
            yield conversation.edit(batch)

    return twice.mapInArrow(apply, f"conv_id {key}, step long, edit string, cost long, turn long, role string, text string, "
                                   "fault string, illegal boolean")


class _Conversation:
    """The conversation that a task is reading."""

    def __init__(self, costs: Costs):
        self.costs, self.turns = costs, bytearray()
        self.cost_of = np.zeros(128, np.int64)
        self.cost_of[[ord(c) for c in "DIKR"]] = costs.delete, costs.insert, costs.keep, costs.rerole

    def _decide(self) -> None:
        plan = _short_plan if len(self.turns) <= 32 else _plan
        self.letters, self.given = plan(bytes(self.turns), self.costs)
        self.read = np.flatnonzero(self.letters != ord("I"))  # the edits of turns that were there
        self.turns, self.done, self.turn = bytearray(), 0, 0

    def edit(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The edited turns of ``batch``, which may start and end anywhere in a conversation."""
        editing = pc.cast(batch.column("edit"), pa.int8()).to_numpy()
        place, code = batch.column("place").to_numpy(), batch.column("code").to_numpy()
        starts = np.flatnonzero(place == 1).tolist()
        starts = starts if starts and starts[0] == 0 else [0, *starts]
        found = []
        for first, last in zip(starts, [*starts[1:], len(place)], strict=True):
            if first == last:
                continue
            if not editing[first]:
                self.turns += code[first:last].tobytes()
                continue
            if place[first] == 1:
                self._decide()
            self.turn += last - first
            end = self.read[self.turn - 1] + 1 if self.turn < len(self.read) else len(self.letters)
            letters = self.letters[self.done : end]
            row = np.full(len(letters), -1)
            row[letters != ord("I")] = np.arange(first, last)
            found.append((np.full(len(row), first), row, letters, self.given[self.done : end], np.arange(self.done, end) + 1))
            self.done = end
        if not found:
            return _edited([pa.array([], batch.schema.field("conv_id").type)] + [None] * 8)
        owner, row, letters, given, steps = map(np.concatenate, zip(*found, strict=True))
        source = pa.array(row, mask=row < 0)
        turn, role, text, illegal, fault = (batch.column(c).take(source) for c in ("turn", "role", "text", "illegal", "fault"))
        stays_cut = pc.and_(pc.fill_null(pc.equal(fault, "truncated"), False), pa.array(letters != ord("D")))
        cost = self.cost_of[letters] + self.costs.truncated * stays_cut.to_numpy(zero_copy_only=False)
        role = pc.coalesce(pa.array(ROLES, role.type).take(pa.array(given)), role)
        return _edited([batch.column("conv_id").take(pa.array(owner)), pa.array(steps), pa.array([chr(c) for c in letters]),
                        pa.array(cost), turn, role, pc.fill_null(text, ""), fault, pc.fill_null(illegal, False)])


def _edited(columns: list[pa.Array | None]) -> pa.RecordBatch:
    names = ["conv_id", "step", "edit", "cost", "turn", "role", "text", "fault", "illegal"]
    types = [columns[0].type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array([], t) if c is None else c.cast(t) for c, t in zip(columns, types, strict=True)], names)


def spell_out(edits: DataFrame) -> DataFrame:
    """``conv_id``, ``audit`` (all its edits in order) and the SHA-256 of the repaired conversation, a line ``role:text`` a turn.

    A task reads the ordered edits once and holds one hash, however long a conversation is.
    """
    key = edits.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, lines, done = None, [], None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "step", "edit", "role", "text")]
            for at, step, edit, role, text in zip(*columns, strict=True):
                if step == 1:
                    if audit:
                        done.append((conv_id, "".join(audit), lines.hexdigest()))
                    conv_id, audit, lines, between = at, [], hashlib.sha256(), ""
                audit.append(edit)
                if edit != "D":
                    lines.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield table(done, batch)
            done = []
        if audit:
            yield table([(conv_id, "".join(audit), lines.hexdigest())], batch)

    def table(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        types = [like.schema.field("conv_id").type, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["conv_id", "audit", "repaired_sha256"])

    ordered = edits.select("conv_id", "step", "edit", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(read, f"conv_id {key}, audit string, repaired_sha256 string")


def report(turns: DataFrame, among: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Faults and cheapest repair of every conversation whose ``conv_id`` is in ``among``.

    ``gaps`` counts the numbers missing between the first and the last turn,
    ``illegal`` the neighbours whose roles cannot follow each other, ``cost`` the
    repair; ``audit`` and ``repaired_sha256`` are those of :func:`spell_out`.
    A conversation without turns has zeros, no edits and the hash of nothing.
    """
    edits = cut_lineage(repair(turns, costs))
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counted = edits.groupBy("conv_id").agg(gaps.alias("gaps"), *faults, F.count_if(F.col("illegal")).alias("illegal"), F.sum("cost").alias("cost"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    numbers, spelled = counted.withColumnRenamed("conv_id", "of"), spell_out(edits).withColumnRenamed("conv_id", "in")
    every = among.select("conv_id").distinct()
    return (every.join(numbers, F.col("conv_id").eqNullSafe(F.col("of")), "left").join(spelled, F.col("conv_id").eqNullSafe(F.col("in")), "left")
            .select("conv_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
