"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has at most one system turn and then user and assistant turns in
alternation, ending with the assistant. Faulty rows can be deleted, given another role, or supplemented by
empty turns. The cheapest edits are found from the end: for every role that may have come before, what the
rest costs at least. These four costs matter only by their differences, which take few values, so the step
over any block of rows is worked out once and then looked up (the method of the Four Russians). Edits are
then read off from the start, looking into a block only the first time it is met.

Conversations may be of any length. Their rows are sorted over many tasks and packed into short runs, of
which later steps hold one at a time.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.stored import stored
from runledger.operators.joins import salted_join

BLOCK = 3  # rows whose edits are looked up together
SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # what edits cost, and a truncated turn that stays
_NEVER = 1 << 40
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # what came last; roles have the same numbers, others are 0
_FOLLOWS = {(_START, _SYSTEM), (_START, _USER), (_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the turn that an insertion or a new role gives
_NAMES = ("", "system", "user", "assistant")
_SOUND, _CUT, _USELESS = range(3)  # a symbol is a role times three plus one of these
_PACK_ROWS, _PACK_SIZE = 32, 1 << 13


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[last]]) for last, cost in enumerate(costs)]
    return tuple(costs)


def _edits(last: int, symbol: int, rest: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """What can be done with a row after ``last``: cost to the end, letter, and what then came last."""
    role, fault = divmod(symbol, 3)
    found = [(DELETE + rest[last], "D", last)]
    if fault != _USELESS:
        extra = TRUNCATED * (fault == _CUT)
        if (last, role) in _FOLLOWS:
            found.append((extra + rest[role], "K", role))
        found.append((extra + REROLE + rest[_NEXT[last]], "R", _NEXT[last]))
    return found


def _before(symbol: int, rest: tuple[int, ...]) -> tuple[int, ...]:
    return _with_insertions([min(_edits(last, symbol, rest))[0] for last in range(4)])


_AT_END = _with_insertions([0, _NEVER, _NEVER, 0])


@cache
def _tables() -> tuple[list[tuple[int, ...]], list[dict[bytes, int]]]:
    """All sets of four costs, the least taken off, and the step from each over every block of rows."""
    vectors, steps = [_AT_END], []
    numbers = {_AT_END: 0}
    for rest in vectors:  # grows meanwhile
        steps.append({})
        for symbol in range(12):
            costs = _before(symbol, rest)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in numbers:
                numbers[costs] = len(vectors)
                vectors.append(costs)
            steps[-1][bytes([symbol])] = numbers[costs]
    for size in range(2, BLOCK + 1):
        for block in map(bytes, itertools.product(range(12), repeat=size)):
            for step in steps:
                step[block] = steps[step[block[1:]]][block[:1]]
    return vectors, steps


def _blocks(symbols: bytes) -> list[bytes]:
    return [symbols[i : i + BLOCK] for i in range(0, len(symbols), BLOCK)]


@cache
def _traced(last: int, block: bytes, after: int) -> tuple[str, int, int]:
    """The first of the cheapest edits of a block by their letters, what came last, and their cost."""
    vectors, steps = _tables()
    letters, paid = "", 0
    for i, symbol in enumerate(block):
        rest = vectors[steps[after][block[i + 1 :]] if i + 1 < len(block) else after]
        costs = _before(symbol, rest)
        while True:
            options = [*_edits(last, symbol, rest), (INSERT + costs[_NEXT[last]], "I", _NEXT[last])]
            letter, now = min((letter, now) for cost, letter, now in options if cost == costs[last])
            letters += letter
            paid += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[letter]
            last = now
            if letter != "I":
                paid += TRUNCATED * (letter != "D" and symbol % 3 == _CUT)
                break
    return letters, last, paid


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted rows of one conversation: a symbol for each row, and the turns that may stay."""
    number = TaskContext.get().partitionId() << 40
    current, packs, size = None, [], 0

    def batch_of(packs: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string())]
        columns = [pa.array([bytes(v) if kind == pa.binary() else v for v in values], kind) for values, kind in zip(zip(*packs, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "pack", "symbols", "roles", "texts"])

    for batch in batches:
        for conv_id, role, text, kind, first, copies in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "kind", "first", "copies")), strict=True):
            if not packs or current != conv_id or len(packs[-1][2]) >= _PACK_ROWS or size > _PACK_SIZE:
                if len(packs) >= 1000:
                    yield batch_of(packs)
                    packs = []
                number, current, size = number + 1, conv_id, 0
                packs.append([conv_id, number, bytearray(), [], []])
            pack = packs[-1]
            if first:
                pack[2].append(kind)
                if kind % 3 != _USELESS:
                    pack[3].append(role)
                    pack[4].append(text)
                    size += len(text)
                copies -= 1
            while copies:
                here = min(copies, 10_000)
                pack[2].extend(bytes([kind // 3 * 3 + _USELESS]) * here)
                copies -= here
                if copies:
                    yield batch_of(packs)
                    number += 1
                    packs = [[conv_id, number, bytearray(), [], []]]
                    pack = packs[-1]
    if packs:
        yield batch_of(packs)


def _from_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every pack, the number of the costs after it; packs of a conversation come last first."""
    steps = _tables()[1]
    current, number = None, 0
    for batch in batches:
        after = []
        for conv_id, symbols in zip(batch["conv_id"].to_pylist(), batch["symbols"].to_pylist(), strict=True):
            if conv_id != current:
                current, number = conv_id, 0
            after.append(number)
            for block in reversed(_blocks(symbols)):
                number = steps[number][block]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["pack"], pa.array(after, pa.int32())], ["conv_id", "pack", "after"])


class _Repaired:
    """The repaired conversation so far; turns are hashed as they come."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.last, self.before = conv_id, _START, None
        self.cost, self.illegal, self.audit, self.turns, self.digest = 0, 0, [], 0, hashlib.sha256()

    def turn(self, role: str, text: str) -> None:
        self.digest.update(("\n" * (self.turns > 0) + f"{role}:{text}").encode())
        self.turns += 1

    def add(self, symbols: bytes, roles: list[str], texts: list[str], after: int) -> None:
        steps = _tables()[1]
        for symbol in symbols:
            role = symbol // 3
            self.illegal += self.before is not None and (self.before == _START or role == _START or (self.before, role) not in _FOLLOWS)
            self.before = role
        blocks, numbers = _blocks(symbols), [after]
        for block in reversed(blocks[1:]):
            numbers.append(steps[numbers[-1]][block])
        turns = zip(roles, texts, strict=True)
        for block, number in zip(blocks, reversed(numbers), strict=True):
            last = self.last
            letters, self.last, paid = _traced(last, block, number)
            self.cost += paid
            self.audit.append(letters)
            rows = iter(block)
            for letter in letters:
                symbol = _SOUND if letter == "I" else next(rows)
                role, text = next(turns) if letter != "I" and symbol % 3 != _USELESS else ("", "")
                if letter != "D":
                    last = symbol // 3 if letter == "K" else _NEXT[last]
                    self.turn(role if letter == "K" else _NAMES[last], text)

    def row(self) -> tuple:
        while _AT_END[self.last]:
            self.last = _NEXT[self.last]
            self.audit.append("I")
            self.cost += INSERT
            self.turn(_NAMES[self.last], "")
        return self.conv_id, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation = None
    names, kinds = ["conv_id", "illegal", "cost", "audit", "repaired_sha256"], [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    for batch in batches:
        done = []
        for conv_id, *pack in zip(*(batch[c].to_pylist() for c in ("conv_id", "symbols", "roles", "texts", "after")), strict=True):
            if conversation is None or conversation.conv_id != conv_id:
                if conversation:
                    done.append(conversation.row())
                conversation = _Repaired(conv_id)
            conversation.add(*pack)
        yield batch_of(done)
    if conversation:
        yield batch_of([conversation.row()])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of every conversation in ``rows`` (conv_id, turn, role, text).

    Rows are taken by turn, those without a number first; rows of one turn by role, then text. Nulls in role
    and text count as one space. A row is blank if its text has only white space, a duplicate if its role and
    text occurred before, and truncated if its text doesn't end with ``.``, ``!`` or ``?``; the first of
    these counts. ``illegal`` is the number of neighbours whose roles don't follow each other.

    ``audit`` has a letter for each edit in order: K keeps a row, R makes it a user or assistant turn, D deletes
    it, I inserts an empty turn. Blank rows and duplicates have to go. Of equally cheap repairs, the one whose
    letters come first is taken. ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. ``gaps``
    counts missing turn numbers. Rows without a conv_id make up one conversation; other columns are not looked at.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    once = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    once = stored(once.withColumn("digest", F.md5(F.concat_ws(":", F.length("role"), "role", "text"))), "conversations")

    known = F.struct(F.coalesce("conv_id", F.lit(0)).alias("conv_id"), F.col("conv_id").isNull().alias("no_id"), "digest")
    order = F.struct(F.col("turn").isNotNull(), "turn")
    keyed = once.withColumns({"key": known, "at": order})
    earliest = keyed.groupBy("key").agg(F.min("at").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    stripped = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(_START)
    fault = F.when(F.col("blank"), _USELESS).when(~F.col("first"), _USELESS).when(F.col("cut"), _CUT).otherwise(_SOUND)
    judged = (
        salted_join(keyed, earliest, ["key"], "turn", "left")
        .withColumns({"first": F.coalesce(F.col("at") == F.col("earliest"), F.lit(True)), "blank": stripped == "", "cut": ~F.right(stripped, F.lit(1)).isin(".", "!", "?")})
        .withColumn("kind", (number * 3 + fault).cast("int"))
        .select("conv_id", "turn", "role", "text", "copies", "first", "blank", "cut", "kind")
    )
    judged = stored(judged, "conversations")

    single = F.col("first").cast("int")
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - single)).alias("duplicate"),
        F.sum(F.when(~F.col("blank") & F.col("cut"), single).otherwise(0)).cast("long").alias("truncated"),
    )
    by_turn = ("conv_id", F.asc_nulls_first("turn"), "role")
    ordered = judged.repartitionByRange(*by_turn, F.substring("text", 1, 50)).sortWithinPartitions(*by_turn, "text")
    packs = ordered.mapInArrow(_packed, "conv_id long, pack long, symbols binary, roles array<string>, texts array<string>")
    packs = stored(packs, "conversations")
    symbols = packs.select("conv_id", "pack", "symbols").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("pack"))
    after = symbols.mapInArrow(_from_the_end, "conv_id long, pack long, after int").select("pack", "after")
    whole = packs.join(after, "pack").repartition("conv_id").sortWithinPartitions("conv_id", "pack")
    repaired = whole.mapInArrow(_repaired, "conv_id long, illegal long, cost long, audit string, repaired_sha256 string")
    return counts.join(repaired.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
