"""Repair the structure of conversations at the least cost.

A conversation should be an optional system turn and then pairs of user and assistant
turns, or nothing. Turns may be kept, given another role, deleted or inserted. The least
cost from each turn to the end is a vector of one cost for each place in that structure.
Less its smallest cost, only a few dozen such vectors exist. Tables built once say, for every
vector and every block of ``BLOCK`` turns, which vector lies before the block and what the
block adds, so that a conversation is worked off block by block from its end. To read off
the edits, each block is expanded backward from the vector behind it, and the first of the
equally cheap edits in alphabetical order is taken from the front.

Turns are sorted within each conversation and streamed. Their short descriptions come before
their texts, so that a task holds some 20 bytes for each turn of one conversation, never its texts.

Defined cases: a NULL role or text counts as one space; turns without a number come first;
turns that share a number are ordered by role and then by a hash; turns without a conversation
id form one conversation; a role other than system, user and assistant fits nowhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
# Places in the structure: at the start, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
# The user or assistant turn that can follow each place.
NEXT = (USER, USER, ASSISTANT, USER)
ENDS = (START, ASSISTANT)

# What matters of a turn: a role that fits somewhere or none, whole or cut short; or that it has to go.
ROLES = "sua"
MUST_GO = 8
SYMBOLS = 9
BLOCK = 3


def kept_at(place: int, symbol: int) -> int | None:
    """The place after a turn that is kept, if its role fits."""
    role = symbol // 2
    if symbol != MUST_GO and role < len(ROLES) and (role == 0 and place == START or role and NEXT[place] == role + 1):
        return role + 1
    return None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[place]]) for place, cost in enumerate(costs)]
    return tuple(costs)


def _before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Least costs before a turn, from those after it."""
    costs, late = [], CUT_SHORT * (symbol % 2)
    for place in range(4):
        options = [DELETE + after[place]]
        if symbol != MUST_GO:
            options.append(REROLE + late + after[NEXT[place]])
            kept = kept_at(place, symbol)
            if kept is not None:
                options.append(KEEP + late + after[kept])
        costs.append(min(options))
    return _with_inserts(costs)


@cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All vectors, and for a turn and for a block: the vector before it and the cost it adds."""
    end = _with_inserts([0 if place in ENDS else 1 << 20 for place in range(4)])
    vectors, numbers, steps = [end], {end: 0}, []
    for vector in vectors:
        for symbol in range(SYMBOLS):
            costs = _before(vector, symbol)
            least = min(costs)
            found = tuple(c - least for c in costs)
            if found not in numbers:
                numbers[found] = len(vectors)
                vectors.append(found)
            steps.append((numbers[found], least))
    to, adds = np.array(steps).reshape(-1, SYMBOLS, 2).transpose(2, 0, 1)
    block_to, block_adds = to, adds
    # The first turn of a block is the highest digit of its number; the last is met first.
    for _ in range(BLOCK - 1):
        block_adds = (block_adds[:, None] + adds[block_to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block_to = to[block_to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, to, adds, block_to, block_adds


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The least cost and the first of its edit lists in alphabetical order, as initials."""
    vectors, to, adds, block_to, block_adds = tables()
    loose = len(symbols) % BLOCK
    digits = np.frombuffer(symbols, np.uint8)[loose:].reshape(-1, BLOCK)
    blocks = digits @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    at, cost, behind = 0, 0, []
    for block in blocks[::-1].tolist():
        behind.append(at)
        cost += int(block_adds[at, block])
        at = int(block_to[at, block])
    first = at
    for symbol in reversed(symbols[:loose]):
        cost += int(adds[at, symbol])
        at = int(to[at, symbol])
    cost += vectors[at][START]

    edits, place = [], START
    pieces = [(symbols[:loose], first)] if loose else []
    pieces += [(symbols[loose + i * BLOCK:loose + (i + 1) * BLOCK], v) for i, v in enumerate(reversed(behind))]
    for piece, after in pieces:
        inner = [after]
        for symbol in reversed(piece):
            inner.append(int(to[inner[-1], symbol]))
        for i, symbol in enumerate(piece):
            here, there = vectors[inner[-1 - i]], inner[-2 - i]
            added, there = int(adds[there, symbol]), vectors[there]
            late = CUT_SHORT * (symbol % 2)
            while True:
                left = here[place] + added
                if left == DELETE + there[place]:
                    edits.append("D")
                    break
                if here[place] == INSERT + here[NEXT[place]]:
                    edits.append("I")
                    place = NEXT[place]
                    continue
                kept = kept_at(place, symbol)
                if kept is not None and left == KEEP + late + there[kept]:
                    edits.append("K")
                    place = kept
                else:
                    edits.append("R")
                    place = NEXT[place]
                break
    while place not in ENDS:
        edits.append("I")
        place = NEXT[place]
    return cost, "".join(edits)


NAMES = {USER: b"user", ASSISTANT: b"assistant"}


class _Repaired:
    """The SHA-256 of a repaired conversation, one turn at a time."""

    def __init__(self, edits: str):
        self.edits, self.at, self.place = edits, 0, START
        self.digest, self.empty = hashlib.sha256(), True

    def _write(self, role: bytes, text: bytes) -> None:
        self.digest.update(role + b":" + text if self.empty else b"\n" + role + b":" + text)
        self.empty = False

    def inserts(self) -> None:
        while self.edits[self.at:self.at + 1] == "I":
            self.place = NEXT[self.place]
            self._write(NAMES[self.place], b"")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.inserts()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "D":
            return
        self.place = 1 + ROLES.index(role[0]) if edit == "K" else NEXT[self.place]
        self._write(role.encode() if edit == "K" else NAMES[self.place], text.encode())


RESULT = pa.schema([("conv", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _judge(turns: list[np.ndarray]) -> tuple[dict, str]:
    """Counts, cost and edits of a conversation from its turns' number, role, fault and hash."""
    number, known, role, fault, high, low = (np.concatenate(x) for x in zip(*turns))
    same = np.lexsort((np.arange(len(role)), low, high))
    again = np.zeros(len(role), bool)
    again[same[1:]] = (high[same[1:]] == high[same[:-1]]) & (low[same[1:]] == low[same[:-1]])
    blank = fault == 1
    repeated, cut = again & ~blank, (fault == 2) & ~again
    symbols = np.where(blank | repeated, MUST_GO, 2 * role + cut).astype(np.uint8)
    cost, edits = cheapest_edits(symbols.tobytes())
    fits = np.isin(role[:-1] * 4 + role[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
    seen = np.unique(number[known])
    return {"gaps": int(seen[-1]) - int(seen[0]) + 1 - len(seen) if len(seen) else 0, "blank": int(blank.sum()),
            "duplicate": int(repeated.sum()), "truncated": int(cut.sum()), "illegal": int((~fits).sum()),
            "cost": cost, "audit": edits}, edits


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of a sorted batch with the same conversation and kind of row."""
    ids, kinds = batch.column("conv"), batch.column("with_text").to_numpy(zero_copy_only=False)
    values, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
    new = (values[1:] != values[:-1]) | (missing[1:] != missing[:-1]) | (kinds[1:] != kinds[:-1])
    bounds = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
    for a, b in zip(bounds, bounds[1:]):
        if a < b:
            yield (None if missing[a] else int(values[a]), bool(kinds[a])), batch.slice(a, b - a)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a conversation, from its turns' descriptions and then its turns."""
    done, before, turns, result, text = [], None, [], {}, None

    def finish() -> None:
        text.inserts()
        done.append({"conv": before[0], **result, "repaired_sha256": text.digest.hexdigest()})

    for batch in batches:
        for group, rows in _runs(batch):
            if group != before:
                if before and before[1]:
                    finish()
                elif before:
                    result, edits = _judge(turns)
                    turns, text = [], _Repaired(edits)
                before = group
            column = lambda name: rows.column(name)
            if group[1]:
                for role, content in zip(column("role").to_pylist(), column("text").to_pylist()):
                    text.turn(role, content)
            else:
                turns.append((column("turn").fill_null(0).to_numpy(), ~column("turn").is_null().to_numpy(zero_copy_only=False),
                              column("initial").to_numpy(), column("fault").to_numpy(),
                              column("high").to_numpy(), column("low").to_numpy()))
        if len(done) >= 1000:
            yield pa.RecordBatch.from_pylist(done, RESULT)
            done = []
    if before:
        finish()
    yield pa.RecordBatch.from_pylist(done, RESULT)


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the least cost, the edits, and a hash of the repaired text.

    The repaired text has a line ``role:text`` for each turn. A turn's first fault counts: blank, a
    repetition of an earlier turn, or cut short, which is ending in something else than ``. ! ?``.
    """
    content, speaker = F.coalesce(F.col(text), F.lit(" ")), F.coalesce(F.col(role), F.lit(" "))
    last = F.regexp_extract(F.col("text"), r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    described = turns.select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        speaker.alias("role"), content.alias("text")).select(
        "*", F.xxhash64("role", "text").alias("high"), F.xxhash64("text", "role", F.lit(1)).alias("low"),
        F.when(last == "", 1).when(last.isin(".", "!", "?"), 0).otherwise(2).alias("fault"),
        F.coalesce(*[F.when(F.col("role").startswith(r), n) for n, r in enumerate(ROLES)], F.lit(3)).alias("initial"))
    both = described.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text")).withColumn(
        "text", F.when(F.col("with_text"), F.col("text")))
    ordered = both.repartition("conv").sortWithinPartitions("conv", "with_text", F.asc_nulls_first("turn"), "role", "high", "low")
    found = ordered.mapInArrow(_repair, "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                        "cost long, audit string, repaired_sha256 string")
    return found.withColumnRenamed("conv", conversation)
