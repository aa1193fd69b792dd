"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut from their end into full pieces, so that
only the first piece is shorter. Each piece then goes where the sum of squares of
the numbers of open sequences per remaining gap becomes smallest. That keeps all
gaps in stock, so a piece that fits exactly is nearly always at hand.

Only lengths are packed, in groups of bounded size, and the number of groups
grows with the corpus. Defined cases: NULL and empty texts hold the end mark alone;
repeated rows are packed as often as they occur; an empty table packs into nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.text import stored

# Pieces packed together. Larger groups waste less at their end and take longer in one task.
GROUP = 100_000
# Sequences with at least this many free tokens are worth packing again.
POOR_GAP = 16
# Attempts in a row without a saving, after which a group is done.
TRIES = 4


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, in the order given."""
    stock = np.zeros(capacity + 1, dtype=np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        # Change of the sum of squares, halved, for each gap that is left over: from 0 to a new sequence's.
        left = stock[:capacity - length + 1]
        change = left + 1
        change[0] = 0
        taken = stock[length:]
        change = np.where(taken > 0, change - taken, capacity)
        change[-1] = left[-1] + 1 if length < capacity else 0
        rest = int(change.argmin())
        gap = rest + length
        if gap == capacity:
            number, made = made, made + 1
        else:
            number = open_by_gap[gap].pop()
            stock[gap] -= 1
        if rest:
            open_by_gap[rest].append(number)
            stock[rest] += 1
        numbers[i], offsets[i] = number, capacity - gap
    return numbers, offsets


def place_all(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place the longest pieces first, then pack poorly filled sequences again while that saves any.

    As many well-filled ones, chosen at random, are opened with them to give new
    combinations. The numbers of sequences saved this way stay unused.
    """
    order, chance = np.argsort(-lengths, kind="stable"), np.random.default_rng(0)
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    numbers[order], offsets[order] = place(lengths[order], capacity)
    failed = 0
    while failed < TRIES:
        used = np.unique(numbers)
        poor = capacity - np.bincount(numbers, lengths)[used] >= POOR_GAP
        good = used[~poor]
        opened = np.r_[used[poor], chance.choice(good, min(len(good), int(poor.sum())), replace=False)]
        pieces = order[np.isin(numbers[order], opened)]
        if not len(pieces):
            break
        again, starts = place(lengths[pieces], capacity)
        if again.max() + 1 < len(opened):
            numbers[pieces], offsets[pieces], failed = opened[again], starts, 0
        else:
            failed += 1
    return numbers, offsets


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of at most ``capacity`` tokens each."""
    pieces = stored(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP))

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        group = pa.Table.from_batches(rows)
        numbers, offsets = place_all(group.column(length).to_numpy(), capacity)
        numbers += TaskContext.get().partitionId() << 40
        yield from group.append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets)).to_batches()

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long", "offset long"])
    return pieces.repartition(groups).mapInArrow(pack_group, schema)
