"""Compress vectors to short codes: one entry number for each part of a vector.

Every part position has its own codebook, fitted by k-means over all vectors. An entry
and the parts assigned to it form a ball. Only entries nearer than twice its radius can
take a part away from it. A part in the ball's core, nearer to its entry than half the way
to the next one, stays without a further look; the others lie in rings, and their ring says
how many of the neighbours have to be tried. Distances are whole numbers, so that the result
does not depend on how the vectors are dealt over tasks.

Defined cases: rows are dropped if their vector is NULL or empty, holds a NULL or non-finite component
or is not as long as that of the first row by key; components beyond +-65,536 count as that
value; a length that the parts do not divide is filled up with zeros. Rows without a key are
encoded but never start an entry, repeated rows are encoded as often as they occur, and with
fewer rows than entries there are as many entries as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.text import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Steps per unit of a component, and the largest number of steps.
SCALE, LIMIT = 4096, 1 << 28


def in_steps(vector: Column) -> Column:
    """A vector in whole steps, rounded down."""
    bounded = lambda x: F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * SCALE))
    return F.transform(vector, lambda x: F.floor(bounded(x)).cast("int"))


def nearest(parts: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, ties to the lower number.

    ``own`` is the ball that each part is in so far. Any start gives the same result.
    """
    apart = np.square(entries[:, None] - entries[None]).sum(2)
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    apart = np.take_along_axis(apart, order, axis=1)
    best, least = own.copy(), np.square(parts - entries[own]).sum(1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, own, least)
    neighbours = (apart <= 4 * radius[:, None]).sum(1)
    ring = np.zeros(len(parts), np.int64)
    for ball in np.flatnonzero(neighbours):
        inside = np.flatnonzero(own == ball)
        ring[inside] = np.searchsorted(apart[ball, :neighbours[ball]], 4 * least[inside], side="right")
    for step in range(int(ring.max(initial=0))):
        going = np.flatnonzero(ring > step)
        other = order[own[going], step]
        distance = np.square(parts[going] - entries[other]).sum(1)
        better = (distance < least[going]) | (distance == least[going]) & (other < best[going])
        best[going[better]], least[going[better]] = other[better], distance[better]
    return best, least


def _assign(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``rows`` with new ``codes`` and ``error``, and a row of ``sums`` for each task.

    The sums hold, for each entry of each part, the number of its parts and their total.
    """
    parts, entries, width = codebooks.shape
    spark_type = rows.schema["row"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, kept = np.zeros((parts, entries, width + 1), np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            kept = batch.schema.field("row").type
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            cut = np.pad(vectors, ((0, 0), (0, parts * width - vectors.shape[1]))).reshape(-1, parts, width)
            codes = batch.column("codes").flatten().to_numpy().astype(np.int64).reshape(-1, parts)
            error = np.zeros(len(codes), np.int64)
            for part in range(parts):
                codes[:, part], distance = nearest(cut[:, part], codebooks[part], codes[:, part])
                error += distance
                np.add.at(sums[part, :, 0], codes[:, part], 1)
                np.add.at(sums[part, :, 1:], codes[:, part], cut[:, part])
            listed = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel().astype(np.int32))
            yield pa.record_batch([batch.column("row"), batch.column("vector"), listed, pa.array(error),
                                   pa.nulls(batch.num_rows, pa.list_(pa.int64()))], ["row", "vector", "codes", "error", "sums"])
        if kept is not None:
            none = [pa.nulls(1, kind) for kind in (kept, pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64())]
            yield pa.record_batch([*none, pa.array([sums.ravel()], pa.list_(pa.int64()))], ["row", "vector", "codes", "error", "sums"])

    return rows.select("row", "vector", "codes").mapInArrow(
        assign, f"row {spark_type}, vector array<int>, codes array<int>, error long, sums array<long>")


def _moved(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; one without parts stays."""
    totals = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (codebooks.shape[2] + 1), np.int64)
    cells = assigned.select(F.posexplode("sums").alias("cell", "n")).groupBy("cell").agg(F.sum("n").alias("n"))
    for cell, n in cells.collect():
        totals[cell] = n
    totals = totals.reshape(*codebooks.shape[:2], -1)
    counts = totals[:, :, :1]
    return np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)


def compress(rows: DataFrame, key: str, vector: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and component.

    The codes are rows of ``row`` (``key`` and the columns to ``keep``), ``codes`` and
    ``error``, the squared distance between a vector and what its code stands for.
    """
    finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = rows.filter((F.size(vector) > 0) & finite).select(
        F.struct(key, *keep).alias("row"), in_steps(F.col(vector)).alias("vector"),
        F.array_repeat(F.lit(0), PARTS).alias("codes"))
    by_key = whole.filter(F.col(f"row.{key}").isNotNull()).orderBy(f"row.{key}", "vector")
    first = by_key.select(F.size("vector")).first()
    if not first:
        nothing = whole.filter(F.lit(False)).select("row", "codes", F.lit(0).cast("long").alias("error"))
        return nothing, np.zeros((PARTS, 0, 0), np.int64)
    length = first[0]
    whole, by_key = (x.filter(F.size("vector") == length) for x in (whole, by_key))
    start = np.array([row["vector"] for row in by_key.limit(ENTRIES).collect()], np.int64)
    width = -(-length // PARTS)
    padded = np.pad(start, ((0, 0), (0, PARTS * width - length)))
    codebooks = padded.reshape(len(start), PARTS, width).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        assigned = stored(_assign(whole, codebooks), "vector-codes")
        codebooks, whole = _moved(assigned, codebooks), assigned.filter(F.col("vector").isNotNull())
    final = _assign(whole, codebooks).filter(F.col("vector").isNotNull())
    return stored(final.select("row", "codes", "error"), "vector-codes"), codebooks
