"""Link documents whose sets of word shingles are nearly equal, by exact Jaccard similarity.

The range of shingles' hashes is cut into more parts than two similar sets can have shingles
that only one of them holds. So similar sets agree in a whole part, and only documents that
share the signature of a part, some eight shingles together, are compared. Sets that are much
larger are cut into more parts; a set near the next bound is cut both ways.

Large groups of near copies never form all their pairs. Of the documents that share a
signature, the one that shares the largest share of its own is the group's hub, mostly the
original. All are first compared with their hubs. Afterwards only documents that are still in
different components are compared with each other, so no link between components is lost.
Sketches of 128 bytes show a least number of differences, which settles nearly all pairs that
are not similar; whole sets are compared for the rest.

Defined cases: a NULL text is empty; a text without words is linked with nothing, not even
its like; a NULL key is searched like any other but gives no component its name; repeated
rows are kept. Texts and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.bitmaps import bitmap_of, may_hold
from martloom.llm.text import stored
from martloom.operators.components import connected_components

SHINGLE = 3
# Least intersection in percent of the union.
SIMILAR = 90

# Largest set sizes of the classes that are cut into equally many parts, each a quarter above the last.
BOUNDS = [1]
while BOUNDS[-1] < 1 << 40:
    BOUNDS.append(max(BOUNDS[-1] + 1, BOUNDS[-1] * 5 // 4))
# Ways to cut a set, of which further ones are used only while too many parts are empty.
CUTS = 8
# Bits of a sketch.
SKETCH = 1024
# An odd factor that joins the hashes of words, and one that turns shingles' hashes for another cut.
STEP, TURN = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The sorted distinct hashes of all ``size``-word shingles, or of a shorter text as one."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    joined = hashes[:len(words) - size + 1] if size else hashes
    for i in range(1, size):
        joined = joined * np.uint64(STEP) + hashes[i:len(words) - size + 1 + i]
    return np.unique(joined)


def signatures(found: np.ndarray) -> np.ndarray:
    """Hashes of parts of a sorted set, of which any two similar sets have one in common."""
    made = [found[:0]]
    smallest, largest = np.searchsorted(BOUNDS, [len(found), len(found) * 100 // SIMILAR])
    for bound in BOUNDS[smallest:largest + 1] if len(found) else []:
        differing = 2 * bound * (100 - SIMILAR) // (100 + SIMILAR)
        parts = differing + 1 + differing // 64
        turned = found
        for cut in range(CUTS):
            part = (turned >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            made.append(np.add.reduceat(turned, starts))
            # Of more parts with shingles than can differ, one at least agrees.
            if len(starts) > differing:
                break
            if cut == CUTS - 1:
                made.append(np.setdiff1d(np.arange(parts, dtype=np.uint64), part))
            turned = np.sort(turned * np.uint64(TURN))
    return np.unique(np.concatenate(made)).view(np.int64)


def sketch(found: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH`` classes of shingles, whether the set holds an odd number of them."""
    odd = np.bincount((found % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _described(docs: DataFrame) -> DataFrame:
    """``id``, ``node`` and set ``size`` of all; once a task also the ``sketch`` and the ``signatures`` of a text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_of: dict[int, int] = {}
        for batch in batches:
            sketches, signed = [], []
            nodes = batch.column("node").to_pylist()
            for content, node in zip(batch.column("text"), nodes):
                new = node not in size_of
                if new:
                    found = shingles(content.as_py())
                    size_of[node] = len(found)
                sketches.append(sketch(found) if new else None)
                signed.append(signatures(found) if new else None)
            yield pa.record_batch([batch.column("id"), batch.column("node"), pa.array([size_of[n] for n in nodes], pa.int64()),
                                   *(pa.array(c, pa.list_(pa.int64())) for c in (sketches, signed))],
                                  ["id", "node", "size", "sketch", "signatures"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {kind}, node long, size long, sketch array<long>, signatures array<long>")


def _sharing(described: DataFrame, wanted: np.ndarray) -> DataFrame:
    """One row for each text with ``signatures`` that the bitmap may hold, and only with these."""
    shared = described.sparkSession.sparkContext.broadcast(wanted)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column("signatures")
            kept = may_hold(shared.value, signed.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(signed.value_lengths().to_numpy())])
            left = np.concatenate([[0], np.cumsum(kept)])[ends].astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(left), signed.flatten().filter(pa.array(kept)))
            rows = pa.record_batch([*(batch.column(c) for c in ("node", "size", "sketch")), found], ["node", "size", "sketch", "signatures"])
            yield rows.filter(pa.array(np.diff(left) > 0))

    rows = described.filter(F.col("signatures").isNotNull()).select("node", "size", "sketch", "signatures")
    return rows.mapInArrow(keep, rows.schema).dropDuplicates(["node"])


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole ``set`` of each text among ``nodes`` (and of a few more)."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(nodes, F.col("node")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            nodes, sets = [], []
            possible = may_hold(shared.value, batch.column("node").to_numpy())
            for content, node, chosen in zip(batch.column("text"), batch.column("node").to_pylist(), possible):
                if chosen and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(shingles(content.as_py()).view(np.int64))
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "set"])

    found = docs.select("node", "text").mapInArrow(gather, "node long, set array<long>")
    return stored(found.dropDuplicates(["node"]), "shingle-sets")


def _may_be_similar(size: Column, other_size: Column, sketch: Column, other_sketch: Column) -> Column:
    """Whether the sizes and sketches of two sets leave it open that they are similar."""
    apart = sum((F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH // 64)), F.lit(0))
    return F.greatest(apart, F.abs(size - other_size)) * (100 + SIMILAR) <= (size + other_size) * (100 - SIMILAR)


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those ``pairs(src, dst)`` of nodes whose whole sets are similar."""
    sets = _sets(docs, pairs.select(F.explode(F.array("src", "dst")).alias("node")))
    for end in ("src", "dst"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("set").alias(f"{end}_set")), end)
    common = F.size(F.array_intersect("src_set", "dst_set"))
    return pairs.filter(common * 100 >= (F.size("src_set") + F.size("dst_set") - common) * SIMILAR).select("src", "dst")


def similar_documents(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the size of every text's shingle set, and the smallest key that links lead to."""
    # Equal texts are one node, so that copies are compared once.
    docs = rows.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    described = stored(_described(docs), "shingle-signatures")
    signed = described.select("node", F.explode("signatures").alias("signature"))
    met = signed.groupBy("signature").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    sharing = stored(_sharing(described, bitmap_of(met, F.col("signature"))), "shared-signatures")

    placed = sharing.select("node", (F.size("signatures") / F.col("size")).alias("part"), F.explode("signatures").alias("signature"))
    hubs = placed.groupBy("signature").agg(F.max_by("node", F.struct("part", "node")).alias("hub"))
    placed = stored(placed.join(hubs, "signature").filter("node <> hub").select("signature", "node", "hub"), "shared-signatures")
    pairs = placed.select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct()
    for end in ("src", "dst"):
        pairs = pairs.join(sharing.select(F.col("node").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("size", "sketch")]), end)
    pairs = pairs.filter(_may_be_similar(*[F.col(c) for c in ("src_size", "dst_size", "src_sketch", "dst_sketch")]))
    links = stored(_similar(stored(pairs.select("src", "dst"), "shingle-pairs"), docs), "shingle-links")

    # A hub has been compared with all others of its signature; those still apart are compared with each other.
    parts = stored(connected_components(links), "shingle-parts")
    placed = placed.join(parts, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("part"))
    mixed = placed.groupBy("signature").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low <> high")
    apart = placed.join(mixed.select("signature"), "signature").join(sharing.select("node", "size", "sketch"), "node")
    apart = stored(apart, "signatures-apart")
    other = apart.select("signature", *[F.col(c).alias(f"other_{c}") for c in ("node", "part", "size", "sketch")])
    rest = apart.join(other, "signature").filter(
        (F.col("node") < F.col("other_node")) & (F.col("part") != F.col("other_part"))
        & _may_be_similar(*[F.col(c) for c in ("size", "other_size", "sketch", "other_sketch")]))
    rest = stored(rest.select(F.col("node").alias("src"), F.col("other_node").alias("dst")).distinct(), "shingle-pairs")
    found = stored(connected_components(links.unionByName(_similar(rest, docs))), "shingle-parts")

    grouped = described.join(found.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left").select(
        "id", "size", F.coalesce("component", "node").alias("part"))
    smallest = grouped.groupBy("part").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "part").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
