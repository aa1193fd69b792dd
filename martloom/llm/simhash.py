"""SimHash near-duplicates, found with a hierarchical index over Gray-ordered fingerprints.

The 64 bits of a fingerprint are six blocks. Two fingerprints that differ in at
most two bits agree in four blocks, so for each pair of blocks left out, those
that agree in the rest are searched together. At most 2^22 different fingerprints
can do so, which bounds every group, and equal fingerprints count once.

Within a group the fingerprints are sorted by Gray rank, which puts similar bit
patterns side by side. Runs of neighbours get a node with the bits that all of
them share, runs of nodes again, up to one root. A search goes from the root down,
adds up the differences in the bits that each node adds, and leaves a branch as soon
as there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martloom.llm.text import stored
from martloom.operators.components import connected_components

SHINGLE = 3
SEED = 42
MAX_BITS = 2

BLOCKS = (11, 11, 11, 11, 10, 10)
FAN = 8
# Nodes that one step of the search may hold at most, besides a single fingerprint's.
FRONTIER = 2_000_000


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """SimHash of the ``size``-word shingles, repeats included, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(w) for w in zip(*(words[i:] for i in range(size)))] or [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order where neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of nodes over sorted codes, from the codes themselves up to one root a group."""

    def __init__(self, codes: np.ndarray, group: np.ndarray):
        self.codes = codes
        every = np.full(len(codes), ~np.uint64(0))
        self.levels = [(codes, every, np.arange(len(codes)), np.arange(1, len(codes) + 1))]
        ones, zeros = codes, ~codes
        while len(np.unique(group)) < len(group):
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
            starts = np.flatnonzero(place % FAN == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            group = group[starts]
            self.levels.append((ones, ones | zeros, starts, np.r_[starts[1:], len(place)]))
        self.group = group

    def near(self, queries: np.ndarray, roots: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and code position that differ in at most ``most`` bits."""
        nodes, above = roots, np.zeros(len(roots), np.uint64)
        spent = np.zeros(len(roots), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, shared, start, stop = self.levels[depth]
            spent = spent + np.bitwise_count((self.codes[queries] ^ pattern[nodes]) & shared[nodes] & ~above)
            kept = spent <= most
            queries, nodes, spent = queries[kept], nodes[kept], spent[kept]
            if depth:
                width = stop[nodes] - start[nodes]
                above = np.repeat(shared[nodes], width)
                nodes = np.repeat(start[nodes] - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum())
                queries, spent = np.repeat(queries, width), np.repeat(spent, width)
        return queries, nodes


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair; every set is known by its first member."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def linked_within(codes: np.ndarray, group: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of codes and of the first member of their set, for all that are linked in a group."""
    order = np.lexsort((gray_rank(codes), group))
    codes, group = codes[order], group[order]
    index, root = GrayIndex(codes, group), np.arange(len(codes))
    roots = np.searchsorted(index.group, group)
    # A search can reach every node of its group at worst.
    reach = np.cumsum(np.bincount(roots)[roots])
    start = 0
    while start < len(codes):
        done = reach[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(reach, done + FRONTIER, side="right")))
        a, b = index.near(np.arange(start, stop), roots[start:stop], most)
        _unite(root, a[b < a], b[b < a])
        start = stop
    moved = np.flatnonzero(root != np.arange(len(root)))
    return order[moved], order[root[moved]]


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            codes = np.concatenate(batch["codes"].to_list()).astype(np.int64)
            group = np.repeat(np.arange(len(batch)), batch["codes"].map(len))
            a, b = linked_within(codes.view(np.uint64), group, MAX_BITS)
            yield pd.DataFrame({"src": codes[a], "dst": codes[b]})


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, signed ``fingerprint``, ``part`` and ``component_id`` of every row.

    The component is the smallest key that can be reached over links, the part one
    fingerprint that stands for all of it. Defined cases: texts without a word share
    fingerprint 0; a row with a NULL key links others and gets their component, which is
    NULL if none of them has a key; repeated rows are kept.
    """
    prints = stored(docs.select(F.col(key).alias("_id"), fingerprints(F.col(text)).alias("fingerprint")), "fingerprints")
    edges, masks = 0, []
    for width in BLOCKS:
        masks.append(((1 << width) - 1) << edges)
        edges += width
    signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    keys = F.array(*[F.struct(F.lit(n).alias("left_out"), F.col("fingerprint").bitwiseAND(
        F.lit(signed(~(masks[a] | masks[b]) & ((1 << 64) - 1))).cast("long")).alias("bits"))
        for n, (a, b) in enumerate(combinations(range(len(BLOCKS)), 2))])
    groups = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("shared")).groupBy("shared").agg(
        F.collect_list("fingerprint").alias("codes")).filter(F.size("codes") > 1)
    found = connected_components(groups.select("codes").mapInPandas(_links, "src long, dst long").distinct())
    placed = prints.join(found, prints["fingerprint"] == found["node"], "left").select(
        "_id", "fingerprint", F.coalesce("component", "fingerprint").alias("part"))
    smallest = placed.groupBy("part").agg(F.min("_id").alias("component_id"))
    return placed.join(smallest, "part").select(F.col("_id").alias(key), "fingerprint", "part", "component_id")
