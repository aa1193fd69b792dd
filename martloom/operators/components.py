"""Connected components of an undirected graph, in a number of rounds that grows with its logarithm.

Each round links every node to the smallest id around it, first among larger
neighbours and then among smaller ones. Long paths halve with each round, and no
node's neighbours are ever gathered: only their minimum is, combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_minimum(edges: DataFrame) -> DataFrame:
    """Each edge's ``src`` beside the smallest of its own id and its neighbours' ids."""
    return edges.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; the component is its smallest node id.

    Edges with a NULL end are ignored, and a node linked only to itself is its own
    component. Every round is checkpointed, so lost executors cost one round.
    """
    known = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = known.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    links = known.filter("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = both.join(_to_minimum(both), "src").filter("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        large = large.distinct()
        low = _to_minimum(large)
        small = large.join(low, "src").filter("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links = small.unionByName(low.select("src", F.col("low").alias("dst"))).distinct().checkpoint()
    return nodes.join(links, nodes["node"] == links["src"], "left").select(
        "node", F.coalesce("dst", "node").alias("component"))
