"""Deal documents into shards that are alike in bytes, tokens and rows at once.

Equal texts form a group and stay together as long as they take no more than half a
shard. Groups are gathered into a bounded number of units, and each unit, largest
first, goes to the shard where the dot product of its sizes with the room left is
highest among those it fits into. A last step evens out the bytes. Only the units'
totals reach the driver.

Defined cases: a NULL text has no bytes and no tokens; repeated rows are dealt as often
as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.text import stored

# Units for each shard; a unit holds about this part of a shard.
UNITS_PER_SHARD = 256
# Size of a row besides its text, in bytes.
ROW_BYTES = 16


def choose_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, for sizes given as one column per resource."""
    total = sizes.sum(0)
    need = sizes / np.where(total > 0, total, 1) * shards
    room = np.ones((shards, sizes.shape[1]))
    chosen = np.empty(len(sizes), np.int64)
    for i in np.argsort(-need.max(1), kind="stable"):
        fits = (room >= need[i] - 1e-9).all(1)
        # Where nothing fits, the item goes where the tightest resource suffers least.
        value = np.where(fits, room @ need[i], -np.inf) if fits.any() else (room - need[i]).min(1)
        chosen[i] = value.argmax()
        room[chosen[i]] -= need[i]
    return even_out(chosen, sizes[:, 0], shards)


def even_out(chosen: np.ndarray, size: np.ndarray, shards: int) -> np.ndarray:
    """Move items from the largest shard to the smallest while that brings their sizes closer."""
    total = np.bincount(chosen, size, shards)
    while True:
        large, small = int(total.argmax()), int(total.argmin())
        gap = total[large] - total[small]
        own = np.flatnonzero((chosen == large) & (size > 0) & (size < gap))
        if not len(own):
            return chosen
        moved = own[np.abs(size[own] - gap / 2).argmin()]
        chosen[moved] = small
        total[large] -= size[moved]
        total[small] += size[moved]


def deal(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``, which counts a shard's rows from 0."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key).alias("_id"), (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.regexp_count(content, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(F.col(text)).alias("group")), "sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    whole = rows.agg(*sums).first()
    units = shards * UNITS_PER_SHARD
    share = F.greatest(*[F.col(c) / F.lit(float(max(1, whole[c] or 0))) for c in ("size", "tokens", "rows")])
    # At most three times as many groups as units can have a unit's share of some resource.
    large = rows.groupBy("group").agg(*sums).withColumn("share", share).filter(F.col("share") * units > 1).select(
        "group", F.ceil(F.col("share") * units).alias("parts"), (F.col("share") * shards * 2 <= 1).alias("together"))
    unit = rows.join(F.broadcast(large), "group", "left").select(
        "_id", "size", "tokens", "text_crc32",
        F.when(F.col("parts").isNull(), F.pmod("group", F.lit(units))).otherwise(F.col("group")).alias("item"),
        F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("_id"), F.col("parts"))).otherwise(-1).alias("part"),
        F.coalesce("together", F.lit(True)).alias("together"))
    totals = unit.groupBy("item", "part", "together").agg(*sums).orderBy("item", "part").toPandas()
    owner = totals.groupby([totals["item"], (totals["part"] < 0), totals["part"].where(~totals["together"], -1)], sort=False).ngroup()
    sizes = totals[["size", "tokens", "rows"]].to_numpy(float)
    joined = np.zeros((int(owner.max()) + 1 if len(owner) else 0, 3))
    np.add.at(joined, owner.to_numpy(), sizes)
    totals["shard"] = choose_shards(joined, shards)[owner.to_numpy()] if len(owner) else []
    totals["before"] = totals.groupby("shard")["rows"].cumsum() - totals["rows"]
    placed = docs.sparkSession.createDataFrame(
        list(totals[["item", "part", "shard", "before"]].itertuples(index=False, name=None)) if len(totals) else [],
        "item long, part long, shard int, before long")
    within = F.row_number().over(Window.partitionBy("item", "part").orderBy("_id", "text_crc32")) - 1
    return unit.withColumn("within", within).join(F.broadcast(placed), ["item", "part"]).select(
        F.col("_id").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"))
