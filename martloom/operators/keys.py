"""Distributed surrogate keys: ``base + rank`` without a single-task window.

A global ``row_number()`` runs in one task. Instead the new rows are range
partitioned on the ordering columns and sorted inside each partition; the
position inside a partition comes from ``monotonically_increasing_id`` (whose
low 33 bits count rows of the partition), and each partition's offset is the
prefix sum of the partition sizes. The offset table has one row per
partition, so broadcasting it is bounded by the partition count, not the
data. The numbered rows are checkpointed once, and both the positions and the
sizes are read from that copy: a second run of the range partitioning could draw
other boundaries, and keys would repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.session import shared_dir

_POSITION_BITS = 33


def assign_keys(
    rows: DataFrame,
    order_by: list[str],
    key_name: str,
    base: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name = base + rank`` where rank is 1.. by ``order_by`` ascending.

    ``order_by`` must be unique and non-NULL over ``rows`` (natural keys of
    new rows), which makes the numbering deterministic and equal to
    ``row_number() OVER (ORDER BY order_by)``.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    numbered = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos",
        F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS),
    ).checkpoint()
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    out = numbered.join(F.broadcast(offsets), "_pid", "inner").withColumn(
        key_name, (base_col + F.col("_off") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return out.drop("_pid", "_pos", "_off")


def max_key(df: DataFrame, key: str) -> int:
    """Largest surrogate key of a table, 0 when it is empty (one scalar)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
