"""A bitmap of hashes, small enough for every worker to hold.

It may take a hash for a member that is none, the more often the fuller it is, but never
misses one. It lets rows that cannot matter pass by without a shuffle; a join then decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
# Bits in one value of Spark's bitmap functions.
_BUCKET = 1 << 15


def bitmap_of(rows: DataFrame, hashed: Column) -> np.ndarray:
    """The bitmap of all values of a bigint column, 16 MB however many there are."""
    place = F.pmod(hashed, F.lit(BITS)) + 1
    found = rows.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, value in found.collect():
        bits[bucket - 1] = np.frombuffer(value, np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be a member."""
    place = hashes.astype(np.int64) & (BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
