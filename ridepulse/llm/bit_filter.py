"""A filter of limited size for sets of 64-bit hashes of any size.

It never misses a member and lets some others pass, more of them the fuller it
is; an exact join decides about those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**24 bits are 2 MB, which is all that is collected and broadcast.
BITS = 24


def build(rows: DataFrame, hashed: Column, bits: int = BITS) -> np.ndarray:
    """The filter of the hashes in ``hashed``, with 2**bits bits, put together from parts of 32,768."""
    bit = hashed.bitwiseAND(F.lit((1 << bits) - 1)) + 1  # Spark numbers parts and bits from 1
    parts = rows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    held = np.zeros((1 << bits) // 8, np.uint8)
    for part, data in parts.collect():
        held[(part - 1) * 4096:part * 4096] |= np.frombuffer(data, np.uint8)
    return held


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be a member."""
    bit = hashes.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
