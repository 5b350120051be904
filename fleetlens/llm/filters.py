"""Fixed-size bit filters: a cheap first test ahead of an exact join.

A filter holds one bit for each remainder of a key. It lets through every key it
was built from, and some others; the exact join after it decides. Its size never
grows, so it can go to every task. Once it is full it lets everything through and
the join does all the work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
BUCKET = 1 << 15


def bit_filter(rows: DataFrame, key: Column | str) -> np.ndarray:
    """The filter of a column of 64-bit keys, as packed bits; null keys are left out."""
    bit = F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(BITS)) + 1  # Spark's buckets count from 1
    pieces = rows.select(bit.alias("bit")).where("bit is not null").groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    out = np.zeros(BITS // 8, np.uint8)
    for bucket, bits in pieces.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).collect():
        at = (bucket - 1) * BUCKET // 8
        out[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter lets each 64-bit key through."""
    at = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
