"""A bitmap of keys that every task can hold, to pass over rows before a join.

Its size is fixed.  The more keys it has, the more other rows it lets through;
it never holds back a row that a key belongs to, so the join after it stays
exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24  # 2 MB
_U = np.uint64


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the low bits of a long column's values."""
    place = F.col(column).bitwiseAND((1 << BITS) - 1) + 1
    parts = (keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for p in parts:
        bits[(p.bucket - 1) * 4096:p.bucket * 4096] = np.frombuffer(p.bits, np.uint8)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that the bitmap surely lacks."""
    low = keys.astype(_U, copy=False) & _U((1 << BITS) - 1)
    return (bits[(low >> _U(3)).astype(np.int64)] >> (low & _U(7)).astype(np.uint8)) & 1 == 1
