"""A set of hashes as a bitmap of fixed size, small enough to hand to every task.

A filter of this kind lets through every member and a share of the others that grows with
the set; it saves work ahead of a join and never replaces it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**23 bits are 1 MB, and at most 2**17 rows reach the driver.
BITS = 23


def bitmap_of(df: DataFrame, hashed: Column) -> np.ndarray:
    """Mark the top bits of every 64-bit hash that occurs."""
    words = (
        df.select(F.shiftrightunsigned(hashed, 64 - BITS).alias("mark"))
        .groupBy(F.shiftright("mark", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    for word, bits in words:
        bitmap[word] = bits
    return bitmap.view(np.uint64)


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash may belong to the set."""
    marks = hashes >> np.uint64(64 - BITS)
    return (bitmap[marks >> np.uint64(6)] >> (marks & np.uint64(63)) & np.uint64(1)).astype(bool)
