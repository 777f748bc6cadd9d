"""A set of hashes as a bitmap of fixed size, small enough for every task.

A bitmap may claim to hold a hash that it doesn't, never the reverse. It serves to leave out rows
that can't matter; what passes must still be judged exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB, whatever the size of the set.
BITS = 1 << 26
#: Bits in each of Spark's bitmap buckets.
BUCKET = 32_768


class BitFilter:
    """Answers for arrays of 64-bit hashes whether they may be in the set."""

    def __init__(self, hashes: DataFrame, column: str):
        place = F.pmod(F.col(column), F.lit(BITS)) + 1
        rows = (hashes.select(place.alias("place"))
                .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
                .toArrow())
        self.bytes = np.zeros(BITS // 8, dtype=np.uint8)
        for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
            start = (bucket - 1) * BUCKET // 8
            self.bytes[start:start + BUCKET // 8] = np.frombuffer(bits, dtype=np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.view(np.uint64) % np.uint64(BITS)
        return (self.bytes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
