"""A set of 64-bit numbers as a bitmap of fixed size, small enough for every task."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap has 2 ** BITS bits (16 MB).  It travels packed, which for few numbers is far smaller.
BITS = 27


class BitSet:
    """Says for certain that a number was not added; a number that shares its bit with an added one passes too."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1 << (BITS - 3), np.uint8) if bits is None else bits

    @classmethod
    def of(cls, numbers: DataFrame) -> BitSet:
        """The set of all values of the one column of ``numbers``, put together by Spark."""
        at = F.shiftrightunsigned(F.col(f"`{numbers.columns[0]}`"), 64 - BITS) + 1
        made = numbers.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
        found = cls()
        for row in made.collect():
            start = (row.part - 1) * len(row.bits)
            found.bits[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
        return found

    def has(self, numbers: np.ndarray) -> np.ndarray:
        """Per unsigned number whether it may be in the set."""
        at = numbers >> np.uint64(64 - BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def __or__(self, other: BitSet) -> BitSet:
        return BitSet(self.bits | other.bits)

    def __le__(self, other: BitSet) -> bool:
        return not (self.bits & ~other.bits).any()

    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits, 1)

    def __setstate__(self, state: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(state), np.uint8)
