"""Bit tables: sets of hashes in a fixed number of bits, small enough to send to every executor.

A table can claim to hold a hash that it does not hold, never the reverse, so
it thins out candidates before an exact join without losing any.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """The table of ``2 ** bits`` bits over a column of 64-bit hashes; Spark fills it, 32,768 bits a row."""
    slot: Column = F.shiftrightunsigned(column, 64 - bits) + 1
    filled = hashes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    table = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for r in filled.collect():
        at = (r["part"] - 1) * len(r["bits"])
        table[at : at + len(r["bits"])] = np.frombuffer(r["bits"], dtype=np.uint8)
    return table


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash, whether its bit is set."""
    slots = (hashes >> np.uint64(64 - (len(table) * 8).bit_length() + 1)).astype(np.int64)
    return table[slots >> 3] >> (slots & 7) & 1 == 1
