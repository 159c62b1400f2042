"""A Bloom filter of fixed size over 64-bit keys, to drop rows before a shuffle join.

The filter never rejects a key that it was built from, so the join after it
stays exact. Its size is a parameter and does not grow with the keys: with too
many keys it only rejects fewer rows. That makes it safe to send to all tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the filter's bits: 4 MB.
FILTER_BITS = 25


def build(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter's bits as 64-bit words. Reads back at most ``2^bits / 64`` rows. Null keys are left out."""
    key = F.col(column)
    mask = (1 << bits) - 1
    at = F.explode(F.array(key.bitwiseAND(F.lit(mask)), F.shiftrightunsigned(key, 64 - bits))).alias("at")
    cells = (
        keys.where(key.isNotNull())
        .select(at)
        .groupBy(F.shiftright("at", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(at & 63 AS INT)))").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter was not built from."""
    bits = np.uint64(len(cells).bit_length() + 5)
    keys = keys.view(np.uint64)
    low, high = keys & ((np.uint64(1) << bits) - np.uint64(1)), keys >> (np.uint64(64) - bits)
    six, low6 = np.uint64(6), np.uint64(63)
    hit = (cells[low >> six] >> (low & low6)) & np.uint64(1) == 1
    hit[hit] = (cells[high[hit] >> six] >> (high[hit] & low6)) & np.uint64(1) == 1
    return hit
