"""A bit table of hashes that spares most rows without a partner a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 22, 30  # as powers of two


def hash_filter(grams: DataFrame) -> np.ndarray:
    """Two bits for each hash of ``gram``; one in 256 others has both set, and more beyond the largest size."""
    grams = grams.checkpoint()
    bits = min(max((32 * grams.count()).bit_length(), LEAST_BITS), MOST_BITS)
    places = grams.select(F.explode(F.array("gram", F.shiftrightunsigned("gram", 64 - MOST_BITS))).alias("at"))
    words = places.groupBy(F.shiftrightunsigned("at", 6).bitwiseAND(2 ** (bits - 6) - 1).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(2 ** (bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def maybe_in(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """False only for hashes that the filter was not built from."""
    grams, mask = grams.view(np.uint64), np.uint64(len(bits) - 1)
    found = np.ones(len(grams), bool)
    for at in (grams, grams >> np.uint64(64 - MOST_BITS)):
        found &= (bits.view(np.uint64)[(at >> np.uint64(6)) & mask] >> (at & np.uint64(63))) & np.uint64(1) > 0
    return found
