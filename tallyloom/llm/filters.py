"""Filters that tell which rows a later exact join can't match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25
KEY_BITS, MOST_BITS = 16, 1 << 29


def filter_bits(keys: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """A filter of ``size`` bits over the hashes in the only column: each sets one bit."""
    key = F.col(keys.columns[0]).bitwiseAND(F.lit(size - 1))
    rows = keys.select(F.shiftright(key, 6).cast("int").alias("word"), F.lit(1).cast("long").alias("one"),
                       key.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    rows = rows.groupBy("word").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits")).toArrow()
    out = np.zeros(size // 64, dtype=np.int64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return out


def sized_filter(keys: DataFrame) -> np.ndarray:
    """A filter with at least KEY_BITS bits a key, so few others pass however many keys there are.

    It never grows beyond MOST_BITS (64 MB); with more keys than that serves, more rows pass.
    """
    wanted = KEY_BITS * max(keys.count(), 1)
    return filter_bits(keys, min(MOST_BITS, max(1 << 12, 1 << (wanted - 1).bit_length())))


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    key = keys & (len(bits) * 64 - 1)
    return (bits[key >> 6] >> (key & 63)) & 1 == 1
