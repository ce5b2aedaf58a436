"""A fixed-size set summary that lets tasks skip rows a later join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bitmap (8 MB); its size does not follow the data.
WORDS = 1 << 20


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """One bit per hashed value of the single non-negative column of ``keys``.

    Different values may share a bit, so the bitmap may let rows through but never
    loses one. At most ``WORDS`` numbers reach the driver.
    """
    key = F.col(keys.columns[0])
    words = keys.groupBy(F.pmod(key, F.lit(WORDS)).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(key, 20), F.lit(64)).cast("int"))).alias("bits")
    ).toArrow()
    out = np.zeros(WORDS, np.int64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the non-negative keys may belong to the set."""
    keys = keys.astype(np.uint64)
    return (bitmap[keys % np.uint64(WORDS)] >> (keys >> np.uint64(20)) % np.uint64(64)) & np.uint64(1) == 1
