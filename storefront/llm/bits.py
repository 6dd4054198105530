"""A filter of fixed size that tells tasks which values may matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in a filter (2 MB), whatever the number of values.
BITS = 1 << 24
#: Row numbers of Spark hold their partition above bit 33; this factor spreads the partitions over the filter.
_SPREAD = 0x9E3779B1


def bit_filter(values: DataFrame, column: str) -> np.ndarray:
    """A bit for every value of a long column. More values than bits only make it less selective."""
    bit = F.expr(f"((`{column}` & {BITS - 1}) + (shiftright(`{column}`, 33) * {_SPREAD}L & {BITS - 1})) & {BITS - 1}")
    rows = (values.select(bit.alias("place")).select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).collect())
    words = np.zeros(BITS // 64, np.int64)
    words[[row["word"] for row in rows]] = [row["bits"] for row in rows]
    return words.view(np.uint64)


def may_hold(words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each 64-bit value may be in the filter; never false for one that is."""
    values = values.view(np.int64)
    bit = (values + (values >> 33) * _SPREAD) & (BITS - 1)
    return (words[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
