"""Per-key selection: one row per key chosen by an ordering.

Selections are expressed as aggregates (``min`` / ``min_by`` over a struct)
rather than a window, so each key is reduced on the map side before the
shuffle: a key holding a third of all rows still sends only one row per input
partition across the network, and no group is ever collected whole.
``nulls_last_key`` builds the ordering struct for such an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(*columns: str) -> Column:
    """A struct ordering ``columns`` ascending in binary order, nulls last."""
    parts = []
    for name in columns:
        parts += [F.col(name).isNull().alias(f"{name}_missing"), F.col(name).alias(name)]
    return F.struct(*parts)


def top_by_count(df: DataFrame, key: list[str] | tuple[str, ...], count_col: str,
                 id_col: str = "business_id") -> DataFrame:
    """Per ``key``, the row with the largest ``count_col``; ties go to the smallest id.

    Implemented as ``min(struct(-count, id))``: a single aggregate with a
    partial stage, equivalent to ranking within the group and taking rank 1.
    """
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(id_col).alias("id")))
    return (df.groupBy(*key).agg(best.alias("_best"))
            .select(*key, F.col("_best.id").alias(id_col),
                    (-F.col("_best.neg")).cast("bigint").alias(count_col)))
