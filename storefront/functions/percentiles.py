"""Percentile aggregate expressions.

``exact_percentiles`` interpolates linearly at the 0-based rank
``p/100 * (n - 1)`` of the sorted values (the usual "linear" definition), then
rounds to six decimals and truncates to an integer. Rounding first matters: on
whole-second data the true value is an integer, but floating-point
interpolation can land a hair below it, and plain truncation would then be one
second low.

Spark's exact ``percentile`` keeps a count per distinct value and merges
partial buffers, so the aggregation has a map-side stage before the shuffle.
The buffer is bounded by the number of distinct values, which for weekly open
seconds is at most 10,081 (whole minutes from 0 to 7 x 1440), whatever the
size of the group.

``approx_percentiles`` uses ``percentile_approx`` (a Greenwald-Khanna sketch):
it returns a value that occurs in the data, whose rank is within
``n / accuracy`` of the requested one, with memory bounded by the accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def exact_percentiles(value: Column, percents: tuple[float, ...], count: Column | int = 1) -> Column:
    """Array of exact, truncated percentiles of ``value``, one per percent (0-100).

    Each row stands for ``count`` equal values.
    """
    fractions = F.array(*[F.lit(p / 100.0) for p in percents])
    interpolated = F.percentile(value, fractions, count)
    return F.transform(interpolated, lambda x: F.floor(F.round(x, 6)).cast("bigint"))


def approx_percentiles(value: Column, percents: tuple[float, ...],
                       accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of approximate percentiles of ``value`` with rank error ``n / accuracy``."""
    fractions = F.array(*[F.lit(p / 100.0) for p in percents])
    return F.percentile_approx(value, fractions, accuracy)
