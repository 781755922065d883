"""Scale, bucket and combine numeric features."""

from collections.abc import Mapping
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_add, try_multiply, when


class Bounds(NamedTuple):
    """The fitted minimum and maximum of a column; both are None if it had no values."""

    low: float | None
    high: float | None


def minmax_position(value: Column, bounds: Bounds, target_max: float) -> Column:
    """Min-max scale from ``bounds`` to 0..``target_max`` as a double, without clipping.

    A constant column maps to the midpoint. The scale factor is computed first, as in MLlib's
    ``MinMaxScaler``, so the maximum can map to slightly less than ``target_max``.
    """
    if bounds.low is None:
        return lit(None).cast("double")
    low, high = float(bounds.low), float(bounds.high)
    if low == high:
        return when(value.isNotNull(), target_max / 2)
    return (value.cast("double") - low) * (target_max / (high - low))


def minmax_scale(value: Column, bounds: Bounds, target_max: float) -> Column:
    """Return ``minmax_position`` truncated toward zero, or null on bigint overflow."""
    return minmax_position(value, bounds, target_max).try_cast("long")


def bucket_fixed_width(value: Column, width: int) -> Column:
    """Truncate toward zero to a multiple of ``width``, e.g. 29 -> 20, -15 -> -10 for width 10."""
    return (value - value % width).cast("long")


def weighted_sum(coefficients: Mapping[str, float]) -> Column:
    """Sum the named columns, each multiplied by its coefficient."""
    return reduce(add, (col(name) * weight for name, weight in coefficients.items()))


def integer_sum(coefficients: Mapping[str, int]) -> Column:
    """Compute ``weighted_sum`` for integers, returning null on bigint overflow."""
    terms = (try_multiply(name, lit(weight)) for name, weight in coefficients.items())
    return reduce(try_add, terms)


def saturate_on_overflow(exact: Column, estimate: Column) -> Column:
    """Return ``exact``, or the bigint limit with the sign of ``estimate`` on overflow to null."""
    return coalesce(exact, when(estimate >= 0, 2**63 - 1).when(estimate < 0, -(2**63)))
