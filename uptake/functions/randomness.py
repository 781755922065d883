"""Deterministic random values derived only from a seed, a step name and the row key.

``rand`` and ``sample`` depend on partitioning, so a task retry may assign rows to a different
split. Hashing the key gives each row the same value regardless of partitioning.
"""

import math
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 42
_MANTISSA_BITS = 53
_RESOLUTION = 2.0**-_MANTISSA_BITS


def uniform(key: str | Column, step_name: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample uniformly from [0, 1). Samples for different steps, seeds or keys are independent."""
    key_hash = xxhash64(lit(f"{step_name}:{seed}"), key)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) * _RESOLUTION


def poisson(
    key: str | Column, mean: float, step_name: str, seed: int = DEFAULT_SEED
) -> Column:
    """Generate a Poisson-distributed count using inverse transform sampling."""
    if mean < 0:
        raise ValueError(f"the mean of a Poisson draw cannot be negative, got {mean}")
    if mean == 0:
        return lit(0)
    uniform_sample = uniform(key, step_name, seed)
    first_threshold, *remaining_thresholds = _poisson_cdf(mean)
    result = when(uniform_sample < first_threshold, 0)
    for k, threshold in enumerate(remaining_thresholds, start=1):
        result = result.when(uniform_sample < threshold, k)
    return result.otherwise(len(remaining_thresholds) + 1)


def _poisson_cdf(mean: float) -> list[float]:
    """Return P(X <= k) for k = 0, 1, ..., until the tail PMF drops below ``_RESOLUTION``."""
    cdf, total = [], 0.0
    for k in count():
        pmf = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if k > mean and pmf < _RESOLUTION:
            return cdf
        total += pmf
        cdf.append(total)
