"""Statistical expressions that are not built into Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    reflect,
    spark_partition_id,
    sqrt,
    stddev_samp,
    when,
)

# Results below these tolerances are floating-point noise and are reported as 0.
MOMENT_TOLERANCE = 1e-9
TEST_STATISTIC_TOLERANCE = 1e-6
SKETCH_GROUPS = 256


def zero_below(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0, preserving nulls."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def is_finite(value: Column) -> Column:
    """Check that a value is not infinite or NaN (which Spark sorts above inf); null for null."""
    return F.abs(value) < math.inf


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability (p-value). ``dof`` must be positive.

    Uses the regularised gamma function from Commons Math, which every Spark build includes.
    """
    gamma = lit("org.apache.commons.math3.special.Gamma")
    return reflect(gamma, lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0).cast(
        "double"
    )


def summary_aggregates(value: Column) -> list[Column]:
    """Build count, min, max, mean and sample standard deviation aggregates, ignoring nulls.

    Merging partial means adds rounding error, so a constant column's stddev is set to exactly 0.
    """
    count = F.count(value)
    min_value = F.min(value)
    max_value = F.max(value)
    stddev = when(min_value < max_value, stddev_samp(value)).when(count > 1, 0.0)
    return [
        count.alias("n_values"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        avg(value).alias("mean_value"),
        stddev.alias("stddev_value"),
    ]


def merge_summaries(count_col: str = "n_values") -> list[Column]:
    """Build aggregates that merge one or two ``summary_aggregates`` rows into a single summary."""
    n = F.sum(count_col)
    low = F.min("min_value")
    high = F.max("max_value")
    ssw = F.sum((col(count_col) - 1) * coalesce("stddev_value", lit(0.0)) ** 2)
    ssb = (
        (F.max("mean_value") - F.min("mean_value")) ** 2
        * F.min(count_col)
        * F.max(count_col)
        / n
    )
    stddev = when(low < high, sqrt((ssw + ssb) / (n - 1))).when(n > 1, 0.0)
    return [
        n.alias(count_col),
        low.alias("min_value"),
        high.alias("max_value"),
        (F.sum(col(count_col) * col("mean_value")) / n).alias("mean_value"),
        stddev.alias("stddev_value"),
    ]


def sketch_merge_key() -> Column:
    """Return a key for two-stage sketch merging, so no task merges every input split's sketch."""
    return (spark_partition_id() % SKETCH_GROUPS).alias("_sketch_group")


def collect_if_within_limit(column: str, limit: int) -> Column:
    """Collect already distinct values into an array, or null if there are more than ``limit``.

    Unlike ``collect_list``, the aggregation buffer is bounded regardless of input size. The sketch
    is exact while all values fit in it, which is the only case in which its result is used.
    """
    top_k = expr(f"approx_top_k(`{column}`, {limit + 1}, {4 * (limit + 1)})")
    return when(F.count(column) <= limit, top_k["item"])
