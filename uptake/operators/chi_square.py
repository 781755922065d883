"""Chi-square independence tests and feature selection against a binary (0/1) label.

Every distinct value is a category, regardless of cardinality: the contingency tables stay
distributed and are reduced to one row per feature by a standard aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from uptake.functions.statistics import (
    TEST_STATISTIC_TOLERANCE,
    chi_square_tail,
    zero_below,
)
from uptake.operators.columns import melt

# Deliberately lenient: selection only drops features that look like pure noise.
MAX_P_VALUE = 0.5


def value_counts(
    df: DataFrame,
    columns: Sequence[str | Column],
    label_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count ``n_rows`` and ``positives`` per group, ``slot`` and ``value``. Supports streaming."""
    grouped = melt(df, columns, keep=[*group_cols, label_col]).groupBy(
        *group_cols, "slot", "value"
    )
    return grouped.agg(
        count("*").alias("n_rows"), count_if(col(label_col) == 1).alias("positives")
    )


def chi_square(
    counts: DataFrame, group_cols: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Run Pearson's test on ``value_counts`` per group and slot, without continuity correction.

    Returns n_rows, positives, statistic, dof, p_value, cramers_v and the aggregates in ``also``. A
    constant feature or label has zero degrees of freedom, a statistic of 0 and a p-value of 1.

    With P positives and Q negatives among N rows, the statistic is
    ``(sum(positives^2 / n_rows) - P^2 / N) * N^2 / (P * Q)``. This form avoids a join with the
    marginal totals and accounts for empty cells. To avoid catastrophic cancellation between its two
    terms, their integer parts are subtracted exactly and only their fractional parts as doubles.
    """
    square = "CAST(positives AS DECIMAL(19, 0)) * positives"
    int_part = expr(f"{square} div n_rows")
    frac_part = expr(f"double({square} % n_rows) / n_rows")
    totals = counts.groupBy(*group_cols, "slot").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("positives").alias("positives"),
        count("*").alias("_values"),
        F.sum(int_part).alias("_whole"),
        F.sum(frac_part).alias("_fraction"),
        *also,
    )
    difference = (col("_whole") - int_part) + (col("_fraction") - frac_part)
    dof = expr("IF(positives > 0 AND positives < n_rows, _values - 1, 0)")
    scale = expr("n_rows / positives * n_rows / (n_rows - positives)")
    statistic = when((dof > 0) & (difference > 0), difference * scale).otherwise(0.0)
    results = totals.withColumns({"statistic": statistic, "dof": dof})
    p_value = when(col("dof") > 0, chi_square_tail(col("statistic"), col("dof")))
    metrics = {
        "p_value": p_value.otherwise(1.0),
        "cramers_v": expr("sqrt(statistic / n_rows)"),
    }
    cleaned = {
        name: zero_below(col(name), TEST_STATISTIC_TOLERANCE)
        for name in ("statistic", *metrics)
    }
    return (
        results.withColumns(metrics)
        .withColumns(cleaned)
        .drop("_values", "_whole", "_fraction")
    )


def mark_selected(results: DataFrame, max_p_value: float = MAX_P_VALUE) -> DataFrame:
    """Add ``is_selected``, which is true where the p-value is strictly below ``max_p_value``."""
    return results.withColumn("is_selected", col("p_value") < max_p_value)


def select_feature_indices(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    max_p_value: float = MAX_P_VALUE,
) -> list[int]:
    """Return the indices of the columns that pass feature selection, in ascending order."""
    results = mark_selected(
        chi_square(value_counts(df, columns, label_col)), max_p_value
    )
    return sorted(row.slot for row in results.filter("is_selected").collect())
