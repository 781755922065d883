"""Detect drift between a model's training data and scoring data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from uptake.operators.chi_square import chi_square, value_counts
from uptake.operators.columns import melt, map_indices_to_names
from uptake.operators.preparation import Preparation


def detect_drift(
    train_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Run a chi-square homogeneity test per column. Return no rows if either input is empty.

    Large samples make any difference significant, so Cramer's V is included as the effect size.
    """
    tagged_dfs = [
        df.select(*columns, lit(is_scoring).alias("_is_scoring"))
        for is_scoring, df in enumerate((train_df, scoring_df))
    ]
    stats_df = chi_square(
        value_counts(tagged_dfs[0].union(tagged_dfs[1]), columns, "_is_scoring")
    )
    valid_df = stats_df.filter("positives > 0 AND positives < n_rows")
    return map_indices_to_names(
        valid_df.select("slot", "statistic", "dof", "p_value", "cramers_v"), columns
    )


def count_unseen_values(
    train_df: DataFrame,
    scoring_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Count scoring rows for each unseen category or out-of-range numeric value.

    ``finding`` is ``new_code`` for a value of ``categorical_cols`` absent from the training data,
    and ``below_range`` or ``above_range`` for a value of ``numeric_cols`` outside the training
    range.
    """
    columns = [*categorical_cols, *numeric_cols]
    value = col("value")
    is_categorical = col("slot") < len(categorical_cols)
    # Categories join on their value; numeric values use a constant key to share one min/max range.
    join_key = when(is_categorical, value).otherwise(0).alias("lookup")
    train_ranges_df = (
        melt(train_df, columns)
        .groupBy("slot", join_key)
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
    )
    counts_df = (
        melt(scoring_df, columns)
        .groupBy("slot", "value")
        .agg(count("*").alias("n_rows"))
    )
    finding = (
        when(is_categorical & isnull("low"), "new_code")
        .when(value < col("low"), "below_range")
        .when(value > col("high"), "above_range")
    )
    joined_df = counts_df.select("*", join_key).join(
        train_ranges_df, ["slot", "lookup"], "left"
    )
    findings_df = joined_df.select(
        "slot", value.alias("feature_value"), finding.alias("finding"), "n_rows"
    )
    return map_indices_to_names(findings_df.filter(isnotnull("finding")), columns)


def count_refit_mismatches(
    fitted: Preparation, refitted: Preparation, df: DataFrame
) -> DataFrame:
    """Count rows that ``fitted`` and ``refitted`` transform differently, per selected feature."""
    features = fitted.selected
    diffs = {
        name: F.abs(fitted.expression(name) - refitted.expression(name))
        for name in features
    }
    stats_sql = ", ".join(
        f"""struct({slot} AS slot, count(*) AS n_rows, count_if(`{name}` > 0) AS n_changed,
                   coalesce(max(`{name}`), 0) AS max_difference)"""
        for slot, name in enumerate(features)
    )
    return map_indices_to_names(
        df.withColumns(diffs).selectExpr(f"inline(array({stats_sql}))"), features
    )
