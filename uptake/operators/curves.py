"""Ranking metrics computed from the ``score`` and ``label`` columns.

Exact metrics never bin scores. Cumulative counts use ``uptake.operators.ordering``, so the work
stays distributed across tasks even when the data is skewed toward one model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from uptake.functions import metrics
from uptake.functions.statistics import sketch_merge_key
from uptake.operators.encoding import CLASSES
from uptake.operators.ordering import Order, RunningAggregate, running_totals

_CLASS_COUNT_COLUMNS = ("positives", "negatives")


def has_valid_score() -> Column:
    """Check that the score is in [0, 1]. NaN fails because Spark sorts it above every number."""
    return col("score").between(0.0, 1.0)


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1]."""
    return df.filter(col("label").isin(*CLASSES) & has_valid_score())


def threshold_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts per group and distinct score, returning the score as ``threshold``.

    ``positives`` and ``negatives`` count the rows with that score, ``tp`` and ``fp`` those with at
    least that score, and ``tp_total`` and ``fp_total`` all rows of the group.
    """
    valid_df = filter_valid_scores(df).select(
        *by, col("score").alias("threshold"), "label"
    )
    counts_df = valid_df.groupBy(*by, "threshold").agg(*_class_count_aggregates())
    return running_totals(
        counts_df,
        Order.of(valid_df, -col("threshold")),
        tp=RunningAggregate(col("positives"), by),
        fp=RunningAggregate(col("negatives"), by),
    )


def roc_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall points per distinct score. Tied rows share one point."""
    return threshold_counts(df, by).select(
        *by,
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "tp_total").alias("true_positive_rate"),
        try_divide("fp", "fp_total").alias("false_positive_rate"),
        metrics.precision().alias("pos_precision"),
    )


def roc_auc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group. Tied positive-negative pairs count as 0.5."""
    return _trapezoidal_auc(threshold_counts(df, by), by)


def best_threshold(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the threshold that maximises balanced accuracy in each group containing both classes.

    Candidates are compared as integer numerators over a common denominator, so equal fractions
    tie exactly. Ties go to the highest threshold.
    """
    candidates_df = threshold_counts(df, by).filter("tp_total > 0 AND fp_total > 0")
    confusion_df = candidates_df.selectExpr(
        "*", "tp_total - tp AS fn", "fp_total - fp AS tn"
    )
    numerator = expr(
        "CAST(tp AS DECIMAL(19, 0)) * fp_total + CAST(tn AS DECIMAL(19, 0)) * tp_total"
    )
    best = F.max(
        struct(numerator.alias("merit"), "threshold", *metrics.CONFUSION_CELLS)
    )
    best_df = (
        confusion_df.groupBy(*by)
        .agg(best.alias("_best"))
        .select(*by, "_best.*")
        .drop("merit")
    )
    return best_df.withColumn("balanced_accuracy", metrics.balanced_accuracy())


def cumulative_gains(
    df: DataFrame, key: str, by: Sequence[str], tiers: int = 10
) -> DataFrame:
    """Compute cumulative gains per group over equal-sized tiers, ordered by descending score.

    Rows sharing a ``key`` are assumed identical and are deduplicated. ``key`` also breaks ties
    between equal scores.
    """
    valid_df = filter_valid_scores(df).select(*by, key, "score", "label")
    order = Order.of(valid_df, -col("score"), key)
    ranked_df = running_totals(
        valid_df.distinct(), order, rank=RunningAggregate(lit(1), by)
    )
    tier = expr(f"int(1 + {tiers:d} * (rank - 1) div rank_total)").alias("tier")
    tier_stats_df = ranked_df.groupBy(*by, tier).agg(
        count("*").alias("n_rows"),
        count_if(col("label") == 1).alias("positives"),
        avg("score").alias("mean_score"),
    )
    window = Window.partitionBy(*by)
    positives = F.sum("positives")
    recall = try_divide(positives.over(window.orderBy("tier")), positives.over(window))
    response_rate = col("positives") / col("n_rows")
    return tier_stats_df.withColumns(
        {"response_rate": response_rate, "cumulative_recall": recall}
    )


def approx_roc_auc(
    df: DataFrame, by: Sequence[str], max_error: float = 0.004
) -> DataFrame:
    """Estimate ``roc_auc`` within ``max_error`` in one pass, using small quantile sketches.

    Each class is approximated by evenly spaced quantiles of its scores. The error is in ranks
    rather than scores, so the bound holds even when scores are concentrated in a narrow range.
    """
    n_points = int(2 / max_error)
    # Per class, quantile spacing and the sketch each add at most 1 / (2 * n_points) of rank error.
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / n_points}D' for i in range(n_points))})"
    )
    quantiles = percentile_approx("score", probabilities, 2 * n_points).alias("scores")
    quantiles_df = (
        filter_valid_scores(df)
        .groupBy(*by, "label", sketch_merge_key())
        .agg(*_class_count_aggregates(), quantiles)
    )
    # Each quantile carries its sketch's full row count, so sums are ``n_points`` times too large.
    points_df = quantiles_df.select(
        *by, "positives", "negatives", explode("scores").alias("score")
    )
    counts_df = points_df.groupBy(*by, "score").agg(
        *(F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS)
    )
    # Group size is bounded by the number of sketches and quantiles, so regular windows are safe.
    window = Window.partitionBy(*by)
    for name, count_col in zip(("tp", "fp"), _CLASS_COUNT_COLUMNS):
        running_sum = F.sum(count_col).over(window.orderBy(desc("score")))
        counts_df = counts_df.withColumns(
            {name: running_sum, f"{name}_total": F.sum(count_col).over(window)}
        )
    class_counts = {
        name: expr(f"{name} div {n_points}") for name in _CLASS_COUNT_COLUMNS
    }
    return (
        _trapezoidal_auc(counts_df, by)
        .withColumns(class_counts)
        .withColumnRenamed("roc_auc", "approx_auc")
    )


def _trapezoidal_auc(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC from ``threshold_counts`` columns using the trapezoidal rule."""
    width = try_divide("negatives", "fp_total")
    height = try_divide(expr("tp - positives / 2"), "tp_total")
    class_counts = [F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS]
    # Floating-point error could push a perfect AUC slightly above 1.
    auc = when(F.sum(width * height) > 1, 1.0).otherwise(F.sum(width * height))
    return counts_df.groupBy(*by).agg(*class_counts, auc.alias("roc_auc"))


def _class_count_aggregates() -> list[Column]:
    label = col("label")
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]
