"""Unweighted classification metrics computed from the 0/1 ``label`` and ``prediction`` columns."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from uptake.functions import metrics
from uptake.functions.randomness import DEFAULT_SEED
from uptake.operators.encoding import CLASSES
from uptake.operators.grouping import aggregate_segments

METRICS = {
    "pos_precision": metrics.precision,
    "pos_recall": metrics.recall,
    "roc_auc": metrics.balanced_accuracy,
    "weighted_f1": metrics.weighted_f1,
}
RATIO_METRICS = ("pos_precision", "pos_recall", "roc_auc")


def filter_valid_predictions(df: DataFrame) -> DataFrame:
    """Keep rows whose label and prediction are each 0 or 1."""
    return df.where(col("label").isin(*CLASSES) & col("prediction").isin(*CLASSES))


def filter_class(df: DataFrame, label: int, prediction: int | None = None) -> DataFrame:
    """Filter rows by true class and, optionally, by predicted class."""
    class_df = df.where(col("label") == label)
    return (
        class_df
        if prediction is None
        else class_df.where(col("prediction") == prediction)
    )


def filter_misclassified(df: DataFrame) -> DataFrame:
    """Return misclassified rows, with ``error_kind`` set to false_positive or false_negative."""
    error_kind = when(col("label") == 0, "false_positive").otherwise("false_negative")
    return (
        filter_valid_predictions(df)
        .where(col("label") != col("prediction"))
        .withColumn("error_kind", error_kind)
    )


def confusion_counts(df: DataFrame, by: Sequence = ()) -> DataFrame:
    """Count tp, fp, fn and tn per group in one pass. Also supports streaming DataFrames."""
    # The filter only drops empty groups. On unmaterialised predictions it would score rows twice.
    grouped = filter_valid_predictions(df).groupBy(*by) if by else df.groupBy()
    return grouped.agg(*metrics.confusion_aggregates("label", "prediction"))


def with_metrics(
    counts_df: DataFrame, metric_names: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Add the named ``METRICS`` to confusion counts. Ratios with a zero denominator are null."""
    return counts_df.withColumns({name: METRICS[name]() for name in metric_names})


def evaluate(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision, recall, ROC AUC and weighted F1 per group."""
    return with_metrics(confusion_counts(df, by))


def evaluate_segments(
    df: DataFrame, dimensions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``evaluate`` metrics for every value of each dimension."""
    count_aggs = metrics.confusion_aggregates("label", "prediction")
    return with_metrics(
        aggregate_segments(filter_valid_predictions(df), dimensions, count_aggs, by)
    )


def compare_models(
    predictions_df: DataFrame, model_col: str, subject_col: str
) -> DataFrame:
    """Build a correct/incorrect contingency table for each model pair over subjects both scored.

    ``predictions_df`` must have at most one row per model and subject, which bounds each subject's
    rows by the number of models. Subjects are first counted by outcome pattern, so only the few
    distinct patterns are exploded into model pairs.
    """
    is_correct = col("label") == col("prediction")
    outcome = struct(col(model_col).alias("model"), is_correct.alias("is_right"))
    outcomes = sort_array(collect_list(outcome)).alias("outcomes")
    patterns_df = (
        predictions_df.groupBy(subject_col).agg(outcomes).groupBy("outcomes").count()
    )
    exploded_df = patterns_df.select("*", posexplode("outcomes").alias("place", "a"))
    remaining_outcomes = F.slice("outcomes", col("place") + 2, size("outcomes"))
    pairs_df = exploded_df.withColumn("b", explode(remaining_outcomes))
    a_correct = col("a.is_right")
    b_correct = col("b.is_right")
    conditions = {
        "n_subjects": lit(True),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    return pairs_df.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        *(
            F.sum(when(cond, col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        )
    )


def bootstrap_intervals(
    df: DataFrame,
    by: Sequence[str] = (),
    n_resamples: int = 2_000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute percentile bootstrap intervals for precision, recall and ROC AUC per group.

    The metrics depend only on the confusion counts, and the counts of a full-size resample with
    replacement follow a multinomial distribution. Sampling from it is equivalent to resampling the
    rows but needs only one pass. Resamples in which a metric is undefined are excluded from that
    metric's interval.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @pandas_udf("array<array<double>>")
    def compute_bounds(group_counts: pd.Series, group_seeds: pd.Series) -> pd.Series:
        def bootstrap_group(counts, group_seed):
            total = counts.sum()
            rng = np.random.default_rng(int(group_seed) % 2**64)
            tp, fp, fn, tn = rng.multinomial(
                total, counts / max(total, 1), n_resamples
            ).T
            with np.errstate(invalid="ignore"):
                samples = [
                    tp / (tp + fp),
                    tp / (tp + fn),
                    (tp / (tp + fn) + tn / (tn + fp)) / 2,
                ]
            valid_samples = [values[~np.isnan(values)] for values in samples]
            return [
                np.quantile(values, quantiles) if values.size else None
                for values in valid_samples
            ]

        return pd.Series(
            list(map(bootstrap_group, group_counts, group_seeds)), dtype=object
        )

    estimates = {
        "precision": metrics.precision(),
        "recall": metrics.recall(),
        "roc_auc": metrics.balanced_accuracy(),
    }
    intervals = [
        struct(
            lit(name).alias("metric"),
            estimate.alias("estimate"),
            col("_bounds")[i][0].alias("lower_bound"),
            col("_bounds")[i][1].alias("upper_bound"),
        )
        for i, (name, estimate) in enumerate(estimates.items())
    ]
    bounds = compute_bounds(array(*metrics.CONFUSION_CELLS), xxhash64(lit(seed), *by))
    bounds_df = confusion_counts(df, by).withColumn("_bounds", bounds)
    return bounds_df.select(*by, inline(array(*intervals)))
