"""Tests comparing metrics with MLlib and approximations with their exact values."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tests.helpers import run_duckdb_query, rows_of
from tests.made_up import START
from uptake.execution import create_small_df
from uptake.operators import curves, evaluation
from uptake.operators.calibration import isotonic_blocks
from uptake.operators.replies import label_from_replies
from uptake.queries import inputs, predictions, predictions_sql

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


def test_metrics_match_mllib(spark, sample_dir):
    log_df = inputs.prediction_log(spark, sample_dir).where("model_name = 'tuned'")
    valid_df = curves.filter_valid_scores(evaluation.filter_valid_predictions(log_df))
    actual = evaluation.evaluate(valid_df).first()
    prediction_auc = BinaryClassificationEvaluator(
        rawPredictionCol="prediction"
    ).evaluate(valid_df)
    score_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(valid_df)
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(valid_df)
    assert (actual.roc_auc, actual.weighted_f1) == pytest.approx((prediction_auc, f1))
    assert curves.roc_auc(valid_df).first().roc_auc == pytest.approx(score_auc)


def test_best_threshold_picks_highest_on_ties(spark):
    rows = [
        ("m", score, label) for score, label in ((0.9, 1), (0.7, 0), (0.5, 1), (0.3, 0))
    ]
    df = create_small_df(spark, rows, "model string, score double, label long")
    assert rows_of(curves.best_threshold(df, ["model"])) == [
        ("m", 0.9, 1, 0, 1, 2, 0.75)
    ]


@PARAMETRIZE_DATASETS
def test_approx_monthly_auc_is_close_to_exact_pairwise_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = rows_of(
        run_duckdb_query(data_dir, predictions_sql.EXACT_MONTHLY_ROC_AUC)
    )
    expected = [(*row[:-1], pytest.approx(row[-1], abs=0.004)) for row in exact_rows]
    assert rows_of(predictions.approx_roc_auc(spark, data_dir)) == expected


def test_approx_auc_is_accurate_for_tightly_clustered_scores(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "int(id % 9 = 0) AS label",
        "0.5 + 1e-9 * (pmod(hash(id), 1000) + IF(id % 9 = 0, 300, 0)) AS score",
    )
    exact_auc = curves.roc_auc(df).first().roc_auc
    assert curves.approx_roc_auc(df, []).first().approx_auc == pytest.approx(
        exact_auc, abs=0.004
    )


@PARAMETRIZE_DATASETS
def test_bootstrap_intervals_match_normal_approximation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = rows_of(predictions.bootstrap_metric_intervals(spark, data_dir))
    intervals = {row[:2]: row[2:] for row in rows}
    model_metrics = rows_of(run_duckdb_query(data_dir, predictions_sql.MODEL_METRICS))
    assert len(intervals) == 3 * len(model_metrics)

    def proportion_variance(successes, failures):
        return successes * failures / max(successes + failures, 1) ** 3

    for model, tp, fp, fn, tn, precision, recall, auc, _ in model_metrics:
        expected = {
            "precision": (precision, proportion_variance(tp, fp)),
            "recall": (recall, proportion_variance(tp, fn)),
            "roc_auc": (
                auc,
                (proportion_variance(tp, fn) + proportion_variance(tn, fp)) / 4,
            ),
        }
        for metric, (value, variance) in expected.items():
            estimate, lower, upper = intervals[model, metric]
            assert estimate == pytest.approx(value)
            assert (
                (lower, upper) == (None, None)
                if value is None
                else lower <= estimate <= upper
            )
            if min(tp, fp, fn, tn) >= 50:
                margin_of_error = pytest.approx(1.96 * math.sqrt(variance), rel=0.2)
                assert (estimate - lower, upper - estimate) == (
                    margin_of_error,
                    margin_of_error,
                )


def test_reply_window_bounds_are_inclusive(spark):
    reply_window = timedelta(days=30)
    epsilon = timedelta(microseconds=1)
    delays = [-epsilon, timedelta(0), reply_window, reply_window + epsilon]
    entries_df = create_small_df(
        spark, [(i, START) for i in range(5)], "id long, scored_at timestamp"
    )
    reply_rows = [(i, START + delay) for i, delay in enumerate(delays)] * 2
    replies_df = create_small_df(spark, reply_rows, "id long, replied_at timestamp")
    labels_df = label_from_replies(entries_df, replies_df, reply_window).select(
        "id", "label"
    )
    assert rows_of(labels_df) == [(0, 0), (1, 1), (2, 1), (3, 0), (4, 0)]


@PARAMETRIZE_DATASETS
def test_calibrated_probabilities_match_isotonic_max_min_formula(
    spark, request, tables
):
    data_dir, expected = request.getfixturevalue(tables), {}
    sql = "SELECT DISTINCT * FROM prediction_log WHERE score BETWEEN 0 AND 1"
    for _, entries in run_duckdb_query(data_dir, sql).to_pandas().groupby("model_name"):
        score_counts = (
            entries[entries.label.isin([0, 1])]
            .groupby("score")
            .label.agg(["size", "sum"])
        )
        cum_n, cum_pos = (
            np.append(0, score_counts[name].cumsum()) for name in score_counts
        )
        interval_rates = [
            (cum_pos[i + 1 :] - cum_pos[i]) / (cum_n[i + 1 :] - cum_n[i])
            for i in range(len(score_counts))
        ]
        fitted = np.maximum.accumulate([rates.min() for rates in interval_rates])
        probabilities = (
            np.interp(entries.score, score_counts.index, fitted)
            if interval_rates
            else [None] * len(entries)
        )
        expected |= dict(zip(entries.entry_id, probabilities))
    actual = rows_of(predictions.calibrate_scores(spark, data_dir))
    assert [row[0] for row in actual] == sorted(expected)
    assert [row[-1] for row in actual] == pytest.approx(
        [expected[row[0]] for row in actual]
    )


def test_isotonic_blocks_are_independent_of_merge_fan_in(spark, small_dir):
    log_df = inputs.prediction_log(spark, small_dir)
    assert rows_of(isotonic_blocks(log_df, ranges_per_merge=4)) == rows_of(
        isotonic_blocks(log_df)
    )
