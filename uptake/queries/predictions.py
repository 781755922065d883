"""Evaluate, compare and export the logged predictions for each model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, isnotnull, isnull, trunc

from uptake.functions.timestamps import utc_date
from uptake.insurance import REPLY_WINDOW, SEGMENTS
from uptake.operators import curves, evaluation
from uptake.operators.calibration import calibrate
from uptake.operators.encoding import CLASSES
from uptake.operators.grouping import latest_per_key, top_k_per_group
from uptake.operators.ordering import Order, add_row_numbers
from uptake.operators.replies import label_from_replies
from uptake.operators.skew import hot_keys
from uptake.operators.summary import bin_boundaries
from uptake.plans.prospect_scoring import CurrentPredictions
from uptake.queries.inputs import prediction_log
from uptake.sources.prediction_files import (
    read_model_predictions,
    write_model_predictions,
)
from uptake.sources.storage import create_temp_folder
from uptake.sources.tables import read_table

_MODEL = ["model_name"]


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix counts for each model."""
    return evaluation.confusion_counts(prediction_log(spark, data_dir), _MODEL)


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall, ROC AUC and weighted F1 for each model."""
    return evaluation.evaluate(prediction_log(spark, data_dir), _MODEL)


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive-class precision and recall for each model."""
    return evaluate_predictions(spark, data_dir).select(
        *_MODEL, "pos_precision", "pos_recall"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC from hard predictions, the metric used for tuning."""
    return evaluate_predictions(spark, data_dir).select(*_MODEL, "roc_auc")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 score, weighted by class support."""
    return evaluate_predictions(spark, data_dir).select(*_MODEL, "weighted_f1")


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by region and by sales channel to identify weak segments."""
    return evaluation.evaluate_segments(
        prediction_log(spark, data_dir), SEGMENTS, _MODEL
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's metrics to separate gains from noise."""
    return evaluation.bootstrap_intervals(prediction_log(spark, data_dir), _MODEL)


def filter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true positives in the prediction log."""
    true_positives = evaluation.filter_class(
        prediction_log(spark, data_dir), label=1, prediction=1
    )
    return true_positives.select("entry_id", "model_name", "id", *SEGMENTS)


def misclassified_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated false positives and false negatives for review."""
    errors = evaluation.filter_misclassified(prediction_log(spark, data_dir))
    return errors.select(
        "entry_id", "model_name", "id", *SEGMENTS, "error_kind"
    ).distinct()


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on their latest predictions for the customers both scored."""
    latest_predictions = _get_latest_entries(
        evaluation.filter_valid_predictions(prediction_log(spark, data_dir)),
        "label",
        "prediction",
    )
    pairs = evaluation.compare_models(latest_predictions, "model_name", "id")
    return pairs.withColumnRenamed("n_subjects", "n_customers")


def evaluate_against_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate unlabelled predictions, using offer acceptance within 30 days as the label."""
    needs_label = isnull("label") & isnotnull("id") & col("prediction").isin(*CLASSES)
    unlabelled = prediction_log(spark, data_dir).filter(needs_label)
    entries = unlabelled.select(
        "entry_id", "model_name", "id", "scored_at", "prediction"
    ).distinct()
    acceptances = read_table(spark, data_dir, "offer_replies").filter(
        col("response") == 1
    )
    labelled = label_from_replies(
        entries, acceptances, REPLY_WINDOW, hot_keys(unlabelled, "id")
    )
    return evaluation.with_metrics(
        evaluation.confusion_counts(labelled, _MODEL), evaluation.RATIO_METRICS
    )


def roc_auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC from its scores."""
    return curves.roc_auc(prediction_log(spark, data_dir), _MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score-based ROC AUC per model and UTC month in a single pass."""
    month = trunc(utc_date("scored_at"), "month")
    log_with_month = prediction_log(spark, data_dir).withColumn("month_start", month)
    return curves.approx_roc_auc(log_with_month, [*_MODEL, "month_start"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return curves.roc_curve(prediction_log(spark, data_dir), _MODEL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest balanced accuracy per model and region."""
    log_with_region = prediction_log(spark, data_dir).filter(isnotnull("region_code"))
    return curves.best_threshold(log_with_region, [*_MODEL, "region_code"])


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains by score decile."""
    gains = curves.cumulative_gains(
        prediction_log(spark, data_dir), "entry_id", _MODEL, tiers=10
    )
    return gains.withColumnsRenamed({"tier": "decile", "n_rows": "n_entries"})


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores to response probabilities, since class weighting inflates raw scores."""
    entries = prediction_log(spark, data_dir).select(
        "entry_id", *_MODEL, "id", "score", "label"
    )
    return calibrate(entries.distinct(), "entry_id", _MODEL).drop("label")


def top_customers_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a call list of the top 100 customers by latest score per model and sales channel."""
    is_eligible = isnotnull("policy_sales_channel") & curves.has_valid_score()
    entries = prediction_log(spark, data_dir).filter(is_eligible)
    latest_scores = _get_latest_entries(entries, "policy_sales_channel", "score")
    group_cols = [*_MODEL, "policy_sales_channel"]
    ranked = top_k_per_group(
        latest_scores, group_cols, [desc("score"), asc("id")], 100, "call_rank"
    )
    return ranked.select(*group_cols, "call_rank", "id", "score")


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one file per model, with rows numbered in ``entry_id`` order, and read them back."""
    log = prediction_log(spark, data_dir)
    output_dir = create_temp_folder(spark, "results")
    valid_predictions = log.filter(col("prediction").isin(*CLASSES))
    entries = valid_predictions.select(*_MODEL, "entry_id", "prediction").distinct()
    numbered = add_row_numbers(
        entries, Order.of(log, "entry_id"), partition_in_order=True, id=_MODEL
    )
    write_model_predictions(numbered, output_dir)
    return read_model_predictions(spark, output_dir)


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log in three batches and return the latest prediction per customer and model."""
    log = prediction_log(spark, data_dir)
    entry_id = col("entry_id")
    tertiles = bin_boundaries(log, ["entry_id"], bins=3).collect()
    first_boundary, second_boundary = sorted(row.boundary for row in tertiles) or (0, 0)
    target = CurrentPredictions(spark, create_temp_folder(spark, "current"))
    target.merge(log.filter(entry_id <= first_boundary))
    target.merge(
        log.filter((entry_id > first_boundary) & (entry_id <= second_boundary))
    )
    target.merge(log.filter(entry_id > second_boundary))
    return target.read()


def _get_latest_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Return the latest entry per customer and model, excluding null customer IDs."""
    keys = ["id", *_MODEL]
    order_cols = ["scored_at", "entry_id"]
    entries_with_id = entries.filter(isnotnull("id")).select(
        *keys, *order_cols, *columns
    )
    return latest_per_key(entries_with_id, keys, order_cols)
