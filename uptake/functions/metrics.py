"""Binary classification metrics over the tp, fp, fn and tn columns. Class 1 is positive."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, expr, try_divide

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def confusion_aggregates(label_col: str, prediction_col: str) -> list[Column]:
    """Build confusion matrix counts, ignoring rows whose label or prediction is not 0 or 1."""
    actual_pos = col(label_col) == 1
    actual_neg = col(label_col) == 0
    predicted_pos = col(prediction_col) == 1
    predicted_neg = col(prediction_col) == 0
    return [
        count_if(actual_pos & predicted_pos).alias("tp"),
        count_if(actual_neg & predicted_pos).alias("fp"),
        count_if(actual_pos & predicted_neg).alias("fn"),
        count_if(actual_neg & predicted_neg).alias("tn"),
    ]


def precision() -> Column:
    """Return precision, or null if there are no predicted positives."""
    return expr("try_divide(tp, tp + fp)")


def recall() -> Column:
    """Return recall, or null if there are no actual positives."""
    return expr("try_divide(tp, tp + fn)")


def balanced_accuracy() -> Column:
    """Return the mean recall of both classes, which equals ROC AUC for hard predictions."""
    return expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")


def weighted_f1() -> Column:
    """Return the mean per-class F1, weighted by support. An absent class contributes 0."""
    positive_term = expr(
        "(tp + fn) * coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)"
    )
    negative_term = expr(
        "(tn + fp) * coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0)"
    )
    return try_divide(positive_term + negative_term, expr("tp + fp + fn + tn"))
