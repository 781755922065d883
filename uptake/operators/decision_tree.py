"""Fit an exact, class-weighted decision tree with interpretable, reproducible rules.

MLlib evaluates only a sample of thresholds. Here every value of every integer feature is a
candidate, and ties are broken deterministically. Each level takes one pass that counts rows per
node, feature and value.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when

from uptake.execution import cached, create_small_df
from uptake.operators.chi_square import value_counts
from uptake.operators.ordering import Order, RunningAggregate, running_totals
from uptake.operators.sampling import prevalence_aggregates

# Gains within this tolerance are treated as equal, and a split's gain must exceed it.
GAIN_TOLERANCE = 1e-12
_SPLIT_COLUMNS = ["node", "slot", "value", "left_rows", "left_positives"]


class _Split(NamedTuple):
    slot: int
    threshold: int
    left_rows: int
    left_positives: int


def fit_decision_tree(
    df: DataFrame, features: Sequence[str], label_col: str, max_depth: int = 5
) -> DataFrame:
    """Fit a tree and return one row per node with its unweighted counts and split (null at leaves).

    Node 1 is the root. Node k sends rows with ``split_feature <= threshold`` to node 2k and the
    others to node 2k + 1. Both classes have equal total weight. The split with the highest Gini
    gain is chosen; ties go to the earlier feature, then to the lower threshold.
    """
    with cached(df.select(*features, label_col)) as cached_df:
        node_counts, splits = _build_tree(cached_df, features, label_col, max_depth)
    rules = {
        node: (features[split.slot], split.threshold) for node, split in splits.items()
    }
    return create_small_df(
        df.sparkSession,
        [
            (node, *counts, *rules.get(node, (None, None)))
            for node, counts in sorted(node_counts.items())
        ],
        "node_no int, n_rows long, positives long, split_feature string, threshold long",
    )


def _build_tree(
    df: DataFrame, features: Sequence[str], label_col: str, max_depth: int
) -> tuple[dict[int, tuple[int, int]], dict[int, _Split]]:
    """Return the row and positive counts of every node, and the split of every internal node."""
    n_rows, positives, prevalence = df.agg(*prevalence_aggregates(label_col)).first()
    node_counts, splits = {1: (n_rows, positives)}, {}
    for level in range(max_depth):
        impure_nodes = [
            node
            for node, (n, p) in node_counts.items()
            if node >= 2**level and 0 < p < n
        ]
        if not impure_nodes:
            break
        routed_df = df.withColumn("node", _route_to_node(1, splits, features))
        counts_df = value_counts(
            routed_df.filter(col("node").isin(impure_nodes)),
            features,
            label_col,
            ["node"],
        )
        with cached(counts_df):
            best_splits = _find_best_splits(counts_df, prevalence)
        for node, *split_fields in best_splits:
            split = splits[node] = _Split(*split_fields)
            n_rows, positives = node_counts[node]
            node_counts[2 * node] = (split.left_rows, split.left_positives)
            node_counts[2 * node + 1] = (
                n_rows - split.left_rows,
                positives - split.left_positives,
            )
    return node_counts, splits


def _route_to_node(
    node: int, splits: Mapping[int, _Split], features: Sequence[str]
) -> Column:
    """Build an expression for the leaf a row reaches from ``node`` under the current splits."""
    if node not in splits:
        return lit(node)
    goes_left = col(features[splits[node].slot]) <= splits[node].threshold
    left, right = (
        _route_to_node(child, splits, features) for child in (2 * node, 2 * node + 1)
    )
    return when(goes_left, left).otherwise(right)


def _gini_gain(candidates_df: DataFrame, prevalence: float) -> Column:
    """Return the node's weighted Gini impurity minus that of its two children."""

    def compute_weighted_impurity(n_rows, positives):
        """Return a node's total weight, and its impurity multiplied by that weight."""
        pos_weight = positives * (1 - prevalence)
        neg_weight = (n_rows - positives) * prevalence
        return pos_weight + neg_weight, 2 * pos_weight * neg_weight / (
            pos_weight + neg_weight
        )

    left_rows = candidates_df["left_rows"]
    left_positives = candidates_df["left_positives"]
    n_rows = candidates_df["left_rows_total"]
    positives = candidates_df["left_positives_total"]
    weight, impurity = compute_weighted_impurity(n_rows, positives)
    _, left_impurity = compute_weighted_impurity(left_rows, left_positives)
    _, right_impurity = compute_weighted_impurity(
        n_rows - left_rows, positives - left_positives
    )
    return (impurity - left_impurity - right_impurity) / weight


def _find_best_splits(counts_df: DataFrame, prevalence: float) -> list[Sequence[int]]:
    candidates_df = running_totals(
        counts_df,
        Order.of(counts_df, "value"),
        left_rows=RunningAggregate(col("n_rows"), ["node", "slot"]),
        left_positives=RunningAggregate(col("positives"), ["node", "slot"]),
    ).filter("left_rows < left_rows_total")
    gains_df = candidates_df.select(
        *_SPLIT_COLUMNS, _gini_gain(candidates_df, prevalence).alias("gain")
    )
    with cached(gains_df):
        max_gain_df = gains_df.groupBy("node").agg(F.max("gain").alias("highest"))
        # There is one row per node in this level, so tree depth bounds the broadcast size.
        splittable_df = broadcast(max_gain_df.filter(col("highest") > GAIN_TOLERANCE))
        tied_df = gains_df.join(splittable_df, "node").filter(
            expr("highest - gain") <= GAIN_TOLERANCE
        )
        best_df = tied_df.groupBy("node").agg(
            F.min(struct(*_SPLIT_COLUMNS)).alias("split")
        )
        return best_df.select("split.*").collect()
