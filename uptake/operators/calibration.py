"""Calibrate scores to response probabilities using exact isotonic regression.

Pooling adjacent violators gives the same result in any order. Each score range is pooled in its
own task, and adjacent ranges are then merged in batches. A pooled range is small: its blocks must
have strictly increasing positive rates, and few distinct fractions are possible.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from uptake.operators.curves import has_valid_score, filter_valid_scores
from uptake.operators.ordering import RANGE_COL, Order, RunningAggregate, running_totals
from uptake.session import distribute_package

RANGES_PER_MERGE = 256


def calibrate(df: DataFrame, key_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Keep rows with a ``score`` in [0, 1] and add the calibrated ``response_chance``.

    Within each group, fits a non-decreasing least-squares function of the score to the rows with a
    ``label`` of 0 or 1. Other scores are interpolated between adjacent fitted values or clamped to
    the nearest endpoint. Groups without such labels get nulls. ``key_col`` must be unique.
    """
    valid_df = df.filter(has_valid_score())
    blocks = isotonic_blocks(valid_df, group_cols)
    window = Window.partitionBy(*group_cols).orderBy("low")
    score = col("score")
    block = col("block")
    segment = struct(
        "high",
        "chance",
        lead("low").over(window).alias("next_low"),
        lead("chance").over(window).alias("next_chance"),
    )
    start = when(row_number().over(window) == 1, 0.0).otherwise(col("low"))
    markers = blocks.select(*group_cols, start.alias("score"), segment.alias("marker"))
    # Markers have a null key, so they sort before rows with the same score and forward-fill them.
    filled_df = running_totals(
        valid_df.unionByName(markers, allowMissingColumns=True),
        Order.of(valid_df, "score", key_col),
        block=RunningAggregate(col("marker"), group_cols, F.max),
    )
    weight = when(
        score > block.high, (score - block.high) / (block.next_low - block.high)
    )
    prob = block.chance + coalesce(
        weight * (block.next_chance - block.chance), lit(0.0)
    )
    return filled_df.filter(isnull("marker")).select(
        *df.columns, prob.alias("response_chance")
    )


def isotonic_blocks(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    ranges_per_merge: int = RANGES_PER_MERGE,
) -> DataFrame:
    """Return each group's score intervals (``low`` to ``high``) with their fitted ``chance``."""
    distribute_package(df.sparkSession)
    labelled_df = filter_valid_scores(df)
    counts = labelled_df.groupBy(*group_cols, "score").agg(
        count("*").alias("n_rows"), count_if(col("label") == 1).alias("positives")
    )
    order = Order.of(labelled_df, "score")
    blocks = (
        order.with_ranges(counts)
        .selectExpr("*", "score AS low", "score AS high")
        .drop("score")
    )
    n_ranges = order.n_ranges
    while True:
        blocks = blocks.groupBy(RANGE_COL, *group_cols).applyInArrow(
            _pool_adjacent_violators, blocks.schema
        )
        if n_ranges == 1:
            return blocks.select(
                *group_cols, "low", "high", expr("positives / n_rows AS chance")
            )
        blocks = blocks.withColumn(
            RANGE_COL, expr(f"{RANGE_COL} div {ranges_per_merge}")
        )
        n_ranges = -(-n_ranges // ranges_per_merge)


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until their positive rates are strictly increasing."""
    names = ("low", "high", "n_rows", "positives")
    pooled = []
    ordered = blocks.sort_by("low")
    for low, high, n_rows, positives in zip(
        *(ordered[name].to_pylist() for name in names)
    ):
        while pooled and pooled[-1][3] * n_rows >= positives * pooled[-1][2]:
            low, _, prev_n_rows, prev_positives = pooled.pop()
            n_rows = n_rows + prev_n_rows
            positives = positives + prev_positives
        pooled.append((low, high, n_rows, positives))
    group_values = {name: blocks[name][: len(pooled)] for name in blocks.column_names}
    return pa.table(group_values | dict(zip(names, zip(*pooled))), schema=blocks.schema)
