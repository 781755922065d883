"""Row numbers and running totals over groups that are too large for one task.

A window sends each of its partitions to a single task. To avoid that, the sort key is first split
into ranges of about equal size. Each range is aggregated and gets an extra *offset* row with the
total of all preceding ranges. The window then runs within each range, so the rows are shuffled
once, nothing is broadcast, and no window partition exceeds one range, however large a group is.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit

from uptake.execution import get_shuffle_partitions

RANGES_PER_PARTITION = 4
# Tied rows may cluster in a narrow tiebreaker interval, so over-partition them by this factor.
TIE_OVERPARTITION_FACTOR = 16

_LARGEST_EXACT_DOUBLE = 2.0**53
RANGE_COL = "_range"
_IS_OFFSET_COL = "_is_carry"
_PARTITION_COL = "_partition"


@dataclass(frozen=True)
class Order:
    """An ascending sort order on a numeric key and optional tiebreaker, with the quantiles of each.

    The quantiles only affect load balancing. Results are exact whatever data they came from.
    """

    keys: Sequence[Column]
    quantiles: Sequence[Sequence[float]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str | Column,
        tiebreaker: str | None = None,
        num_ranges: int | None = None,
    ) -> "Order":
        """Estimate the key quantiles in one pass. Negate the key to sort in descending order.

        ``num_ranges`` defaults to a multiple of the session's shuffle partition count.
        """
        range_count = num_ranges or RANGES_PER_PARTITION * get_shuffle_partitions(
            df.sparkSession
        )
        keys = [
            col(k) if isinstance(k, str) else k
            for k in (key, tiebreaker)
            if k is not None
        ]
        key_cols = _positions(keys)
        quantiles = df.withColumns(key_cols).approxQuantile(
            list(key_cols),
            [i / range_count for i in range(1, range_count)],
            0.25 / range_count,
        )
        return cls(keys, quantiles)

    @property
    def n_ranges(self) -> int:
        """An upper bound on the range IDs that ``with_ranges`` assigns."""
        return math.prod(len(_bucket_boundaries(edges)) + 1 for edges in self.quantiles)

    def with_ranges(self, df: DataFrame) -> DataFrame:
        """Add a range ID column that is non-decreasing in sort order.

        A skewed key value shows up as several equal quantiles. It gets a dedicated bucket, which
        is split on the tiebreaker into a number of ranges that depends on its size.
        """
        key_cols = _positions(self.keys)
        splits = [_bucket_boundaries(edges) for edges in self.quantiles]
        bucket_cols = [f"{name}_bucket" for name in key_cols]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=list(key_cols),
            outputCols=bucket_cols,
            handleInvalid="keep",
        )
        range_id = col(bucket_cols[0]).cast("long")
        if len(bucket_cols) > 1:
            split_fraction = lit(
                _tiebreaker_split_fractions(splits[0], self.quantiles[0])
            )[range_id]
            subrange_id = floor(
                coalesce(col(bucket_cols[1]) + 1, lit(0)) * split_fraction
            )
            range_id = range_id * (len(splits[1]) + 1) + subrange_id
        bucketed_df = bucketizer.transform(df.withColumns(key_cols))
        return bucketed_df.withColumn(RANGE_COL, range_id).drop(*key_cols, *bucket_cols)


class RunningAggregate(NamedTuple):
    """A value to accumulate within the groups ``by``, with ``F.sum``, ``F.min`` or ``F.max``."""

    value: Column
    by: Sequence[str] = ()
    combine: Callable[[str], Column] = F.sum


def running_totals(
    df: DataFrame,
    order: Order,
    *,
    partition_in_order: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add ``<name>``, accumulated through the current row, and its final value ``<name>_total``.

    Rows that tie on all keys are accumulated in nondeterministic order. With
    ``partition_in_order``, the result is range-partitioned by the sort keys, so that it can be
    written without another shuffle.
    """
    ranged_df = order.with_ranges(df).withColumns(
        {n: agg.value for n, agg in aggregates.items()}
    )
    groupings: dict[tuple, dict[str, Callable]] = {}
    for name, agg in sorted(aggregates.items(), key=lambda item: len(item[1].by)):
        groupings.setdefault(tuple(agg.by), {})[name] = agg.combine
    all_group_cols = tuple(dict.fromkeys(column for by in groupings for column in by))
    subtotals_df = _range_subtotals(
        ranged_df, all_group_cols, {n: agg.combine for n, agg in aggregates.items()}
    )

    result_df = ranged_df.withColumn(_IS_OFFSET_COL, lit(False))
    for by, agg_funcs in groupings.items():
        per_range_df = (
            subtotals_df
            if by == all_group_cols
            else _range_subtotals(subtotals_df, by, agg_funcs)
        )
        result_df = result_df.unionByName(
            _range_offsets(per_range_df, by, agg_funcs), allowMissingColumns=True
        )
    partition_cols = [RANGE_COL]
    if partition_in_order:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        partition_cols = [_PARTITION_COL, RANGE_COL]
        partition_id = (col(RANGE_COL) * num_partitions / order.n_ranges).cast("int")
        result_df = result_df.withColumn(_PARTITION_COL, partition_id).repartitionById(
            num_partitions, _PARTITION_COL
        )
    for by, agg_funcs in groupings.items():
        running_window = (
            Window.partitionBy(*partition_cols, *by)
            .orderBy(desc(_IS_OFFSET_COL), *order.keys)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_cols = {
            name: func(name).over(running_window) for name, func in agg_funcs.items()
        }
        total_cols = {
            f"{name}_total": F.max(f"{name}_total").over(running_window)
            for name in agg_funcs
        }
        result_df = result_df.withColumns(running_cols | total_cols)
    return result_df.filter(~col(_IS_OFFSET_COL)).drop(*partition_cols, _IS_OFFSET_COL)


def add_row_numbers(
    df: DataFrame,
    order: Order,
    *,
    partition_in_order: bool = False,
    **groupings: Sequence[str],
) -> DataFrame:
    """Add consecutive row numbers from 1. Each keyword maps a new column to its grouping columns.

    ``add_row_numbers(df, order, id=[], line_no=["file"])`` numbers rows globally and per file.
    """
    counters = {name: RunningAggregate(lit(1), by) for name, by in groupings.items()}
    numbered_df = running_totals(
        df, order, partition_in_order=partition_in_order, **counters
    )
    return numbered_df.drop(*(f"{name}_total" for name in counters))


def _positions(keys: Sequence[Column]) -> dict[str, Column]:
    """Cast the sort keys to double. Adding 0.0 normalises -0.0, which sorts as 0.0, to 0.0."""
    return {f"_key_{i}": key.cast("double") + 0.0 for i, key in enumerate(keys)}


def _find_skewed_values(quantiles: Sequence[float]) -> dict[float, int]:
    """Map each value that spans multiple ranges to its number of ranges.

    Values beyond exact double precision are excluded, as distinct integers may compare equal.
    """
    counts = Counter(quantiles).items()
    return {
        value: n for value, n in counts if n > 1 and abs(value) < _LARGEST_EXACT_DOUBLE
    }


def _bucket_boundaries(quantiles: Sequence[float]) -> list[float]:
    """Return the Bucketizer splits, with a dedicated bucket for each skewed value."""
    skew_upper_bounds = [
        math.nextafter(value, math.inf) + 0.0
        for value in _find_skewed_values(quantiles)
    ]
    return sorted({-math.inf, 0.0, math.inf, *quantiles, *skew_upper_bounds})


def _tiebreaker_split_fractions(
    splits: Sequence[float], quantiles: Sequence[float]
) -> np.ndarray:
    """Return the fraction of the tiebreaker's splits to apply within each key bucket."""
    fractions = {
        value: n / len(quantiles) for value, n in _find_skewed_values(quantiles).items()
    }
    return np.array(
        [
            min(1.0, TIE_OVERPARTITION_FACTOR * fractions.get(start, 0.0))
            for start in splits
        ]
    )


def _range_subtotals(
    df: DataFrame, by: Sequence[str], agg_funcs: dict[str, Callable]
) -> DataFrame:
    return df.groupBy(RANGE_COL, *by).agg(
        *(f(name).alias(name) for name, f in agg_funcs.items())
    )


def _range_offsets(
    per_range_df: DataFrame, by: Sequence[str], agg_funcs: dict[str, Callable]
) -> DataFrame:
    """Build offset rows holding the aggregate of all preceding ranges and the group total.

    These windows contain one row per range, so their size does not grow with the data.
    """
    window = Window.partitionBy(*by).orderBy(RANGE_COL)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return per_range_df.select(
        RANGE_COL,
        *by,
        lit(True).alias(_IS_OFFSET_COL),
        *(f(name).over(preceding_window).alias(name) for name, f in agg_funcs.items()),
        *(
            f(name).over(full_window).alias(f"{name}_total")
            for name, f in agg_funcs.items()
        ),
    )
