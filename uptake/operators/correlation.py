"""Pairwise feature covariance and correlation.

All statistics are derived from the Gram matrix (sums of products) of the columns, with a leading
column of ones. Sums merge across tasks by addition and run several times faster than one
``covar_pop`` per pair. Each column is first shifted by an *offset* near its mean and divided by a
*scale*, a power of two near its range. Both are computed in an earlier pass over all rows. This
preserves precision for columns far from zero, keeps the sums within the range of a double, and
gives a constant column a variance of exactly 0.

The operators expect finite, non-null values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from uptake.execution import broadcast_if_small, create_small_df
from uptake.functions.statistics import MOMENT_TOLERANCE, zero_below
from uptake.operators.columns import map_indices_to_names
from uptake.operators.vectors import VECTOR_COL


def co_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute co-moments per group and ordered column pair, indexed by slot_a and slot_b.

    ``co_moment`` sums the products of the pair's deviations from their means over ``n_rows`` rows,
    and ``squares_a`` and ``squares_b`` sum the squared deviations of each. Deviations are in units
    of ``scale_a`` and ``scale_b``. ``mean_a`` is the unscaled mean of the first column. Extra
    aggregates in ``also`` are computed in the same pass.
    """
    scaling_aggs = [
        _origin_and_scale(column).alias(f"_frame_{i}")
        for i, column in enumerate(columns)
    ]
    if by:
        scaling_df = df.groupBy(*(col(key).alias(f"_group_{key}") for key in by)).agg(
            *scaling_aggs
        )
        join_condition = [col(key).eqNullSafe(col(f"_group_{key}")) for key in by]
        df = df.join(broadcast_if_small(scaling_df), join_condition)
        params = [f"_frame_{i}" for i in range(len(columns))]
        param_aggs = [f"array(first({p}[0]), first({p}[1]))" for p in params]
    else:
        params = param_aggs = [
            f"array({offset}D, {scale}D)"
            for offset, scale in df.agg(*scaling_aggs).first()
        ]
    scaled_exprs = [
        f"`{columns[i]}` / {p}[1] - {p}[0] / {p}[1] AS _{i}"
        for i, p in enumerate(params)
    ]
    grouped = df.selectExpr("*", *scaled_exprs).groupBy(*by)
    params_array = expr(f"array({', '.join(param_aggs)}) AS _frames")
    return _pairs(
        grouped.agg(_product_sums(len(columns)), params_array, *also), len(columns)
    )


def vector_co_moments(
    df: DataFrame, n_features: int, column: str = VECTOR_COL
) -> DataFrame:
    """Compute ``co_moments`` for the elements of a wide array column.

    Spark cannot compile hundreds of aggregates into one loop, so each task multiplies its Arrow
    batches as matrices instead. Spark then sums the partial results element-wise.
    """
    vectors_df = df.select(column)
    exploded_df = vectors_df.select(posexplode(column).alias("slot", "value"))
    params_by_slot = dict(
        exploded_df.groupBy("slot").agg(_origin_and_scale("value")).collect()
    )
    params = [params_by_slot.get(slot, [0.0, 1.0]) for slot in range(n_features)]
    offset, scale = np.array(params).T

    def compute_partial_gram(batches):
        gram = np.zeros((n_features + 1, n_features + 1))
        for batch in batches:
            block = np.ones((batch.num_rows, n_features + 1))
            block[:, 1:] = (
                batch[0].flatten().to_numpy().reshape(-1, n_features) / scale
                - offset / scale
            )
            gram += block.T @ block
        lower_triangle = gram[np.tril_indices(n_features + 1)]
        yield pa.record_batch(
            {"cell": np.arange(len(lower_triangle)), "total": lower_triangle}
        )

    partial_sums_df = vectors_df.mapInArrow(
        compute_partial_gram, "cell long, total double"
    )
    totals_df = partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total"))
    sorted_cells = sort_array(collect_list(struct("cell", "total")))
    sums_df = totals_df.agg(
        sorted_cells["total"].alias("_sums"), lit(params).alias("_frames")
    )
    return _pairs(sums_df, n_features)


def covariance() -> Column:
    """Return the population covariance for a ``co_moments`` row, or null for empty input."""
    return zero_below(
        expr("try_divide(co_moment, n_rows) * scale_a * scale_b"), MOMENT_TOLERANCE
    )


def sample_stddev() -> Column:
    """Return the sample stddev of a ``co_moments`` row's first column, or null if n_rows < 2."""
    return expr("sqrt(try_divide(squares_a, n_rows - 1)) * scale_a")


def pearson() -> Column:
    """Return Pearson's r for a ``co_moments`` row, or null if either column is constant."""
    return zero_below(_pearson(), MOMENT_TOLERANCE)


def mixed_pearson() -> Column:
    """Return the population covariance divided by both sample stddevs, i.e. r * (n - 1) / n."""
    return zero_below(
        _pearson() * expr("try_divide(n_rows - 1, n_rows)"), MOMENT_TOLERANCE
    )


def with_pair_names(pairs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the indices slot_a and slot_b with column names in feature_a and feature_b."""
    named_df = map_indices_to_names(pairs_df, columns, "slot_a", "feature_a")
    return map_indices_to_names(named_df, columns, "slot_b", "feature_b")


def correlated_groups(
    pairs_df: DataFrame, n_features: int, min_correlation: float
) -> DataFrame:
    """Find connected components of features, with an edge wherever ``abs(r) >= min_correlation``.

    The graph has one node per feature, so its size is independent of the row count.
    """
    is_edge = (col("slot_a") != col("slot_b")) & (F.abs(pearson()) >= min_correlation)
    neighbours = {slot: set() for slot in range(n_features)}
    groups = {slot: {slot} for slot in range(n_features)}
    for slot_a, slot_b in pairs_df.filter(is_edge).select("slot_a", "slot_b").collect():
        neighbours[slot_a].add(slot_b)
        if slot_b not in groups[slot_a]:
            merged = groups[slot_a] | groups[slot_b]
            groups.update(dict.fromkeys(merged, merged))
    return create_small_df(
        pairs_df.sparkSession,
        [
            (slot, min(group), len(group), len(neighbours[slot]))
            for slot, group in groups.items()
        ],
        "slot int, group_slot int, group_size int, n_links int",
    )


def _pearson() -> Column:
    return expr("try_divide(co_moment, sqrt(squares_a) * sqrt(squares_b))")


def _origin_and_scale(column: str) -> Column:
    """Aggregate a column into its scaling parameters, ``[offset, scale]``.

    An integer offset keeps sums of integers exact. The mean is clamped to the column's range,
    which also handles a mean that has overflowed.
    """
    low, high, mean = (
        f"double({agg_fn}(`{column}`))" for agg_fn in ("min", "max", "avg")
    )
    centre = f"IF({high} - {low} >= 1, rint({mean}), {mean})"
    offset = f"coalesce(greatest({low}, least({high}, {centre})), 0D)"
    scale = f"coalesce(pow(2, floor(log2({high} / 2 - {low} / 2))), 1D)"
    return expr(f"array({offset}, {scale})")


def _product_sums(n_features: int) -> Column:
    """Aggregate the lower triangle of the Gram matrix into a row-major array."""
    factors = ["1D", *(f"_{i}" for i in range(n_features))]
    sum_exprs = [
        f"sum({a} * {b})" for row, a in enumerate(factors) for b in factors[: row + 1]
    ]
    return expr(f"array({', '.join(sum_exprs)}) AS _sums")


def _pairs(sums_df: DataFrame, n_features: int) -> DataFrame:
    """Expand the ``_sums`` array into one row per column pair. The column of ones has index -1."""

    def sum_sql(i: str, j: str = "-1") -> str:
        return f"get(_sums, int(({i} + 1) * ({i} + 2) div 2 + {j} + 1))"

    def co_moment_sql(i: str, j: str) -> str:
        return f"{sum_sql(i, j)} - try_divide({sum_sql(i)} * {sum_sql(j)}, n_rows)"

    slots = explode(sequence(lit(0), lit(n_features - 1)))
    with_count_df = sums_df.withColumn(
        "n_rows", expr("bigint(coalesce(get(_sums, 0), 0))")
    )
    pairs_df = with_count_df.withColumn("slot_a", slots).withColumn("slot_b", slots)
    return pairs_df.selectExpr(
        "* EXCEPT (_sums, _frames)",
        "_frames[slot_a][1] AS scale_a",
        "_frames[slot_b][1] AS scale_b",
        f"_frames[slot_a][0] + try_divide({sum_sql('slot_a')}, n_rows) * scale_a AS mean_a",
        f"{co_moment_sql('greatest(slot_a, slot_b)', 'least(slot_a, slot_b)')} AS co_moment",
        f"{co_moment_sql('slot_a', 'slot_a')} AS squares_a",
        f"{co_moment_sql('slot_b', 'slot_b')} AS squares_b",
    )
