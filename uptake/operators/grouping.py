"""Per-group selections and rollups. Each reduces data map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, struct, when


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Nulls sort lowest.

    Partial aggregation emits one row per key from each task, so hot keys do not cause skew.
    """
    other_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark keeps only ``k`` rows per group and task before the shuffle, as long as ``k`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def aggregate_segments(
    df: DataFrame,
    dimensions: Sequence[str],
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    overall: bool = False,
) -> DataFrame:
    """Aggregate by each dimension separately in one pass, adding a total row if ``overall`` is set.

    ``dimension`` holds the column name and ``segment`` its value as a string, or ``unknown`` for
    null. Both are ``all`` in the total row.
    """
    grouping_sets = [[*by, name] for name in dimensions] + (
        [list(by)] if overall else []
    )
    dimension = segment = lit("all")
    for name in dimensions:
        is_grouped = grouping(name) == 0
        segment_value = coalesce(col(name).cast("string"), lit("unknown"))
        dimension = when(is_grouped, name).otherwise(dimension)
        segment = when(is_grouped, segment_value).otherwise(segment)
    grouped = df.groupingSets(grouping_sets, *by, *dimensions)
    segments_df = grouped.agg(
        dimension.alias("dimension"), segment.alias("segment"), *aggregates
    )
    return segments_df.drop(*dimensions)
