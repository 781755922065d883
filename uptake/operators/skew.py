"""Mitigate join skew by salting only the hot keys."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from uptake.execution import MAX_BROADCAST_ROWS, get_shuffle_partitions, create_small_df

# Salt buckets are joined pairwise, so this also bounds join fan-out for keys hot on both sides.
ROWS_PER_SALT_BUCKET = 500
SALT_BUCKETS_PER_PARTITION = 4


def hot_keys(
    rows: DataFrame, key: str, rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> dict[int, int]:
    """Return the salt bucket count for each integer key with more than ``rows_per_lane`` rows.

    The count is capped at what is needed to keep all tasks busy. Only the ``MAX_BROADCAST_ROWS``
    most frequent keys are collected, so any omitted key accounts for under 0.001% of the rows.
    """
    counts_df = (
        rows.filter(isnotnull(key))
        .groupBy(key)
        .count()
        .filter(col("count") > rows_per_lane)
    )
    max_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    top_keys = counts_df.orderBy(desc("count")).limit(MAX_BROADCAST_ROWS).collect()
    return {
        value: min(max_buckets, math.ceil(count / rows_per_lane))
        for value, count in top_keys
    }


def salt_join_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    bucket_counts: Mapping[int, int] | None,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides, to be used as a join key together with ``key``.

    ``bucket_counts`` is the ``hot_keys`` result for ``skewed_df``. A hot key's rows in
    ``skewed_df`` are hashed across its salt buckets, and its rows in ``other_df`` are replicated
    to each bucket. Every matching pair is still joined exactly once.
    """
    if not bucket_counts:
        return skewed_df.withColumn(salt_col, lit(0)), other_df.withColumn(
            salt_col, lit(0)
        )
    bucket_counts_df = broadcast(
        create_small_df(
            skewed_df.sparkSession, bucket_counts.items(), f"{key} long, {salt_col} int"
        )
    )
    num_buckets = coalesce(salt_col, lit(1))
    salt = pmod(F.hash(*skewed_df.columns), num_buckets)
    all_salts = sequence(lit(0), num_buckets - 1)
    return (
        skewed_df.join(bucket_counts_df, key, "left").withColumn(salt_col, salt),
        other_df.join(bucket_counts_df, key, "left").withColumn(
            salt_col, explode(all_salts)
        ),
    )
