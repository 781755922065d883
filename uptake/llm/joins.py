"""Join helpers for corpus-sized tables with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from uptake.execution import get_shuffle_partitions

SALTS_PER_PARTITION = 4


def compute_salt(df: DataFrame, *columns: str | Column) -> Column:
    """Hash ``columns`` into enough salt values to use every shuffle partition."""
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return pmod(F.hash(*columns), lit(n_salts))


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark estimates table size from compressed files and ignores exploded arrays. Without the
    hint, it broadcasts tables that are many times larger than estimated.
    """
    return left.join(right.hint("merge"), list(keys), how)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per key, salting to avoid skew.

    Rows are salted by ``salt_cols``. Each lookup row is replicated only for the salts that occur
    with its key, so rare keys are not needlessly replicated and no skew threshold is required.
    """
    salted_df = df.withColumn("lane", compute_salt(df, *salt_cols))
    salted_lookup_df = sort_merge_join(
        salted_df.select(*keys, "lane").distinct(), lookup_df, keys
    )
    return sort_merge_join(salted_df, salted_lookup_df, [*keys, "lane"], "left").drop(
        "lane"
    )
