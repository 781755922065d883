"""Profile individual columns: moments, quantiles, distinct counts and invalid values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from uptake.execution import create_small_df
from uptake.functions.statistics import (
    MOMENT_TOLERANCE,
    is_finite,
    sketch_merge_key,
    summary_aggregates,
    zero_below,
)
from uptake.operators.columns import melt, map_indices_to_names
from uptake.operators.encoding import Encoding
from uptake.operators.vectors import VECTOR_COL

# A KLL quantile sketch of this size has a rank error under 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_000
# A theta sketch of 2^14 hashes is exact up to that many distinct values, with 0.8% error beyond.
DISTINCT_SKETCH_BITS = 14
_HUGE, _SHRINKING = 2.0**400, 2.0**600


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, min, max, mean and sample standard deviation per group and ``feature``.

    Nulls are ignored separately for each column. Also supports streaming DataFrames.
    """
    summaries = [
        struct(lit(name).alias("feature"), *summary_aggregates(col(name)))
        for name in columns
    ]
    summary_df = df.groupBy(*by).agg(array(*summaries).alias("_summaries"))
    return summary_df.select(*by, inline("_summaries"))


def describe_slots(df: DataFrame, column: str = VECTOR_COL) -> DataFrame:
    """Summarise finite values and count null or non-finite ones per slot, for any array length."""
    exploded_df = df.select(posexplode(column).alias("slot", "value"))
    finite_df = exploded_df.withColumn(
        "value", when(is_finite(col("value")), col("value"))
    )
    invalid_count = count_if(isnull("value")).alias("n_bad")
    # Squaring very large values overflows, so slots that contain one are aggregated scaled down.
    scaled_stats = struct(*summary_aggregates(col("value") / _SHRINKING)).alias(
        "shrunk"
    )
    summary_df = finite_df.groupBy("slot").agg(
        invalid_count, *summary_aggregates(col("value")), scaled_stats
    )
    may_overflow = greatest(-col("min_value"), "max_value") > _HUGE
    moments = {
        name: when(may_overflow, col("shrunk")[name] * _SHRINKING).otherwise(col(name))
        for name in ("mean_value", "stddev_value")
    }
    cleaned_moments = {
        name: zero_below(moment, MOMENT_TOLERANCE) for name, moment in moments.items()
    }
    return summary_df.withColumns(cleaned_moments).drop("shrunk")


def center(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with its mean-centred values. A constant column becomes exactly 0."""
    means = df.agg(
        *(greatest(F.min(name), least(F.max(name), avg(name))) for name in columns)
    ).first()
    return df.withColumns(
        {
            name: col(name).cast("double") - lit(mean)
            for name, mean in zip(columns, means)
        }
    )


def bin_boundaries(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Estimate the boundaries that split each integer column into ``bins`` equal-frequency bins."""
    sketches_df = df.groupBy(sketch_merge_key()).agg(
        *(
            kll_sketch_agg_bigint(name, QUANTILE_SKETCH_SIZE).alias(name)
            for name in columns
        )
    )
    merged_df = (
        melt(sketches_df, columns)
        .filter(kll_sketch_get_n_bigint("value") > 0)
        .groupBy("slot")
        .agg(kll_merge_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    ranks = lit([i / bins for i in range(1, bins)])
    quantiles = posexplode(kll_sketch_get_quantile_bigint("sketch", ranks))
    boundaries_df = merged_df.select("slot", quantiles.alias("boundary_no", "boundary"))
    return map_indices_to_names(
        boundaries_df.withColumn("boundary_no", col("boundary_no") + 1), columns
    )


def distinct_counts(
    df: DataFrame, max_categories: int, column: str = VECTOR_COL
) -> DataFrame:
    """Estimate the distinct count of each slot and flag low-cardinality slots as categorical.

    The sketch keeps every 64-bit hash until it is full, so small counts and the flag are exact.
    """
    exploded_df = df.select(posexplode(column).alias("slot", "value"))
    sketches_df = exploded_df.groupBy("slot", sketch_merge_key()).agg(
        F.count("value").alias("n_values"),
        theta_sketch_agg(col("value") + 0.0, DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", DISTINCT_SKETCH_BITS))
    return sketches_df.groupBy("slot").agg(
        F.sum("n_values").alias("n_values"),
        estimate.alias("approx_distinct"),
        (estimate <= max_categories).alias("is_categorical"),
    )


def quality_report(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Count the rows, nulls, values not listed in ``encoding`` and exact distinct values per column."""
    null_string = lit(None).cast("string")
    null_long = lit(None).cast("long")
    value_structs, is_unlisted = [], lit(False)
    for slot, name in enumerate(encoding.columns):
        is_string = name in encoding.words
        string_value, numeric_value = (
            (col(name), null_long) if is_string else (null_string, col(name))
        )
        value_structs.append(
            struct(string_value.alias("word"), numeric_value.alias("number"))
        )
        if allowed_values := encoding.listed_values(name):
            value = col("word" if is_string else "number")
            is_unlisted |= (col("slot") == slot) & ~value.isin(*allowed_values)

    counts_df = (
        melt(df, value_structs).groupBy("slot", "value.word", "value.number").count()
    )
    # A count of zero for each column keeps it in the report when the table is empty.
    zero_counts_df = create_small_df(
        df.sparkSession,
        [(slot, 0) for slot in range(len(value_structs))],
        "slot int, count long",
    )
    is_null = isnull("word") & isnull("number")
    count = col("count")
    report_df = (
        counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(is_null, count).otherwise(0)).alias("n_null"),
            F.sum(when(is_unlisted, count).otherwise(0)).alias("n_unlisted"),
            count_if(~is_null).alias("n_distinct"),
        )
    )
    return map_indices_to_names(report_df, encoding.columns, into="column_name")
