"""Profile labelled data before training, in one batch or incrementally as export files arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    min_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from uptake.execution import create_small_df, ensure_parallelism
from uptake.functions.statistics import MOMENT_TOLERANCE, zero_below
from uptake.operators.columns import melt, map_indices_to_names
from uptake.operators.correlation import co_moments, sample_stddev, mixed_pearson
from uptake.operators.encoding import Encoding
from uptake.operators.ordering import Order, RunningAggregate, running_totals
from uptake.sources.csv_lines import (
    CsvLayout,
    classify_lines,
    list_files,
    assign_line_numbers,
    read_lines_with_offsets,
    write_by_status,
)
from uptake.sources.storage import scratch_space
from uptake.sources.stored_tables import AppendTable

_MOMENTS_SCHEMA = """
    file_name string, slot int, first_line_no long, last_line_no long, n_rows long, positives long,
    min_value long, max_value long, mean double, variance double, covariance double
"""


def build_profile(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return summary statistics per encoded column, with ``mixed_pearson`` in ``corr_<feature>``.

    The label gets summary statistics but no correlations. ``df`` must contain only valid rows.
    """
    columns = encoding.columns
    features = encoding.features
    ranges = ", ".join(
        f"struct(min(`{c}`) AS min_value, max(`{c}`) AS max_value)" for c in columns
    )
    moments_df = co_moments(df, columns, also=[expr(f"array({ranges}) AS ranges")])
    stats_df = moments_df.select(
        "slot_a",
        "n_rows",
        expr("ranges[slot_a].min_value AS min_value"),
        expr("ranges[slot_a].max_value AS max_value"),
        col("mean_a").alias("mean_value"),
        sample_stddev().alias("stddev_value"),
        "slot_b",
        when(col("slot_a") < len(features), mixed_pearson()).alias("r"),
    )
    corr_aggs = [
        f"max(r) FILTER (WHERE slot_b = {i}) AS `corr_{c}`"
        for i, c in enumerate(features)
    ]
    profile_df = stats_df.groupBy(*stats_df.columns[:-2]).agg(*map(expr, corr_aggs))
    return map_indices_to_names(profile_df, columns, "slot_a", "column_name")


class IncrementalProfile:
    """A profile of labelled exports, updated with each batch of files.

    Only a few mergeable moments are stored per file and feature, so no file needs to be reread.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: CsvLayout) -> None:
        self._spark, self._layout = spark, layout
        self._moments = AppendTable(spark, folder, _MOMENTS_SCHEMA)

    def add_folder(self, path: str) -> None:
        """Read only the new CSV files under ``path`` and append them after all profiled files."""
        stored = self._moments.read()
        file_rows = [(name,) for name in list_files(self._spark, path)]
        files_df = create_small_df(self._spark, file_rows, "file_name string")
        new_files_df = files_df.join(stored.filter("slot = 0"), "file_name", "anti")
        if new_files := [row.file_name for row in new_files_df.collect()]:
            last_line_no = stored.agg(F.max("last_line_no")).first()[0] or 0
            classified_df = classify_lines(
                ensure_parallelism(read_lines_with_offsets(self._spark, new_files)),
                self._layout,
            )
            with scratch_space(self._spark, "profile") as folder:
                stored = write_by_status(classified_df, f"{folder}/lines")
                self._add_classified(assign_line_numbers(stored, last_line_no + 1))

    def add(self, lines_df: DataFrame) -> None:
        """Add the files in a lines table, skipping those already profiled. Each must be complete."""
        self._add_classified(classify_lines(ensure_parallelism(lines_df), self._layout))

    def _add_classified(self, classified_df: DataFrame) -> None:
        encoding = self._layout.encoding
        moments_df = (
            melt(
                classified_df,
                encoding.features,
                keep=["file_name", "line_no", encoding.label],
            )
            .groupBy("file_name", "slot")
            .agg(
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
                count("value").alias("n_rows"),
                F.sum(encoding.label).alias("positives"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                avg("value").alias("mean"),
                var_pop("value").alias("variance"),
                covar_pop("value", encoding.label).alias("covariance"),
            )
        )
        new_moments_df = moments_df.join(
            self._moments.read(), ["file_name", "slot"], "anti"
        )
        self._moments.append(new_moments_df, batch=len(self._moments.batches()))

    def history(self) -> DataFrame:
        """Return each feature's cumulative profile of well-formed lines through each file.

        Files are ordered by their first line number. ``response_r`` is the feature's Pearson
        correlation with the label.
        """
        moments_df = self._moments.read().filter("n_rows > 0")
        # Centre on each feature's first-file mean so moments are additive and numerically stable.
        origins_df = moments_df.groupBy("slot").agg(
            min_by("mean", "first_line_no").alias("origin")
        )
        cumulative_df = running_totals(
            moments_df.join(broadcast(origins_df), "slot").withColumn(
                "shift", expr("mean - origin")
            ),
            Order.of(moments_df, "first_line_no"),
            n=_running_per_feature("n_rows"),
            p=_running_per_feature("positives"),
            low=_running_per_feature("min_value", F.min),
            high=_running_per_feature("max_value", F.max),
            total=_running_per_feature("n_rows * mean"),
            shifts=_running_per_feature("n_rows * shift"),
            squares=_running_per_feature("n_rows * (variance + shift * shift)"),
            products=_running_per_feature("n_rows * covariance + positives * shift"),
        )
        has_variance = expr("low < high")
        sum_sq = expr("squares - shifts * shifts / n")
        stddev = when(has_variance, sqrt(sum_sq / expr("n - 1"))).when(
            col("n") > 1, 0.0
        )
        denom = sqrt(sum_sq * expr("p / n * (n - p)"))
        correlation = when(
            has_variance, try_divide(expr("products - shifts * p / n"), denom)
        )
        profiles_df = cumulative_df.select(
            "file_name",
            "slot",
            col("n").alias("n_rows"),
            col("low").alias("min_value"),
            col("high").alias("max_value"),
            expr("total / n").alias("mean_value"),
            stddev.alias("stddev_value"),
            zero_below(correlation, MOMENT_TOLERANCE).alias("response_r"),
        )
        return map_indices_to_names(profiles_df, self._layout.encoding.features)


def _running_per_feature(
    expression: str, agg_func: Callable = F.sum
) -> RunningAggregate:
    return RunningAggregate(expr(expression), ["slot"], agg_func)
