"""Incrementally update statistics for monitoring data drift and model degradation."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub, explode, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from uptake.execution import cached, run_concurrently
from uptake.functions.metrics import CONFUSION_CELLS
from uptake.functions.statistics import merge_summaries
from uptake.functions.timestamps import utc_date
from uptake.insurance import FEATURES, UNLABELLED
from uptake.operators.evaluation import (
    RATIO_METRICS,
    confusion_counts,
    filter_valid_predictions,
    with_metrics,
)
from uptake.operators.summary import describe
from uptake.sources.stored_tables import AppendTable, UpsertTable
from uptake.streaming.runner import start_stream


class _Monitor(ABC):
    """Base class that deduplicates and aggregates each micro-batch, then upserts the result.

    Streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. Instead, each
    batch is deduplicated before the shuffle, and the processed keys are stored in Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key_col: str,
        group_cols: Sequence[str],
        schema: str,
    ) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._row_key = key_col
        self._groups = group_cols
        self._counted = AppendTable(
            spark, f"{folder}/counted", f"{key_col} long", [key_col]
        )
        self._figures = UpsertTable(
            spark,
            f"{folder}/figures",
            f"{schema}, batch long",
            group_cols,
            newest_by=["batch"],
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query that updates the statistics."""
        return start_stream(
            self._usable(stream_df), self._checkpoint, self._write, every
        )

    def read(self) -> DataFrame:
        """Return the stored statistics as of the last completed batch."""
        return self._figures.read().drop("batch")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._counted.new_in(batch_df, self._row_key, batch_id)) as new_df:
            writes = [
                lambda: self._counted.append(new_df, batch_id),
                lambda: self._merge(new_df, batch_id),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def _merge(self, new_df: DataFrame, batch_id: int) -> None:
        batch_stats_df = self._summarise(new_df).withColumn("batch", lit(batch_id))
        combined_df = self._figures.read().unionByName(
            batch_stats_df, allowMissingColumns=True
        )
        times_added = count_if(col("batch") == batch_id).alias("times_added")
        merged_df = combined_df.groupBy(*self._groups).agg(*self._merges(), times_added)
        # Skip groups that have no new rows or already merged this batch before a restart.
        updates_df = merged_df.filter("times_added = 1").withColumn(
            "batch", lit(batch_id)
        )
        self._figures.upsert(self._finish(updates_df))

    @abstractmethod
    def _usable(self, stream_df: DataFrame) -> DataFrame:
        """Filter to valid rows and select the deduplication key and the columns to aggregate."""

    @abstractmethod
    def _summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate the input to one row per group."""

    @abstractmethod
    def _merges(self) -> list[Column]:
        """Return the aggregate expressions that merge a group's stored and new statistics."""

    def _finish(self, merged_df: DataFrame) -> DataFrame:
        """Add any metrics derived from the merged aggregates."""
        return merged_df


class DailyProfile(_Monitor):
    """Summarises the features of valid prospects per UTC day of ``updated_at``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = """
            event_day date, feature string, n_deliveries long,
            min_value long, max_value long, mean_value double, stddev_value double
        """
        super().__init__(spark, folder, "delivery_id", ["event_day", "feature"], schema)

    def _usable(self, stream_df: DataFrame) -> DataFrame:
        valid_df = UNLABELLED.valid_rows(stream_df).filter(isnotnull("updated_at"))
        return valid_df.select(
            "delivery_id", utc_date("updated_at").alias("event_day"), *FEATURES
        )

    def _summarise(self, df: DataFrame) -> DataFrame:
        return describe(df, FEATURES, ["event_day"]).withColumnRenamed(
            "n_values", "n_deliveries"
        )

    def _merges(self) -> list[Column]:
        return merge_summaries("n_deliveries")


class RollingMetrics(_Monitor):
    """Evaluates each model in the prediction log over sliding windows starting each UTC midnight."""

    def __init__(self, spark: SparkSession, folder: str, days: int = 7) -> None:
        schema = """
            model_name string, window_start date, tp long, fp long, fn long, tn long,
            pos_precision double, pos_recall double, roc_auc double
        """
        super().__init__(
            spark, folder, "entry_id", ["model_name", "window_start"], schema
        )
        self._days = days

    def _usable(self, stream_df: DataFrame) -> DataFrame:
        day = utc_date("scored_at").alias("day")
        return filter_valid_predictions(stream_df).select(
            "entry_id", "model_name", day, "label", "prediction"
        )

    def _summarise(self, df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("days_in", explode(lit(list(range(self._days)))))
        window_start = date_sub("day", col("days_in")).alias("window_start")
        return confusion_counts(exploded_df, ["model_name", window_start])

    def _merges(self) -> list[Column]:
        return [F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]

    def _finish(self, merged_df: DataFrame) -> DataFrame:
        return with_metrics(merged_df, RATIO_METRICS)
