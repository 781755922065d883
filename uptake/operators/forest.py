"""Fit, tune and apply class-weighted random forests with MLlib.

Training data must have the columns ``label``, ``features`` and ``weight``.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from uptake.execution import cached, run_concurrently, create_small_df, storage_memory
from uptake.functions.metrics import balanced_accuracy, confusion_aggregates
from uptake.functions.randomness import DEFAULT_SEED
from uptake.operators.fit_input import validate_fit_input, select_fit_input
from uptake.operators.vectors import VECTOR_COL
from uptake.sources.storage import checkpointed

Forest = RandomForestClassificationModel

# Number of extra partitions for a table with exactly ``task_rows`` rows.
EXTRA_TASKS = 14
# Limits on the number of concurrent fits and on their combined rows per core.
MAX_FITS_AT_ONCE, MAX_ROWS_PER_CORE = 6, 5_000_000
# Fraction of executor storage memory that concurrent fits may use in total.
MAX_MEMORY_SHARE = 2 / 3


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest that splits on Gini impurity.

    MLlib samples per partition, so ``task_rows``, the maximum rows per partition, affects the
    fitted model just as ``seed`` does. Cluster and session configuration do not.
    """

    trees: int = 20
    depth: int = 5
    bins: int = 25
    seed: int = DEFAULT_SEED
    task_rows: int = 1_000_000

    def n_tasks(self, n_rows: int) -> int:
        """Return the number of partitions for ``n_rows`` rows.

        Partition size grows smoothly toward ``task_rows``, so small tables still get several.
        """
        base_partitions = n_rows / self.task_rows
        return math.ceil(base_partitions + EXTRA_TASKS * math.sqrt(base_partitions))

    def row_bytes(self, n_features: int) -> int:
        """Estimate cached bytes per row: four objects, a bin per feature and a count per tree."""
        return 112 + 4 * (n_features + self.trees)


class TuningResult(NamedTuple):
    """The validation metrics of each candidate, and the settings of the best one."""

    candidates: DataFrame
    best: ForestSettings


def require_non_empty(n_rows: int) -> None:
    """Raise ``ValueError`` if there are no training rows."""
    if not n_rows:
        raise ValueError("there are no usable labelled rows to train on")


def held_for_fitting(
    df: DataFrame,
    key: str,
    n_rows: int,
    settings: ForestSettings = ForestSettings(),
    columns: Sequence[str | Column] = ("*",),
) -> AbstractContextManager[DataFrame]:
    """Repartition about ``n_rows`` rows by key, sort, and checkpoint them for a ``with`` block.

    A fit scans its input once per tree level, so balanced partitions are worth the shuffle. MLlib
    samples by row position, so sorting within partitions makes the forest reproducible. Caching is
    not enough: Spark treats a sample of shuffled rows as indeterminate, and aborts the fit if an
    executor is lost.

    Only ``columns`` are checkpointed. They are computed last, so vectors are never shuffled.
    """
    require_non_empty(n_rows)
    sorted_df = df.repartition(settings.n_tasks(n_rows), key).sortWithinPartitions(key)
    return checkpointed(sorted_df.select(*columns))


@contextmanager
def shared_by_fits(held: DataFrame, vector: str = VECTOR_COL) -> Iterator[DataFrame]:
    """Validate checkpointed rows once and cache them on disk for all fits in a ``with`` block.

    Each fit reads its input three times, and would otherwise decode it and validate every vector
    element each time. The cache preserves partitioning and row order, and leaves executor memory
    free for MLlib's binned rows.
    """
    with cached(
        validate_fit_input(held, vector), StorageLevel.DISK_ONLY
    ) as validated_df:
        validated_df.count()
        # This fallback cache is materialised only if a query cannot use the validated one.
        with cached(held, StorageLevel.DISK_ONLY):
            yield held


def max_concurrent_fits(spark: SparkSession, n_rows: int, row_bytes: int) -> int:
    """Return the concurrency limit for fits that each cache about ``n_rows`` rows of ``row_bytes``.

    A single fit leaves cores idle at the end of every stage. Concurrency is capped so that fits do
    not evict each other's binned rows from executor memory.
    """
    core_row_limit = MAX_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    memory_row_limit = int(MAX_MEMORY_SHARE * storage_memory(spark) / row_bytes)
    return max(
        1,
        min(MAX_FITS_AT_ONCE, min(core_row_limit, memory_row_limit) // max(1, n_rows)),
    )


def run_fits(
    spark: SparkSession, fit_fns: Sequence[Callable], n_rows: int, row_bytes: int
) -> list:
    """Run up to ``max_concurrent_fits`` fits at a time and return their results in order."""
    return run_concurrently(
        spark, fit_fns, max_concurrent_fits(spark, n_rows, row_bytes)
    )


def fit_forest(
    train_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    vector: str = VECTOR_COL,
) -> Forest:
    """Fit a random forest on the given vector column."""
    classifier = RandomForestClassifier(
        featuresCol=vector,
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        impurity="gini",
        seed=settings.seed,
    )
    return classifier.fit(select_fit_input(train_df, vector))


def predict(model: Forest, df: DataFrame) -> DataFrame:
    """Add ``score``, the probability of class 1, and ``prediction``, which is 1.0 above 0.5."""
    disabled_outputs = {model.rawPredictionCol: "", model.predictionCol: ""}
    probability_df = model.transform(
        df, {model.probabilityCol: "_chances", **disabled_outputs}
    )
    scored_df = probability_df.withColumn("score", vector_to_array("_chances")[1]).drop(
        "_chances"
    )
    return scored_df.withColumn("prediction", (col("score") > 0.5).cast("double"))


def compare_forests(
    models: Mapping[str | int, Forest], df: DataFrame, model_col: str
) -> DataFrame:
    """Compute confusion counts for several forests on the same labelled data in one pass."""
    count_structs = []
    for i, (name, model) in enumerate(models.items()):
        disabled_outputs = {model.rawPredictionCol: "", model.probabilityCol: ""}
        df = model.transform(
            df, {model.predictionCol: f"_prediction_{i}", **disabled_outputs}
        )
        count_aggs = confusion_aggregates("label", f"_prediction_{i}")
        count_structs.append(struct(lit(name).alias(model_col), *count_aggs))
    return df.agg(array(*count_structs).alias("_boards")).select(inline("_boards"))


def bin_candidates(centre: int) -> list[int]:
    """Return bin counts from ``centre - 5`` to ``centre + 4`` that meet a tree's minimum of 2."""
    return [bins for bins in range(centre - 5, centre + 5) if bins >= 2]


def tune_bins(
    fit_fn: Callable[[ForestSettings], Forest],
    validation_df: DataFrame,
    candidates: Sequence[int],
    settings: ForestSettings = ForestSettings(),
) -> TuningResult:
    """Fit a forest per bin count and pick the best by balanced accuracy; ties go to fewer bins.

    ``fit_fn`` is called concurrently for all candidates and may block to limit concurrency. The
    fitted models are then evaluated in a single pass over the validation data.
    """
    spark = validation_df.sparkSession
    models = run_concurrently(
        spark, [partial(fit_fn, replace(settings, bins=n)) for n in candidates]
    )
    results = compare_forests(
        dict(zip(candidates, models)), validation_df, "max_bins"
    ).collect()
    counts = {row.max_bins: row for row in results}
    best_bins = max(
        candidates, key=lambda bins: (exact_balanced_accuracy(counts[bins]), -bins)
    )
    results_df = create_small_df(
        spark, results, "max_bins int, tp long, fp long, fn long, tn long"
    )
    summary_cols = {
        "balanced_accuracy": balanced_accuracy(),
        "is_best": col("max_bins") == best_bins,
    }
    return TuningResult(
        results_df.withColumns(summary_cols), replace(settings, bins=best_bins)
    )


def exact_balanced_accuracy(counts: Row) -> Fraction:
    """Return balanced accuracy as an exact fraction for ranking, or -1 if a class is missing."""
    positives = counts.tp + counts.fn
    negatives = counts.tn + counts.fp
    if not positives or not negatives:
        return Fraction(-1)
    return (Fraction(counts.tp, positives) + Fraction(counts.tn, negatives)) / 2
