"""Standalone prepare, train, evaluate and score steps, each with its own input and output paths.

An export is a CSV file, a folder of CSV files or a lines table. Every step that reads one
overwrites the ``quarantine`` table in its output folder with the export's malformed lines.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from uptake.execution import run_concurrently
from uptake.insurance import LABEL, RECIPE, SCORING_CSV, TRAINING_CSV
from uptake.operators import evaluation
from uptake.operators.forest import (
    ForestSettings,
    fit_forest,
    held_for_fitting,
    predict,
)
from uptake.operators.ordering import Order, add_row_numbers
from uptake.operators.sampling import Sampling
from uptake.plans.model import (
    ResponseModel,
    load_preparation,
    saved_versions,
    write_preparation,
)
from uptake.plans.training import prepare_training
from uptake.sources.csv_headers import ingest_by_header
from uptake.sources.csv_lines import (
    CsvLayout,
    IngestResult,
    ingest_files,
    require_well_formed,
)
from uptake.sources.prediction_files import LINE_TERMINATOR, write_predictions
from uptake.sources.reports import write_report
from uptake.sources.storage import publish_table, resolve_published_path, scratch_space


@dataclass(frozen=True)
class JobOptions:
    """Configuration for a run. Each step uses only the options relevant to it.

    ``fit_on`` is passed to ``prepare_training``. With ``refit_on_scoring``, the end-to-end job
    refits scaling bounds and category indices on the unlabelled input instead of reusing those
    from training. With ``strict``, a malformed line fails the job instead of being quarantined.
    With ``by_header``, each CSV file must start with a header that defines its column order.
    """

    sampling: Sampling = Sampling()
    forest: ForestSettings = ForestSettings()
    fit_on: Literal["training", "all"] = "training"
    refit_on_scoring: bool = False
    strict: bool = False
    by_header: bool = False
    record_ending: str = LINE_TERMINATOR


def land_export(
    spark: SparkSession, path: str, layout: CsvLayout, folder: str, options: JobOptions
) -> IngestResult:
    """Ingest an export into a new ``folder``, matching columns by position or by header."""
    if not options.by_header:
        return ingest_files(spark, path, layout, folder, options.strict)
    ingested, rejected_df = ingest_by_header(spark, path, layout, folder)
    if row := rejected_df.first():
        raise ValueError(
            f"{row.file_name} does not open with a header: {row.first_line:.200}"
        )
    return require_well_formed(ingested) if options.strict else ingested


def prepare(
    spark: SparkSession, labelled: str, output: str, options: JobOptions = JobOptions()
) -> None:
    """Save the training set, holdout set and fitted preprocessing as a version in ``output``."""
    versions = saved_versions(spark, output)
    with _open_export(spark, labelled, TRAINING_CSV, output, options) as df:
        datasets = prepare_training(
            df, RECIPE, "line_no", LABEL, options.sampling, options.fit_on
        )
        with versions.publishing(versions.next_number()) as staging_folder:
            write_preparation(spark, datasets.preparation, staging_folder)
            write_tasks = [
                lambda: datasets.training.write.parquet(f"{staging_folder}/training"),
                lambda: datasets.check.write.parquet(f"{staging_folder}/check"),
            ]
            run_concurrently(spark, write_tasks)


def train(
    spark: SparkSession,
    prepared_folder: str,
    model_folder: str,
    options: JobOptions = JobOptions(),
) -> None:
    """Fit a forest on the latest prepared data and save it with a ``check_metrics`` report."""
    versions = saved_versions(spark, prepared_folder)
    version = versions.latest()
    preparation = load_preparation(spark, prepared_folder, version)
    path = versions.path(version)
    train_df = spark.read.parquet(f"{path}/training")
    with held_for_fitting(
        train_df, "line_no", preparation.n_rows, options.forest
    ) as checkpoint_df:
        forest = fit_forest(checkpoint_df, options.forest)
    ResponseModel(preparation, forest).save(spark, model_folder)
    scored_df = predict(forest, spark.read.parquet(f"{path}/check"))
    write_report(evaluation.evaluate(scored_df), model_folder, "check_metrics")


def evaluate(
    spark: SparkSession,
    labelled: str,
    model_folder: str,
    output: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Evaluate the latest saved model on an export, write ``metrics`` and return ``scores``."""
    with _open_export(spark, labelled, TRAINING_CSV, output, options) as df:
        scores_df = _publish_scores(
            df.withColumnRenamed(LABEL, "label"), model_folder, output
        )
    write_report(evaluation.evaluate(scores_df), output, "metrics")
    return scores_df


def score(
    spark: SparkSession,
    unlabelled: str,
    model_folder: str,
    output: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Score an export with the latest saved model, write ``predictions`` and return ``scores``."""
    with _open_export(spark, unlabelled, SCORING_CSV, output, options) as df:
        scores_df = _publish_scores(df, model_folder, output)
    write_predictions(scores_df, output, options.record_ending)
    return scores_df


@contextmanager
def _open_export(
    spark: SparkSession, path: str, layout: CsvLayout, output: str, options: JobOptions
) -> Iterator[DataFrame]:
    """Yield an export's well-formed rows, which are readable only inside the ``with`` block."""
    with scratch_space(spark, "landing") as folder:
        ingested = land_export(spark, path, layout, f"{folder}/lines", options)
        publish_table(ingested.quarantine, output, "quarantine")
        yield ingested.rows


def _publish_scores(df: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Write each row's score and prediction, with its row number in line order as ``id``."""
    spark = df.sparkSession
    scored_df = ResponseModel.load(spark, model_folder).score(df)
    publish_table(
        add_row_numbers(scored_df, Order.of(df, "line_no"), id=[]), output, "scores"
    )
    return spark.read.parquet(resolve_published_path(spark, output, "scores"))
