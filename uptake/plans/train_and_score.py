"""End-to-end job that trains on a labelled export and scores each record of an unlabelled one."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from uptake.execution import run_concurrently
from uptake.insurance import LABEL, LABELLED, RECIPE, SCORING_CSV, TRAINING_CSV
from uptake.operators.ordering import Order, add_row_numbers
from uptake.operators.preparation import Preparation
from uptake.plans.profile import build_profile
from uptake.plans.steps import JobOptions, land_export
from uptake.plans.training import TrainingSets, prepare_training
from uptake.sources.csv_lines import IngestResult
from uptake.sources.prediction_files import write_predictions
from uptake.sources.reports import write_report
from uptake.sources.storage import materialize, publish_table, scratch_space


def train_and_score(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    output: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Profile, preprocess, fit, tune, evaluate and score. Each input is scanned once.

    Returns ``line_no``, ``id`` and ``response`` for each well-formed scoring line, where ``id`` is
    the row number among those lines. Each run writes the following under ``output``:

    - ``predictions``: overwritten with the result files.
    - ``quarantine``: overwritten with the malformed lines from both inputs.
    - ``reports``: overwritten with the training profile, tuning candidates and holdout metrics.
    - ``model``: the tuned model is added as the latest version.
    """
    inputs = {
        "training": (training_path, TRAINING_CSV),
        "scoring": (scoring_path, SCORING_CSV),
    }
    with scratch_space(spark, "landing") as folder:
        ingest_tasks = [
            partial(land_export, spark, path, layout, f"{folder}/{name}", options)
            for name, (path, layout) in inputs.items()
        ]
        return _run_pipeline(
            spark, *run_concurrently(spark, ingest_tasks), output, options
        )


def _run_pipeline(
    spark: SparkSession,
    training: IngestResult,
    scoring: IngestResult,
    output: str,
    options: JobOptions,
) -> DataFrame:
    datasets, order, *_ = run_concurrently(
        spark,
        [
            lambda: _prepare(training.rows, options),
            lambda: Order.of(scoring.rows, "line_no"),
            lambda: write_report(
                build_profile(training.rows, LABELLED), output, "training_profile"
            ),
            lambda: _write_quarantine(output, training, scoring),
        ],
    )

    def get_scoring_preparation() -> Preparation:
        fitted = datasets.preparation
        return fitted.refit(scoring.rows) if options.refit_on_scoring else fitted

    with datasets.trainer(options.forest) as trainer:
        tasks = [trainer.baseline, trainer.tuned, get_scoring_preparation]
        baseline, tuned, preparation = run_concurrently(spark, tasks)

    scored_df = replace(tuned.model, preparation=preparation).score(scoring.rows)
    results_df, *_ = run_concurrently(
        spark,
        [
            lambda: _publish_predictions(
                scored_df, order, output, options.record_ending
            ),
            lambda: tuned.model.save(spark, f"{output}/model"),
            lambda: write_report(baseline.check_metrics, output, "baseline_metrics"),
            lambda: write_report(tuned.candidates, output, "tuning_candidates"),
            lambda: write_report(tuned.check_metrics, output, "tuned_metrics"),
        ],
    )
    return results_df


def _prepare(df: DataFrame, options: JobOptions) -> TrainingSets:
    return prepare_training(
        df, RECIPE, "line_no", LABEL, options.sampling, options.fit_on
    )


def _publish_predictions(
    scored_df: DataFrame, order: Order, output: str, line_terminator: str
) -> DataFrame:
    numbered_df = add_row_numbers(
        scored_df.select("line_no", "prediction"), order, id=[]
    )
    results_df = materialize(numbered_df, "predictions")
    write_predictions(results_df, output, line_terminator)
    return results_df.select("line_no", "id", col("prediction").alias("response"))


def _write_quarantine(
    output: str, training: IngestResult, scoring: IngestResult
) -> None:
    train_df = training.quarantine.withColumn("input_name", lit("training"))
    scoring_df = scoring.quarantine.withColumn("input_name", lit("scoring"))
    publish_table(
        train_df.unionByName(scoring_df, allowMissingColumns=True), output, "quarantine"
    )
