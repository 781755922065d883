"""Train, tune, compare and apply the response models.

Reports, models and quarantined rows are written to ``output``, a temporary folder by default.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from uptake.execution import broadcast_if_small, run_concurrently
from uptake.insurance import LABEL, RECIPE, VECTOR_WIDTH
from uptake.operators.decision_tree import fit_decision_tree
from uptake.operators.encoding import CLASSES
from uptake.operators.evaluation import evaluate
from uptake.operators.forest import predict
from uptake.operators.ordering import Order, RunningAggregate, running_totals
from uptake.operators.preparation import FeatureSpec
from uptake.operators.vectors import slot_names, unpack_vector
from uptake.plans import experiments, prospect_scoring, steps
from uptake.plans import train_and_score as whole_job
from uptake.plans.training import TrainingResult, fit_model, prepare_training
from uptake.queries.inputs import (
    derived_policyholders,
    export_lines,
    prepare_export_training_sets,
    valid_policyholders,
    wide_vectors,
)
from uptake.sources.reports import write_report
from uptake.sources.storage import create_temp_folder
from uptake.sources.tables import read_table, table_path


def train_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end job: tune a random forest and score every valid scoring line.

    The exports are prepared as in the queries ``prepare_training`` and ``prepare_scoring``.
    """
    return whole_job.train_and_score(
        spark,
        table_path(data_dir, "training_lines"),
        table_path(data_dir, "scoring_lines"),
        output or create_temp_folder(spark, "job"),
        steps.JobOptions(fit_on="all", refit_on_scoring=True),
    )


def forest_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the baseline forest, report its test metrics, and score every labelled line."""
    datasets = prepare_export_training_sets(spark, data_dir, output)
    with datasets.trainer() as trainer:
        baseline = trainer.baseline()
    write_report(
        baseline.check_metrics,
        output or create_temp_folder(spark, "fit"),
        "baseline_metrics",
    )
    scores_df = predict(baseline.model.forest, datasets.rows)
    return scores_df.select("line_no", "label", "side", "score", "prediction")


def forest_tune(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the bin count and return the validation metrics for each candidate.

    The best model is refitted and saved along with a report of its test metrics.
    """
    tuned, output = _train_tuned_model(
        spark, data_dir, output
    ), output or create_temp_folder(spark, "tuning")
    write_tasks = [
        lambda: tuned.model.save(spark, f"{output}/model"),
        lambda: write_report(tuned.check_metrics, output, "tuned_metrics"),
    ]
    run_concurrently(spark, write_tasks)
    return tuned.candidates


def export_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tuned forest as a table of nodes for auditing or external scoring."""
    return _train_tuned_model(spark, data_dir).model.export(spark)


def forest_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model, then load it to score each prospect's latest record."""
    output = output or create_temp_folder(spark, "scoring")
    prospect_scoring.train(
        read_table(spark, data_dir, "policyholders"), f"{output}/model"
    )
    prospects_df = read_table(spark, data_dir, "prospects")
    return prospect_scoring.score(prospects_df, f"{output}/model", output)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions to each prospect's score, to explain predictions to staff."""
    model = fit_model(valid_policyholders(spark, data_dir), RECIPE, "id", LABEL)
    prospects_df = prospect_scoring.get_latest_records(
        read_table(spark, data_dir, "prospects")
    )
    effect_cols = [f"{name}_effect" for name in RECIPE.outputs]
    return model.explain(prospects_df).select(
        "id", "delivery_id", "score", "base_score", *effect_cols
    )


def apply_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the earlier labelled files, then score the latest 30% and the unlabelled export.

    Each step runs independently and shares state only through saved artifacts.
    """
    lines_df = export_lines(spark, data_dir, "training")
    splits_dir = create_temp_folder(spark, "exports")
    files_df = lines_df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    ranked_df = running_totals(
        files_df, Order.of(lines_df, "line_no"), place=RunningAggregate(lit(1))
    )
    latest_files_df = ranked_df.filter(
        "place_total - place < 3 * place_total div 10"
    ).select("file_name")
    holdout_files_df = broadcast_if_small(latest_files_df)
    for name, join_type in (("earlier", "anti"), ("held_back", "semi")):
        lines_df.join(holdout_files_df, "file_name", join_type).write.parquet(
            table_path(splits_dir, name)
        )

    output, options = output or create_temp_folder(spark, "steps"), steps.JobOptions(
        fit_on="all"
    )
    steps.prepare(
        spark, table_path(splits_dir, "earlier"), f"{output}/prepared", options
    )
    steps.train(spark, f"{output}/prepared", f"{output}/model", options)

    def run_step(step: Callable, path: str, input_name: str) -> DataFrame:
        scores_df = step(spark, path, f"{output}/model", f"{output}/{input_name}")
        return scores_df.withColumn("input_name", lit(input_name))

    tasks = [
        lambda: run_step(
            steps.evaluate, table_path(splits_dir, "held_back"), "held_back"
        ),
        lambda: run_step(steps.score, table_path(data_dir, "scoring_lines"), "scoring"),
    ]
    combined_df = DataFrame.unionByName(
        *run_concurrently(spark, tasks), allowMissingColumns=True
    )
    return combined_df.select(
        "input_name", "line_no", "file_name", "id", "label", "score", "prediction"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on all derived features; return their importances and chi-square statistics."""
    df = valid_policyholders(spark, data_dir)
    return fit_model(df, RECIPE, "id", LABEL, max_p_value=None).feature_importances(
        spark
    )


def forest_cross_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report 5-fold cross-validation metrics; return out-of-fold scores for valid policyholders."""
    scores_df = experiments.cross_validate(
        valid_policyholders(spark, data_dir), RECIPE, "id", LABEL
    )
    metrics_df = evaluate(scores_df, ["fold_no"])
    write_report(
        metrics_df, output or create_temp_folder(spark, "folds"), "fold_metrics"
    )
    return scores_df


def forest_wide_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the labelled wide vectors, report test metrics, and score all vectors."""
    df = unpack_vector(wide_vectors(spark, data_dir), VECTOR_WIDTH)
    is_labelled = col("label").isin(*CLASSES)
    passthrough_spec = FeatureSpec(slot_names(VECTOR_WIDTH))
    datasets = prepare_training(df.filter(is_labelled), passthrough_spec, "id", "label")
    with datasets.trainer() as trainer:
        baseline = trainer.baseline()
    write_report(
        baseline.check_metrics,
        output or create_temp_folder(spark, "wide"),
        "wide_metrics",
    )
    split_col = (
        when(is_labelled, datasets.sampling.side("id"))
        .otherwise("unlabelled")
        .alias("side")
    )
    return baseline.model.score(df).select(
        "id", "label", split_col, "score", "prediction"
    )


def compare_imbalance_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effects of class weighting and oversampling on forest performance."""
    df = valid_policyholders(spark, data_dir)
    return experiments.compare_imbalance_handling(df, RECIPE, "id", LABEL)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effects of feature derivation, selection and projection on forest performance."""
    df = valid_policyholders(spark, data_dir)
    return experiments.compare_feature_sets(df, RECIPE, "id", LABEL)


def grow_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact decision tree on all valid policyholders to help interpret the forest."""
    return fit_decision_tree(
        derived_policyholders(spark, data_dir), RECIPE.outputs, LABEL
    )


def _train_tuned_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> TrainingResult:
    with prepare_export_training_sets(spark, data_dir, output).trainer() as trainer:
        return trainer.tuned()
