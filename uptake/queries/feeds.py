"""Run each streaming job on all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from uptake.insurance import FEATURES, RECIPE, SCORING_CSV, TRAINING_CSV
from uptake.plans import prospect_scoring
from uptake.queries.inputs import valid_policyholders
from uptake.sources.storage import create_temp_folder
from uptake.sources.tables import read_table, stream_table
from uptake.streaming.feedback import ReplyMatching
from uptake.streaming.ingestion import LineIngestion
from uptake.streaming.monitoring import DailyProfile, RollingMetrics
from uptake.streaming.prospects import (
    CurrentProspects,
    ProspectPreparation,
    ProspectScoring,
)
from uptake.streaming.retraining import LineScoring, Retraining
from uptake.streaming.selection import RunningSelection


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the scoring lines and count header, accepted and rejected lines per file."""
    job = LineIngestion(spark, create_temp_folder(spark, "ingestion"), SCORING_CSV)
    job.start(stream_table(spark, data_dir, "scoring_lines")).awaitTermination()
    return job.tally("annual_premium").withColumnRenamed("total", "premium_sum")


def stream_prepare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for each valid delivery using premium bounds fitted on policyholders."""
    bounds = RECIPE.fit_bounds(valid_policyholders(spark, data_dir))
    job = ProspectPreparation(spark, create_temp_folder(spark, "prepared"), bounds)
    job.start(stream_table(spark, data_dir, "prospects")).awaitTermination()
    return job.results.read()


def stream_score_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to score each valid delivery in the stream."""
    folder = create_temp_folder(spark, "scores")
    prospect_scoring.train(
        read_table(spark, data_dir, "policyholders"), f"{folder}/model"
    )
    job = ProspectScoring(spark, folder, f"{folder}/model")
    job.start(stream_table(spark, data_dir, "prospects")).awaitTermination()
    return job.results.read()


def stream_upsert_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per prospect, handling updates, duplicates and late data."""
    job = CurrentProspects(spark, create_temp_folder(spark, "prospects"))
    job.start(stream_table(spark, data_dir, "prospects")).awaitTermination()
    return job.table.read().select("id", "delivery_id", *FEATURES, "updated_at")


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summary statistics per feature to detect drift in the scoring input."""
    job = DailyProfile(spark, create_temp_folder(spark, "daily"))
    job.start(stream_table(spark, data_dir, "prospects")).awaitTermination()
    return job.read()


def stream_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics over a 7-day sliding window to detect degradation."""
    job = RollingMetrics(spark, create_temp_folder(spark, "rolling"))
    job.start(stream_table(spark, data_dir, "prediction_log")).awaitTermination()
    return job.read()


def stream_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square feature selection over all labelled lines received so far."""
    job = RunningSelection(
        spark, create_temp_folder(spark, "selection"), TRAINING_CSV, RECIPE
    )
    job.start(stream_table(spark, data_dir, "training_lines")).awaitTermination()
    return job.table.read()


def stream_match_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to replies from the following 30 days to provide live feedback."""
    job = ReplyMatching(spark, create_temp_folder(spark, "feedback"))
    predictions_df = stream_table(spark, data_dir, "prediction_log")
    job.start(
        predictions_df, stream_table(spark, data_dir, "offer_replies")
    ).awaitTermination()
    return job.matches.read()


def stream_retrain_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the labelled lines, then score the unlabelled lines with the selected model."""
    folder = create_temp_folder(spark, "retraining")
    retraining_job = Retraining(spark, f"{folder}/training")
    retraining_job.start(
        stream_table(spark, data_dir, "training_lines")
    ).awaitTermination()
    scoring_job = LineScoring(spark, f"{folder}/scoring", retraining_job.model_folder)
    scoring_job.start(stream_table(spark, data_dir, "scoring_lines")).awaitTermination()
    return scoring_job.scores.read()
