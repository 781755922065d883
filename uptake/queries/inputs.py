"""Input loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from uptake.insurance import (
    LABEL,
    LABELLED,
    RECIPE,
    SCORING_CSV,
    TRAINING_CSV,
    UNLABELLED,
    VECTOR_WIDTH,
)
from uptake.operators.encoding import CLASSES
from uptake.operators.vectors import filter_complete_vectors
from uptake.plans.training import TrainingSets, prepare_training
from uptake.sources.csv_lines import ingest_lines, read_lines
from uptake.sources.storage import publish_table
from uptake.sources.tables import read_table, table_path

LAYOUTS = {"training": TRAINING_CSV, "scoring": SCORING_CSV}


def export_lines(spark: SparkSession, data_dir: str, input_name: str) -> DataFrame:
    """Read the raw lines of the ``training`` or ``scoring`` export."""
    return read_lines(spark, table_path(data_dir, f"{input_name}_lines"))


def export_rows(
    spark: SparkSession, data_dir: str, input_name: str, output: str | None = None
) -> DataFrame:
    """Parse an export's valid lines into integer columns.

    Malformed lines are quarantined in temporary storage and, if ``output`` is set, published to
    ``<output>/quarantine/<input_name>``.
    """
    ingested = ingest_lines(
        export_lines(spark, data_dir, input_name), LAYOUTS[input_name]
    )
    if output:
        publish_table(ingested.quarantine, f"{output}/quarantine", input_name)
    return ingested.rows


def prepare_export_training_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> TrainingSets:
    """Prepare the training export, fitting preprocessing on all rows before splitting."""
    df = export_rows(spark, data_dir, "training", output)
    return prepare_training(df, RECIPE, "line_no", LABEL, fit_on="all")


def labelled_policyholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policyholders whose response is 0 or 1, without validating their features."""
    return read_table(spark, data_dir, "policyholders").filter(
        col(LABEL).isin(*CLASSES)
    )


def valid_policyholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policyholders that are valid for training, with categorical columns encoded."""
    return LABELLED.valid_rows(read_table(spark, data_dir, "policyholders"))


def derived_policyholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid policyholders with the nine derived features."""
    return RECIPE.derive(valid_policyholders(spark, data_dir))


def valid_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prospects that are valid for scoring, with categorical columns encoded."""
    return UNLABELLED.valid_rows(read_table(spark, data_dir, "prospects"))


def valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid prospects by delivery. Rows with the same delivery_id are duplicates."""
    return valid_prospects(spark, data_dir).drop("updated_at").distinct()


def wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete feature vectors from the wide extract, regardless of label."""
    return filter_complete_vectors(
        read_table(spark, data_dir, "feature_vectors"), VECTOR_WIDTH
    )


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical model predictions for customers of past campaigns."""
    return read_table(spark, data_dir, "prediction_log")
