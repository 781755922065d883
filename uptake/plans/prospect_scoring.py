"""Train on policyholders in one job, and score prospects with the saved model in another."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from uptake.execution import run_concurrently
from uptake.insurance import LABEL, LABELLED, RECIPE, UNLABELLED
from uptake.operators.encoding import CLASSES
from uptake.operators.forest import ForestSettings
from uptake.operators.grouping import latest_per_key
from uptake.plans.model import ResponseModel
from uptake.plans.training import fit_model
from uptake.sources.storage import publish_table
from uptake.sources.stored_tables import UpsertTable


def train(
    policyholders_df: DataFrame,
    model_folder: str,
    settings: ForestSettings = ForestSettings(),
) -> ResponseModel:
    """Fit a model on all valid policyholders and save it as a new version in ``model_folder``."""
    model = fit_model(
        LABELLED.valid_rows(policyholders_df), RECIPE, "id", LABEL, settings
    )
    model.save(policyholders_df.sparkSession, model_folder)
    return model


def score(prospects_df: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Score each customer's latest valid record with the latest saved model, without refitting.

    Overwrites ``<output>/scores`` and ``<output>/quarantine``, and returns the scores.
    """
    spark = prospects_df.sparkSession
    scored_df = ResponseModel.load(spark, model_folder).score(
        get_latest_records(prospects_df)
    )
    results_df = scored_df.select("id", "delivery_id", "score", "prediction")
    tables = {"scores": results_df, "quarantine": UNLABELLED.invalid_rows(prospects_df)}
    run_concurrently(
        spark, [partial(publish_table, tables[name], output, name) for name in tables]
    )
    return spark.read.schema(results_df.schema).parquet(f"{output}/scores")


def get_latest_records(prospects_df: DataFrame) -> DataFrame:
    """Return the latest valid record, encoded, for each non-null customer ID."""
    valid_df = UNLABELLED.valid_rows(prospects_df).filter(isnotnull("id"))
    return latest_per_key(valid_df, ["id"], ["updated_at", "delivery_id"])


class CurrentPredictions:
    """A stored table of each customer's latest prediction per model."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "model_name string, id long, entry_id long, scored_at timestamp, prediction double"
        self._table = UpsertTable(
            spark,
            folder,
            schema,
            keys=["id", "model_name"],
            newest_by=["scored_at", "entry_id"],
        )

    def merge(self, log_df: DataFrame) -> None:
        """Upsert a batch of log entries. Batches may arrive out of order or be replayed."""
        self._table.upsert(
            log_df.filter(isnotnull("id") & col("prediction").isin(*CLASSES))
        )

    def read(self) -> DataFrame:
        """Return the latest prediction for each model and customer."""
        return self._table.read()
