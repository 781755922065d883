"""Streaming jobs that upsert prospect records, derive their features and score them."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from uptake.functions.features import Bounds
from uptake.insurance import RECIPE, UNLABELLED
from uptake.plans.model import ResponseModel, saved_versions
from uptake.sources.storage import exists, publishing, read_text, write_text
from uptake.sources.stored_tables import AppendTable, UpsertTable
from uptake.sources.tables import SCHEMAS
from uptake.streaming.runner import append_concurrently, start_stream


class CurrentProspects:
    """Maintains each customer's latest full record in ``table``, by source update time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self.table = UpsertTable(
            spark,
            f"{folder}/current",
            SCHEMAS["prospects"],
            ["id"],
            ["updated_at", "delivery_id"],
        )

    def start(
        self, prospects_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query. The table is the only state, as upserts ignore duplicate and stale rows."""
        return start_stream(
            prospects_df.filter(isnotnull("id")),
            f"{self._folder}/checkpoint",
            lambda batch_df, _: self.table.upsert(batch_df),
            every,
        )


class _DeliveryJob(ABC):
    """Processes each delivery once, routing valid rows to ``results`` and the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, columns: str) -> None:
        self._spark, self._folder = spark, folder
        results_schema = f"delivery_id long, id long, {columns}"
        quarantine_schema = f"{SCHEMAS['prospects']}, invalid_column string"
        self.results = AppendTable(
            spark, f"{folder}/results", results_schema, ["delivery_id"]
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", quarantine_schema, ["delivery_id"]
        )

    def start(
        self, prospects_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query. The two output tables are its only state and are used to deduplicate."""
        return start_stream(
            prospects_df, f"{self._folder}/checkpoint", self._write, every
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_column = UNLABELLED.first_unusable(UNLABELLED.columns).alias(
            "invalid_column"
        )
        encoded_df = UNLABELLED.encode(
            batch_df.select("*", invalid_column, struct("*").alias("delivered"))
        )
        flagged_df = encoded_df.withColumn(
            "invalid_column", coalesce("invalid_column", self._obstacle())
        )
        valid_df = flagged_df.filter(isnull("invalid_column")).drop("delivered")
        invalid_df = flagged_df.filter(isnotnull("invalid_column")).select(
            "delivered.*", "invalid_column"
        )
        new_valid_df = self.results.new_in(valid_df, "delivery_id", batch_id)
        new_invalid_df = self.quarantine.new_in(invalid_df, "delivery_id", batch_id)
        append_concurrently(
            {
                self.results: self._process(new_valid_df),
                self.quarantine: new_invalid_df,
            },
            batch_id,
        )

    def _obstacle(self) -> Column:
        """Return the name of the column that fails job-specific validation after encoding, or null."""
        return lit(None)

    @abstractmethod
    def _process(self, valid_df: DataFrame) -> DataFrame:
        """Transform valid, encoded deliveries into result rows."""


class ProspectPreparation(_DeliveryJob):
    """Derives features using the training bounds and flags out-of-range premiums.

    If a derived feature overflows bigint, the delivery is quarantined with that feature's name.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bounds: Mapping[str, Bounds]
    ) -> None:
        feature_schema = ", ".join(f"{name} long" for name in RECIPE.outputs)
        super().__init__(spark, folder, f"{feature_schema}, out_of_range boolean")
        self._bounds = bounds

    def _obstacle(self) -> Column:
        return RECIPE.first_overflowing(self._bounds)

    def _process(self, valid_df: DataFrame) -> DataFrame:
        is_in_range = col("annual_premium").between(*self._bounds["annual_premium"])
        return RECIPE.derive(
            valid_df.withColumn("out_of_range", ~is_in_range), self._bounds
        )


class ProspectScoring(_DeliveryJob):
    """Scores deliveries with a saved model.

    The job pins the latest model version on its first run and reuses it across restarts, so
    identical features get identical scores throughout the results table.
    """

    def __init__(self, spark: SparkSession, folder: str, model_folder: str) -> None:
        super().__init__(spark, folder, "score double, prediction double")
        if not exists(spark, f"{folder}/model_version"):
            with publishing(spark, folder, "model_version") as staging_path:
                write_text(
                    spark,
                    staging_path,
                    str(saved_versions(spark, model_folder).latest()),
                )
        version = int(read_text(spark, f"{folder}/model_version"))
        self._model = ResponseModel.load(spark, model_folder, version)

    def _process(self, valid_df: DataFrame) -> DataFrame:
        return self._model.score(valid_df)
