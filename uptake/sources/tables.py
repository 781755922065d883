"""Read the insurer's Parquet tables from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from uptake.insurance import CATEGORY_VALUES, FEATURES
from uptake.sources.csv_lines import LINES_SCHEMA

_FEATURES_SCHEMA = ", ".join(
    f"{n} {'string' if n in CATEGORY_VALUES else 'long'}" for n in FEATURES
)

SCHEMAS = {
    "training_lines": LINES_SCHEMA,
    "scoring_lines": LINES_SCHEMA,
    "policyholders": f"id long, {_FEATURES_SCHEMA}, response long",
    "prospects": f"delivery_id long, id long, {_FEATURES_SCHEMA}, updated_at timestamp",
    "prediction_log": (
        "entry_id long, model_name string, id long, region_code long, policy_sales_channel long, "
        "scored_at timestamp, score double, prediction double, label long"
    ),
    "offer_replies": "reply_id long, id long, replied_at timestamp, response long",
    "feature_vectors": "id long, label long, features array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files.

    A backlog is processed in micro-batches of ``bytes_per_batch`` (1 GiB per core by default), so
    a restart only reprocesses the batch that was in progress.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=bytes_per_batch
        or 2**30 * spark.sparkContext.defaultParallelism,
        # Spark would otherwise skip late-arriving files with timestamps over a week old.
        maxFileAge="36500d",
    )
    # The streaming file source rejects a single-file path but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
