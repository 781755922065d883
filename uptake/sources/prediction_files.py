"""Read and write prediction files: CSV with header ``id,Response`` and one record per prediction.

Large results span several files. Each has the header, and their names sort in record order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, when

from uptake.sources.storage import (
    exists,
    list_names,
    resolve_published_path,
    publishing,
)

PREDICTIONS_FOLDER = "predictions"
# The output format terminates each record with a bare carriage return.
LINE_TERMINATOR = "\r"

_RECORD_SCHEMA = "id long, response double"
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"
_DIGEST_MARKER = "~"
_NAME_INDEX_PATH = "_index/model_names"


def write_predictions(
    predictions: DataFrame, output_dir: str, line_sep: str = LINE_TERMINATOR
) -> None:
    """Write ``id`` and ``prediction`` sorted by id, replacing ``<output_dir>/predictions``."""
    with publishing(
        predictions.sparkSession, output_dir, PREDICTIONS_FOLDER
    ) as staging:
        records = _to_sorted_records(predictions.repartitionByRange("id"))
        records.write.csv(staging, header=True, lineSep=line_sep)


def read_predictions(
    spark: SparkSession, output_dir: str, line_sep: str = LINE_TERMINATOR
) -> DataFrame:
    """Read the output of ``write_predictions`` as ``id`` and ``response``."""
    folder = resolve_published_path(spark, output_dir, PREDICTIONS_FOLDER)
    return spark.read.csv(folder, _RECORD_SCHEMA, header=True, lineSep=line_sep)


def write_model_predictions(
    predictions: DataFrame, output_dir: str, line_sep: str = LINE_TERMINATOR
) -> None:
    """Like ``write_predictions``, with one ``model=<name>`` partition per ``model_name``.

    Each model's ids must increase across input partitions, which ``add_row_numbers`` can provide.
    A name that is unsafe as a folder name is replaced by its digest and recorded in an index.
    """
    spark = predictions.sparkSession
    name = col("model_name")
    digest = concat(lit(_DIGEST_MARKER), sha2(name, 256))
    keyed_df = predictions.withColumn(
        "model", when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(digest)
    )
    with publishing(spark, output_dir, PREDICTIONS_FOLDER) as staging:
        writer = _to_sorted_records(keyed_df, "model").write.partitionBy("model")
        writer.csv(staging, header=True, lineSep=line_sep)
        if any(_DIGEST_MARKER in folder for folder in list_names(spark, staging)):
            keyed_df.select("model", "model_name").distinct().write.parquet(
                f"{staging}/{_NAME_INDEX_PATH}"
            )


def read_model_predictions(
    spark: SparkSession, output_dir: str, line_sep: str = LINE_TERMINATOR
) -> DataFrame:
    """Read the output of ``write_model_predictions`` as ``model_name``, ``id`` and ``response``."""
    folder = resolve_published_path(spark, output_dir, PREDICTIONS_FOLDER)
    records = spark.read.csv(
        folder, f"{_RECORD_SCHEMA}, model string", header=True, lineSep=line_sep
    )
    if not exists(spark, f"{folder}/{_NAME_INDEX_PATH}"):
        return records.select(col("model").alias("model_name"), "id", "response")
    name_index = spark.read.parquet(f"{folder}/{_NAME_INDEX_PATH}")
    return records.join(name_index, "model").select("model_name", "id", "response")


def _to_sorted_records(predictions: DataFrame, *partition_cols: str) -> DataFrame:
    response = (col("prediction") == 1).cast("double").alias("Response")
    return predictions.select(*partition_cols, "id", response).sortWithinPartitions(
        *partition_cols, "id"
    )
