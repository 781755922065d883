"""Ingest, validate and assign row numbers to the CSV exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from uptake.execution import run_concurrently
from uptake.functions.coding import coerce_integer
from uptake.insurance import CATEGORY_VALUES, LABELLED, SCORING_CSV, TRAINING_CSV
from uptake.operators.ordering import Order, add_row_numbers
from uptake.queries.inputs import LAYOUTS, export_lines, export_rows
from uptake.sources import csv_lines
from uptake.sources.storage import materialize


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse valid lines of both exports into integer columns; response is null for scoring rows."""
    tasks = [partial(export_rows, spark, data_dir, name, output) for name in LAYOUTS]
    tables = run_concurrently(spark, tasks)
    return _union_tables(dict(zip(LAYOUTS, tables))).select(
        "input_name", "line_no", *LABELLED.columns
    )


def validate_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from both exports and return each failure reason and column."""
    malformed_dfs = {
        name: csv_lines.malformed_lines(export_lines(spark, data_dir, name), layout)
        for name, layout in LAYOUTS.items()
    }
    quarantine_df = materialize(_union_tables(malformed_dfs), "quarantine")
    return quarantine_df.select(
        "input_name", "line_no", "file_name", "reason", "column_name"
    )


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header rows from the training export, including those repeated within a file."""
    return csv_lines.drop_header_rows(
        export_lines(spark, data_dir, "training"), TRAINING_CSV
    )


def drop_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split scoring records into string fields and drop the id, which must never be a feature."""
    fields_df = csv_lines.split_fields(
        export_lines(spark, data_dir, "scoring"), SCORING_CSV
    )
    return fields_df.drop("id", "file_name")


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate numeric training fields toward zero; unparseable values become null."""
    fields_df = csv_lines.split_fields(
        export_lines(spark, data_dir, "training"), TRAINING_CSV
    )
    numeric_cols = [name for name in LABELLED.columns if name not in CATEGORY_VALUES]
    return fields_df.select(
        "line_no", *(coerce_integer(col(name)).alias(name) for name in numeric_cols)
    )


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 1-based row numbers to scoring records, both globally and per file."""
    lines_df = export_lines(spark, data_dir, "scoring")
    records_df = csv_lines.drop_header_rows(lines_df, SCORING_CSV).select(
        "line_no", "file_name"
    )
    return add_row_numbers(
        records_df, Order.of(lines_df, "line_no"), id=[], file_position=["file_name"]
    )


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [df.withColumn("input_name", lit(name)) for name, df in tables.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
