"""Small human-readable reports with one row per column, model or fold."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from uptake.sources.storage import (
    resolve_published_path,
    publishing,
    read_text,
    write_text,
)

MAX_REPORT_ROWS = 10_000

logger = logging.getLogger(__name__)


def write_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Log a small DataFrame and write it to ``<output_dir>/reports/<name>.json``."""
    records = [row.asDict() for row in df.limit(MAX_REPORT_ROWS + 1).collect()]
    if len(records) > MAX_REPORT_ROWS:
        raise ValueError(
            f"the report {name} has over {MAX_REPORT_ROWS} rows; write it as a table"
        )
    for record in records:
        logger.info("%s: %s", name, json.dumps(record))
    with publishing(
        df.sparkSession, f"{output_dir}/reports", f"{name}.json"
    ) as staging:
        write_text(df.sparkSession, staging, json.dumps(records, indent=2))


def read_report(spark: SparkSession, output_dir: str, name: str) -> list[dict]:
    """Read the records most recently written by ``write_report``."""
    return json.loads(
        read_text(
            spark,
            resolve_published_path(spark, f"{output_dir}/reports", f"{name}.json"),
        )
    )
