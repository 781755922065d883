"""Ingest CSV lines as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from uptake.execution import cached, ensure_parallelism
from uptake.sources.csv_lines import (
    ACCEPTED,
    HEADER,
    LINES_SCHEMA,
    QUARANTINED,
    CsvLayout,
    classify_lines,
    split_by_status,
)
from uptake.sources.stored_tables import AppendTable
from uptake.streaming.runner import append_concurrently, start_stream


class LineIngestion:
    """Appends valid lines to ``accepted`` as integers, and malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, layout: CsvLayout) -> None:
        self._spark = spark
        self._folder = folder
        self._layout = layout
        location_ddl = "line_no long, file_name string"
        data_ddl = ", ".join(f"{name} long" for name in layout.encoding.columns)
        error_ddl = "reason string, column_name string"
        self.accepted = AppendTable(
            spark, f"{folder}/accepted", f"{location_ddl}, {data_ddl}"
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{LINES_SCHEMA}, {error_ddl}"
        )
        self._headers = AppendTable(spark, f"{folder}/headers", location_ddl)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query. For headers, only the location is stored, for ``tally``."""
        return start_stream(lines, f"{self._folder}/checkpoint", self._write, every)

    def tally(self, sum_col: str) -> DataFrame:
        """Count each file's lines by status, and sum ``sum_col`` of accepted rows as ``total``."""
        statuses = self.accepted.read().select(
            "file_name", sum_col, lit(ACCEPTED).alias("status")
        )
        for status, table in ((QUARANTINED, self.quarantine), (HEADER, self._headers)):
            statuses = statuses.union(
                table.read().select("file_name", lit(0), lit(status))
            )
        return statuses.groupBy("file_name").agg(
            count("*").alias("n_lines"),
            count_if(col("status") == HEADER).alias("n_headers"),
            count_if(col("status") == ACCEPTED).alias("n_accepted"),
            count_if(col("status") == QUARANTINED).alias("n_rejected"),
            F.sum(sum_col).alias("total"),
        )

    def _write(self, lines: DataFrame, batch_id: int) -> None:
        classified = classify_lines(ensure_parallelism(lines), self._layout)
        accepted, malformed = split_by_status(classified, self._layout)
        headers = classified.filter(col("status") == HEADER)
        outputs = {
            self.accepted: accepted,
            self.quarantine: malformed,
            self._headers: headers,
        }
        with cached(classified):
            append_concurrently(outputs, batch_id)
