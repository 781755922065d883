"""Read CSV files with columns in any order, mapping them by each file's header."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from uptake.execution import broadcast_if_small, ensure_parallelism
from uptake.sources.csv_lines import (
    CsvLayout,
    IngestResult,
    classify_lines,
    assign_line_numbers,
    read_lines_with_offsets,
    split_by_status,
    write_by_status,
)
from uptake.sources.storage import materialize


class HeaderIngestResult(NamedTuple):
    """The ingested lines, plus the ``file_name`` and ``first_line`` of each rejected file."""

    landed: IngestResult
    refused: DataFrame


def ingest_by_header(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    output_dir: str | None = None,
    part_depth: int = 0,
) -> HeaderIngestResult:
    """Ingest files like ``ingest_files``, recording each file's header in ``column_order``.

    A file is accepted if its header, ignoring any byte-order mark, has exactly the layout's column
    names. Quarantined lines keep their raw text. A large file may be stored as a directory of part
    files whose paths sort in order; ``part_depth`` is then their depth below that directory.
    """

    def read_lines(first_splits_only: bool = False) -> DataFrame:
        lines = read_lines_with_offsets(spark, [path], first_splits_only)
        logical_file_name = regexp_replace(
            "file_name", f"(?:/[^/]*){{{part_depth}}}$", ""
        )
        logical_file_cols = {
            "start": struct("file_name", "start"),
            "file_name": logical_file_name,
        }
        return lines.withColumns(logical_file_cols) if part_depth else lines

    first_line = F.min(struct("start", "serial", "line_text"))["line_text"].alias(
        "first_line"
    )
    headers = materialize(
        read_lines(True).groupBy("file_name").agg(first_line), "headers"
    )
    expected_names = layout.header.split(",")
    actual_names = split("first_line", ",")
    is_valid_header = sort_array(actual_names) == lit(sorted(expected_names))
    column_mappings = headers.filter(is_valid_header).select(
        "file_name",
        col("first_line").alias("column_order"),
        array(
            *(array_position(actual_names, name) - 1 for name in expected_names)
        ).alias("places"),
    )

    text = col("line_text")
    fields = col("fields")
    raw_text = col("as_read")
    tokenized = ensure_parallelism(read_lines()).withColumns(
        {"as_read": text, "fields": split(text, ",")}
    )
    reordered_text = concat_ws(
        ",", *(fields[col("places")[i]] for i in range(len(expected_names)))
    )
    reordered = tokenized.join(
        broadcast_if_small(column_mappings), "file_name"
    ).withColumn(
        "line_text",
        when(size(fields) == len(expected_names), reordered_text).otherwise(raw_text),
    )
    classified = classify_lines(reordered.drop("fields", "places"), layout)
    restored = classified.withColumn("line_text", when(text.isNotNull(), raw_text))
    stored = write_by_status(restored.drop("as_read"), output_dir)
    return HeaderIngestResult(
        split_by_status(assign_line_numbers(stored), layout),
        headers.filter(~is_valid_header),
    )
