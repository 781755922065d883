"""Read CSV exports line by line, so each malformed line can be reported with its location and text.

The exports have no quoting or escaping: a line is split at every comma. The operators work on a
batch or streaming *lines* DataFrame with the columns of ``LINES_SCHEMA``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    url_decode,
    when,
    xxhash64,
)

from uptake.execution import broadcast_if_small, ensure_parallelism
from uptake.functions.coding import (
    LABEL_PATTERN,
    NUMBER_PATTERN,
    encode_category,
    parse_integer_part,
)
from uptake.operators.encoding import Encoding
from uptake.sources.storage import materialize, create_temp_folder

LINES_SCHEMA = "line_no long, file_name string, line_text string"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
HEADER = "header"
# The line offsets of this many input splits take about 100 MB and cover roughly 250 TB of text.
MAX_BROADCAST_SPLITS = 2_000_000


@dataclass(frozen=True)
class CsvLayout:
    """An export's header line and its declared fields: an id, then the encoding's columns."""

    header: str
    encoding: Encoding

    def __post_init__(self) -> None:
        if len(self.header.split(",")) != len(self.fields):
            raise ValueError(
                f"the header must name {len(self.fields)} fields: {self.header}"
            )

    @property
    def fields(self) -> tuple[str, ...]:
        """The column names, in field order."""
        return ("id", *self.encoding.columns)

    @property
    def patterns(self) -> list[str]:
        """The validation regex for each field after the id."""
        categories = self.encoding.words
        patterns = {
            name: f"(?:{'|'.join(map(re.escape, categories[name]))})"
            for name in categories
        }
        patterns[self.encoding.label] = LABEL_PATTERN
        return [patterns.get(name, NUMBER_PATTERN) for name in self.encoding.columns]

    def is_header(self) -> Column:
        """Return a predicate for lines that exactly match the header."""
        return col("line_text") == self.header

    def is_well_formed(self) -> Column:
        """Return a predicate for lines whose fields can all be parsed. The id may be any text."""
        return col("line_text").rlike(rf"\A[^,]*+,{','.join(self.patterns)}\z")


class IngestResult(NamedTuple):
    """An input's well-formed lines, parsed into integer columns, and its quarantined lines."""

    rows: DataFrame
    quarantine: DataFrame


def scan_fields(
    spark: SparkSession, path: str, layout: CsvLayout, quarantine_path: str
) -> DataFrame:
    """Read a UTF-8 CSV file or folder into the layout's columns as raw, untrimmed strings.

    Lines with the wrong field count are written to the new folder ``quarantine_path`` instead.
    """
    lines = _read_text_files(spark, [path]).select(_file_name(), "line_text")
    lines.filter(~_has_all_fields(layout)).write.parquet(quarantine_path)
    return split_fields(lines, layout).drop("file_name")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or folder as a lines DataFrame. A ``.parquet`` path is loaded as is.

    The text is materialized to assign line numbers, which ``ingest_files`` avoids.
    """
    if _is_parquet_path(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    return assign_line_numbers(
        materialize(read_lines_with_offsets(spark, [path]), "lines")
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the input files for ``path``, in the same format as the ``file_name`` column."""
    uris = _read_text_files(spark, [path]).inputFiles()
    return sorted(unquote(uri).replace(":///", ":/", 1) for uri in uris)


def read_lines_with_offsets(
    spark: SparkSession, paths: Sequence[str], first_splits_only: bool = False
) -> DataFrame:
    """Read lines with their ``file_name``, split offset ``start`` and an increasing ``serial``.

    Large files are read as parallel splits, so initially only a line's position within its split
    is known. ``serial`` is not stable across scans, so materialize it before numbering the lines.
    """
    text_df = _read_text_files(spark, paths)
    split_start = col("_metadata.file_block_start")
    return (text_df.filter(split_start == 0) if first_splits_only else text_df).select(
        _file_name(),
        split_start.alias("start"),
        monotonically_increasing_id().alias("serial"),
        "line_text",
    )


def assign_line_numbers(
    lines_with_offsets: DataFrame, first_line_no: int = 1
) -> DataFrame:
    """Assign line numbers to the materialized output of ``read_lines_with_offsets``.

    ``line_no`` is consecutive across files in file name order, and ``file_line_no`` restarts in
    each file.
    """
    lines = lines_with_offsets.withColumn("split", xxhash64("file_name", "start"))
    split_stats = lines.groupBy("file_name", "start", "split").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    # These windows process only one row per input split.
    running_total = F.sum("n_lines").over(Window.orderBy("file_name", "start"))
    file_running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("start")
    )
    offsets = split_stats.select(
        "split",
        "n_lines",
        "last_serial",
        (running_total - col("last_serial") + (first_line_no - 1)).alias(
            "input_offset"
        ),
        (file_running_total - col("last_serial")).alias("file_offset"),
    )
    joined = lines.join(broadcast_if_small(offsets, MAX_BROADCAST_SPLITS), "split")
    # Filter on the serial range to guard against hash collisions between splits.
    return joined.filter(
        "serial > last_serial - n_lines AND serial <= last_serial"
    ).select(
        expr("serial + input_offset").alias("line_no"),
        "file_name",
        expr("serial + file_offset").alias("file_line_no"),
        *lines_with_offsets.drop("file_name", "start", "serial").columns,
    )


def drop_header_rows(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Drop every line that equals the header, regardless of its position."""
    return lines.filter(~layout.is_header())


def split_fields(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split records with the expected field count into string columns; empty fields become null."""
    records = drop_header_rows(lines, layout).withColumn("_fields", _fields())
    values = [nullif(col("_fields")[i], lit("")) for i in range(len(layout.fields))]
    complete = records.filter(_has_all_fields(layout))
    return complete.withColumns(dict(zip(layout.fields, values))).drop(
        "line_text", "_fields"
    )


def parse_lines(lines: DataFrame, layout: CsvLayout, strict: bool = False) -> DataFrame:
    """Parse each well-formed line into integer columns, omitting the raw text and the id.

    Other lines are dropped. With ``strict``, a malformed line fails the job with its parse error.
    """
    is_valid = _validate_record(layout) if strict else layout.is_well_formed()
    records = lines.filter(is_valid).withColumn("_fields", _fields())
    return records.withColumns(_parse_integer_columns(layout)).drop(
        "line_text", "_fields"
    )


def malformed_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the malformed lines, excluding headers, with ``reason`` and ``column_name``.

    The reason is ``blank`` or ``field_count``, or else it comes from the first invalid field:
    ``empty_field``, ``unknown_category``, ``not_a_number`` or ``bad_label``.
    """
    malformed = drop_header_rows(lines, layout).filter(~layout.is_well_formed())
    return malformed.withColumn("_fault", _parse_error(layout)).select(
        *lines.columns, "_fault.*"
    )


def classify_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Combine ``parse_lines`` and ``malformed_lines`` in one pass, adding a ``status`` column."""
    status = when(layout.is_well_formed(), ACCEPTED).when(layout.is_header(), HEADER)
    is_accepted = col("status") == ACCEPTED
    is_quarantined = col("status") == QUARANTINED
    classified = lines.withColumn("status", status.otherwise(QUARANTINED)).withColumns(
        {
            "_fields": when(is_accepted, _fields()),
            "_fault": when(is_quarantined, _parse_error(layout)),
            "line_text": when(is_quarantined, col("line_text")),
        }
    )
    return (
        classified.withColumns(_parse_integer_columns(layout))
        .select("*", "_fault.*")
        .drop("_fields", "_fault")
    )


def split_by_status(classified: DataFrame, layout: CsvLayout) -> IngestResult:
    """Split the output of ``classify_lines`` into accepted and quarantined rows."""
    accepted = classified.filter(col("status") == ACCEPTED)
    quarantined = classified.filter(col("status") == QUARANTINED)
    return IngestResult(
        accepted.drop("status", "line_text", "reason", "column_name"),
        quarantined.drop("status", *layout.encoding.columns),
    )


def ingest_lines(
    lines: DataFrame, layout: CsvLayout, folder: str | None = None, strict: bool = False
) -> IngestResult:
    """Parse an input once into Parquet, so that later passes read only the columns they need.

    Output goes to the new ``folder`` (temporary by default), partitioned into ``status=accepted``
    and ``status=quarantined``. With ``strict``, a malformed line fails the job instead.
    """
    records = (
        lines.filter(_validate_record(layout))
        if strict
        else drop_header_rows(lines, layout)
    )
    return split_by_status(
        write_by_status(classify_lines(ensure_parallelism(records), layout), folder),
        layout,
    )


def ingest_files(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    folder: str | None = None,
    strict: bool = False,
) -> IngestResult:
    """Combine ``read_lines`` and ``ingest_lines`` in one scan, without storing valid lines' text.

    Fields are read by position. A file whose header lists the expected columns in a different
    order raises an error; use ``csv_headers.ingest_by_header`` for such files.
    """
    if _is_parquet_path(path):
        return ingest_lines(read_lines(spark, path), layout, folder, strict)
    classified = classify_lines(
        ensure_parallelism(read_lines_with_offsets(spark, [path])), layout
    )
    result = split_by_status(
        assign_line_numbers(write_by_status(classified, folder)), layout
    )
    has_header_names = sort_array(_fields()) == lit(sorted(layout.header.split(",")))
    if header := result.quarantine.filter(
        (col("file_line_no") == 1) & has_header_names
    ).first():
        raise ValueError(
            f"{header.file_name} has its columns in another order: {header.line_text}"
        )
    return require_well_formed(result) if strict else result


def require_well_formed(result: IngestResult) -> IngestResult:
    """Raise an error identifying the first malformed line, if there is one."""
    if row := result.quarantine.orderBy("line_no").first():
        error = (
            f"{row.reason} in column {row.column_name}"
            if row.column_name
            else row.reason
        )
        raise ValueError(
            f"input line {row.line_no}, in {row.file_name}, is malformed: {error}"
        )
    return result


def write_by_status(classified: DataFrame, folder: str | None = None) -> DataFrame:
    """Write lines partitioned by status to a new folder (temporary by default) and reload them."""
    spark = classified.sparkSession
    folder = folder or f"{create_temp_folder(spark, 'landing')}/lines"
    classified.write.partitionBy("status").parquet(folder)
    return spark.read.schema(classified.schema).parquet(folder)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.schema("line_text string").text(
        list(paths), recursiveFileLookup=True
    )


def _file_name() -> Column:
    """Return the decoded file path. Spark provides a URI in which plus signs are literal."""
    uri = col("_metadata.file_path")
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri).alias("file_name")


def _fields() -> Column:
    return split("line_text", ",")


def _has_all_fields(layout: CsvLayout) -> Column:
    comma_count = expr(
        "octet_length(line_text) - octet_length(replace(line_text, ','))"
    )
    return comma_count == len(layout.fields) - 1


def _parse_integer_columns(layout: CsvLayout) -> dict[str, Column]:
    fields = col("_fields")
    categories = layout.encoding.words
    return {
        name: (
            encode_category(fields[i], categories[name])
            if name in categories
            else parse_integer_part(fields[i])
        )
        for i, name in enumerate(layout.encoding.columns, start=1)
    }


def _validate_record(layout: CsvLayout) -> Column:
    """Return a predicate that is true for valid lines, false for headers, and raises otherwise."""
    error = _parse_error(layout)
    prefix = format_string(
        "input line %d, in %s, is malformed:", "line_no", "file_name"
    )
    column_detail = concat(lit("in column "), error["column_name"])
    failure = raise_error(concat_ws(" ", prefix, error["reason"], column_detail))
    return (
        when(layout.is_well_formed(), True)
        .when(layout.is_header(), False)
        .otherwise(failure)
    )


def _parse_error(layout: CsvLayout) -> Column:
    """Return a line's parse error, matching its valid prefix to find the first invalid field."""
    prefix_pattern = ""
    for pattern in reversed(layout.patterns[:-1]):
        prefix_pattern = f"(?:,{pattern}(?=,){prefix_pattern})?"
    index = size(
        split(regexp_extract("line_text", rf"\A[^,]*+{prefix_pattern}", 0), ",")
    )
    name = lit(list(layout.fields))[index]
    value = _fields()[index]
    field_reason = (
        when(value == "", "empty_field")
        .when(name.isin(list(layout.encoding.words)), "unknown_category")
        .when(~value.rlike(rf"\A{NUMBER_PATTERN}\z"), "not_a_number")
        .otherwise("bad_label")
    )
    line_reason = when(trim("line_text") == "", "blank").otherwise("field_count")
    field_error = struct(field_reason.alias("reason"), name.alias("column_name"))
    line_error = struct(
        line_reason.alias("reason"), lit(None).cast("string").alias("column_name")
    )
    return when(_has_all_fields(layout), field_error).otherwise(line_error)
