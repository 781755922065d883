"""Tests for CSV export ingestion. All customers and corrupted lines are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tests.helpers import rows_of
from uptake.execution import settings, create_small_df
from uptake.insurance import LABELLED, SCORING_HEADER, TRAINING_CSV, TRAINING_HEADER
from uptake.sources import csv_lines
from uptake.sources.csv_headers import ingest_by_header

VALID_LINE = "7,Male,44.9,1,28.0,0,> 2 Years,Yes,-40454.9, 26 ,217,1"
VALID_LINE_VALUES = (1, 44, 1, 28, 0, 2, 1, -40454, 26, 217, 1)


def create_lines_df(spark, texts):
    rows = [
        (line_no, "export.csv", text) for line_no, text in enumerate(texts, start=1)
    ]
    return create_small_df(spark, rows, csv_lines.LINES_SCHEMA)


def test_drops_headers_at_any_position_and_keeps_duplicate_lines(spark):
    lines_df = create_lines_df(
        spark, [TRAINING_HEADER, VALID_LINE, TRAINING_HEADER, VALID_LINE]
    )
    expected = [
        (2, "export.csv", *VALID_LINE_VALUES),
        (4, "export.csv", *VALID_LINE_VALUES),
    ]
    assert (
        rows_of(csv_lines.parse_lines(lines_df, TRAINING_CSV, strict=True)) == expected
    )


def test_reports_leftmost_error_in_each_malformed_line(spark):
    expected_errors = {
        "  ": ("blank", None),
        f"{VALID_LINE},": ("field_count", None),
        VALID_LINE.replace("Male", "").replace("217", "x"): ("empty_field", "gender"),
        VALID_LINE.replace("Yes", '"Yes"'): ("unknown_category", "vehicle_damage"),
        VALID_LINE.replace("44.9", " "): ("not_a_number", "age"),
        VALID_LINE.replace("217", "217 days"): ("not_a_number", "vintage"),
        f"{VALID_LINE}x": ("not_a_number", "response"),
        f"{VALID_LINE}0": ("bad_label", "response"),
        TRAINING_HEADER.lower(): ("unknown_category", "gender"),
    }
    lines_df = create_lines_df(spark, [VALID_LINE, TRAINING_HEADER, *expected_errors])
    malformed_df = csv_lines.malformed_lines(lines_df, TRAINING_CSV)
    assert {
        row.line_text: (row.reason, row.column_name) for row in malformed_df.collect()
    } == expected_errors


def test_strict_mode_error_reports_line_and_column(spark):
    lines_df = create_lines_df(spark, [VALID_LINE, VALID_LINE.replace("Male", "male")])
    with pytest.raises(
        PySparkException, match="line 2, in export.csv, .* in column gender"
    ):
        csv_lines.parse_lines(lines_df, TRAINING_CSV, strict=True).count()


def test_ingest_lines_writes_accepted_and_quarantined_rows(spark, tmp_path):
    lines_df = create_lines_df(spark, [TRAINING_HEADER, VALID_LINE, "a;b"])
    output_dir = tmp_path / "landed"
    ingested = csv_lines.ingest_lines(lines_df, TRAINING_CSV, str(output_dir))
    assert rows_of(ingested.rows) == [(2, "export.csv", *VALID_LINE_VALUES)]
    assert rows_of(ingested.quarantine) == [
        (3, "export.csv", "a;b", "field_count", None)
    ]
    partition_dirs = {path.name for path in output_dir.glob("status=*")}
    assert partition_dirs == {"status=accepted", "status=quarantined"}


def test_line_numbering_handles_splits_line_endings_and_compression(spark, tmp_path):
    lines_by_file = {
        "a 1+%.csv": [f"first,{i}" for i in range(2_000)],
        "b.csv.gz": ["packed", "", "lines"],
        "c/d.csv": ["windows", "endings"],
    }
    (tmp_path / "c").mkdir()
    (tmp_path / "a 1+%.csv").write_text("\n".join(lines_by_file["a 1+%.csv"]) + "\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(lines_by_file["b.csv.gz"]).encode())
    )
    (tmp_path / "c/d.csv").write_bytes(
        "\r\n".join(lines_by_file["c/d.csv"]).encode("utf-8-sig")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines = rows_of(csv_lines.read_lines(spark, str(tmp_path)))
    expected = [
        (f"file:{tmp_path}/{name}", file_line_no, text)
        for name in lines_by_file
        for file_line_no, text in enumerate(lines_by_file[name], start=1)
    ]
    assert lines == [(line_no, *row) for line_no, row in enumerate(expected, start=1)]
    assert csv_lines.list_files(spark, str(tmp_path)) == sorted(
        {line[1] for line in lines}
    )


def test_ingest_files_does_not_store_raw_text_of_valid_lines(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "\n".join([TRAINING_HEADER, VALID_LINE, "a;b"] * 200)
    )
    path = str(tmp_path / "in.csv")
    output_dir = str(tmp_path / "landed")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        ingested = csv_lines.ingest_files(spark, path, TRAINING_CSV, output_dir)
    assert rows_of(ingested.rows) == [
        (n, f"file:{path}", n, *VALID_LINE_VALUES) for n in range(2, 600, 3)
    ]
    assert [row[0] for row in rows_of(ingested.quarantine)] == list(range(3, 601, 3))
    assert set(rows_of(spark.read.parquet(output_dir).select("line_text"))) == {
        (None,),
        ("a;b",),
    }


def test_reordered_columns_are_rejected_or_read_by_name(spark, tmp_path):
    header, valid, invalid = (
        ",".join(t.split(",")[::-1])
        for t in (TRAINING_HEADER, VALID_LINE, f"{VALID_LINE}x")
    )
    files = {
        "a": [TRAINING_HEADER, VALID_LINE],
        "b": [header, invalid, header, valid],
        "c": [VALID_LINE, VALID_LINE],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), "utf-8-sig")
    with pytest.raises(ValueError, match="/b has its columns in another order"):
        csv_lines.ingest_files(spark, str(tmp_path), TRAINING_CSV)

    ingested, rejected_files_df = ingest_by_header(spark, str(tmp_path), TRAINING_CSV)
    rows = rows_of(ingested.rows.drop("line_no", "file_name"))
    assert rows == [
        (2, TRAINING_HEADER, *VALID_LINE_VALUES),
        (4, header, *VALID_LINE_VALUES),
    ]
    quarantine_df = ingested.quarantine.select(
        "file_line_no", "line_text", "column_name"
    )
    assert rows_of(quarantine_df) == [(2, invalid, "response")]
    assert rows_of(rejected_files_df) == [(f"file:{tmp_path}/c", VALID_LINE)]


def test_scan_fields_preserves_raw_text_and_quarantines_wrong_field_counts(
    spark, tmp_path
):
    raw_line = '"a, b",NA,null,, x ,\\,#,\x00,é,1.50,'
    (tmp_path / "in.csv").write_text(
        "\n".join([TRAINING_HEADER, raw_line, "short,line"]), "utf-8"
    )
    quarantine_path = str(tmp_path / "aside")
    fields_df = csv_lines.scan_fields(
        spark, str(tmp_path / "in.csv"), TRAINING_CSV, quarantine_path
    )
    assert rows_of(fields_df) == [tuple(field or None for field in raw_line.split(","))]
    assert rows_of(spark.read.parquet(quarantine_path).select("line_text")) == [
        ("short,line",)
    ]


def test_layout_rejects_header_with_wrong_field_count():
    with pytest.raises(ValueError, match="12 fields"):
        csv_lines.CsvLayout(SCORING_HEADER, LABELLED)
