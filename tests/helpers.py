"""Helpers for order-insensitive table comparison, DuckDB queries and query plan inspection."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from uptake.sources.tables import SCHEMAS


def run_duckdb_query(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` with the tables in ``data_dir`` and any ``extra_tables`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    columns = [
        [(field.name, field.type.id) for field in table.schema] for table in tables
    ]
    assert columns[0] == columns[1], f"columns {columns[0]} are not {columns[1]}"
    rows, expected_rows = map(rows_of, tables)
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
    for row, other in zip(rows, expected_rows):
        assert row == other or all(map(_is_close, row, other)), f"{row} is not {other}"


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-7, abs_tol=1e-7)
    return value == other


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
