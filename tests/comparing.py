"""Helpers for comparing results with expected rows or with the output of a SQL statement."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "posts",
    "post_topic",
    "delete_notices",
    "gazetteer",
    "gazetteer_changes",
    "tracked_keywords",
    "location_labels",
    "panel_requests",
)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples ordered by ``sort_rows``, with timestamps in epoch seconds."""
    table = df.select(*columns or "*").toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sort_rows(
        tuple(cell.timestamp() if isinstance(cell, datetime) else cell for cell in row)
        for row in rows
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns from left to right, with nulls first."""
    return sorted(
        rows, key=lambda row: [(cell is not None, _to_sortable(cell)) for cell in row]
    )


def _to_sortable(cell: object) -> object:
    return repr(cell) if isinstance(cell, list | dict) else cell


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
