"""Helpers for comparing query results across engines, ignoring row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.plans.statements import load_sql_statement, with_shared_ctes
from tillflow.sources.schemas import INPUT_SCHEMAS


def connect_with_input_views(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_reference_query(query_name: str, data_dir) -> pa.Table:
    return (
        connect_with_input_views(data_dir)
        .sql(load_sql_statement(query_name))
        .to_arrow_table()
    )


def run_reference_sql(statement: str, data_dir) -> list[tuple]:
    """Run a DuckDB statement that may reference the shared CTEs and return its rows."""
    return (
        connect_with_input_views(data_dir).sql(with_shared_ctes(statement)).fetchall()
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize(value):
        return value.timestamp().hex() if isinstance(value, datetime) else value

    rows = [tuple(map(normalize, row.values())) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        if not (pa.types.is_nested(left.type) or pa.types.is_timestamp(left.type)):
            assert left.type == right.type, left.name
    left = _to_sorted_rows(actual)
    right = _to_sorted_rows(expected)
    for actual_row, expected_row in zip(left, right):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(left)} against {len(right)} rows)"
    assert len(left) == len(right)
