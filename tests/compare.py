"""Compare results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_readings",
    "temperature_readings",
    "export_files",
    "devices",
    "inspections",
    "dashboard_filters",
)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as tuples, sorted by their non-float values and then by their floats."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, ignoring order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, query: str, folder: str, min_rows: int = 0
) -> None:
    """Assert that the DuckDB query returns the same columns, types and rows, and at least ``min_rows`` rows."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = connect_duckdb(folder).sql(query).to_arrow_table()
    assert len(expected) >= min_rows
    assert actual_table.schema.names == expected.schema.names
    assert (
        actual_table.schema.types == expected.schema.types
    ), f"{actual_table.schema.types} != {expected.schema.types}"
    assert_same_rows(actual_table, expected)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
