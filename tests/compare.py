"""Order-insensitive result assertions, and a DuckDB connection over the same tables for reference queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from panelwright.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert that ``result`` matches the output of a DuckDB query, and return the number of rows compared."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert sorted(expected.columns) == sorted(result.columns)
        expected_rows = expected.select(
            ", ".join(f'"{name}"' for name in result.columns)
        ).fetchall()
    assert_same_rows(
        zip(*(column.to_pylist() for column in result.toArrow())), expected_rows
    )
    return len(expected_rows)


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-numeric values first, so that floating-point error cannot reorder rows with different keys."""
    non_numeric = [
        value for value in row if not _is_number(value) and value is not None
    ]
    numeric = [
        (value is None, _round_for_sorting(value))
        for value in row
        if _is_number(value) or value is None
    ]
    return repr(non_numeric), numeric


def _is_number(value: object) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _round_for_sorting(value: int | float | None) -> int | float:
    return float(f"{value:.7g}") if isinstance(value, float) else value or 0


def _values_match(got: object, wanted: object) -> bool:
    if _is_number(got) and _is_number(wanted) and float in (type(got), type(wanted)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
