"""Assertion helpers that compare DataFrames with expected rows or with DuckDB queries over the same tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    return connect(data_dir).sql(query).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _values_match(actual, expected) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    is_float_comparison = isinstance(actual, float) and isinstance(
        expected, int | float
    )
    return is_float_comparison and math.isclose(
        actual, expected, rel_tol=1e-9, abs_tol=1e-9
    )


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, 0 if value is None else value)
        for value in row
        if not isinstance(value, list)
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, with a float tolerance to allow for summation order."""
    actual_rows, expected_rows = (
        sorted(rows_of(x) if isinstance(x, DataFrame) else x, key=_row_sort_key)
        for x in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(
            row, expected_row
        ), f"{str(row)[:600]} instead of {str(expected_row)[:600]}"


def _to_duckdb_type(spark_type: str) -> str:
    if spark_type.startswith("array<"):
        return _to_duckdb_type(spark_type[len("array<") : -1]) + "[]"
    return _DUCKDB_TYPES.get(spark_type, spark_type.upper())


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB result of ``query``."""
    expected = connect(data_dir).sql(query)
    actual_columns = [(name, _to_duckdb_type(dtype)) for name, dtype in actual.dtypes]
    expected_columns = list(
        zip(expected.columns, map(str, expected.types), strict=True)
    )
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns} instead of {expected_columns}"
    assert_rows_equal(actual, expected.fetchall())
