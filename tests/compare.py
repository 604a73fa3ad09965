"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from txrisk.queries.folder import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def query_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def query_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query against ``data_dir`` and return a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls last."""
    return sorted(map(tuple, df.collect()), key=_nulls_last_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    columns: list[str], rows: Iterable[tuple], sql: str, data_dir: str
) -> None:
    """Assert that the columns and rows match the result of running ``sql`` against ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert columns == expected.columns, f"{columns} instead of {expected.columns}"
        assert_same_rows(rows, expected.fetchall())


def assert_binomial(successes: int, trials: int, probability: float) -> None:
    """Assert that a binomial count is within five standard deviations of its expected value."""
    assert abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    ), f"{successes} of {trials}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _nulls_last_key(value):
    return value is None, (
        [_nulls_last_key(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding errors don't misalign the rows being compared."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )
