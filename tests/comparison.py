"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.feeds import TABLE_SCHEMAS

TYPE_FAMILIES = {
    "varchar": "string",
    "timestamp_ntz": "timestamp",
    "bigint": "int",
    "hugeint": "int",
    "integer": "int",
}


def scale_folder(scale: str) -> str:
    """Return the test data folder for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(sql: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the feeds in ``folder`` and return its ``(name, type)`` pairs and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.execute(sql)
        return [
            (name, str(dtype)) for name, dtype, *_ in result.description
        ], result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame has the same column names, type families and rows as a reference query."""
    columns, expected = run_sql(sql, folder)
    assert _normalize_types(df.dtypes) == _normalize_types(
        columns
    ), f"got {df.dtypes}, expected {columns}"
    assert_same_rows(df.collect(), expected)


def _normalize_types(columns: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """Map types to families. Spark and DuckDB widen sums differently, so example-based tests check numeric widths."""
    base_types = ((name, dtype.lower().partition("(")[0]) for name, dtype in columns)
    return [(name, TYPE_FAMILIES.get(dtype, dtype)) for name, dtype in base_types]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes a local session has read from files so far."""
    file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    return sum(stats.getBytesRead() for stats in file_system.getAllStatistics())
