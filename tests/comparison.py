"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import collections
import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cardmart.definitions import inline_dependencies

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(sql: str, source_dir) -> list[tuple]:
    """Run a query and return named tuples. It may reference any table with a SQL definition."""
    with connect_duckdb(source_dir) as connection:
        result = connection.sql(inline_dependencies(sql))
        return list(
            map(collections.namedtuple("Row", result.columns)._make, result.fetchall())
        )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(df: DataFrame, sql: str, source_dir) -> int:
    """Assert that column names, types and rows match, ignoring row order. Return the row count."""
    with connect_duckdb(source_dir) as connection:
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        assert df.dtypes == [
            (c, SPARK_TYPES.get(t, t)) for c, t in zip(result.columns, types)
        ]
        expected = result.fetchall()
    assert_same_rows(collect_rows(df), expected)
    return len(expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [
        f"{Decimal(value):.2f}" if isinstance(value, int | Decimal) else repr(value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
