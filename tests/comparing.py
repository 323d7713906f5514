"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermart.plans import specifications
from ordermart.sources.inputs import INPUT_SCHEMAS, input_path

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_path(data_dir, name))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with naive UTC timestamps regardless of the system time zone."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(tuple(row.values()) for row in collect_records(df))


def expected_records(data_dir: str, query: str) -> list[dict]:
    """Run a query against the SQL specifications in DuckDB and return the rows as dicts."""
    result = connect_duckdb(data_dir).sql(specifications.compose_query(query))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance, as summation order affects rounding."""
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_tuples(df), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
