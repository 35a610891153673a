"""Helpers for comparing Spark results with DuckDB queries over the same extracts."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from boxtally.definitions import expand_definitions
from boxtally.sources.schemas import TABLES

DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each extract registered as a view."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(source_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def sql_rows(source_dir: str, sql: str) -> list[tuple]:
    """Expand any definitions referenced in the query, run it in DuckDB and return the rows."""
    with connect(source_dir) as connection:
        return connection.sql(expand_definitions(sql)).fetchall()


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, value) for value in row if not isinstance(value, float)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``. Nulls sort first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that the DataFrame and the DuckDB query result have the same columns, types and rows."""
    with connect(source_dir) as connection:
        result = connection.sql(sql)
        dtypes = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        expected_schema = list(zip(result.columns, dtypes, strict=True))
        expected = sorted(result.fetchall(), key=_row_sort_key)
    assert df.dtypes == expected_schema, f"{df.dtypes} != {expected_schema}"
    actual = collect_sorted(df)
    for row, expected_row in zip(actual, expected, strict=False):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
