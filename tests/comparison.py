"""Helpers for comparing query results against DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb

from moodmill.sources.schemas import BY_TABLE_NAME

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` against the Parquet tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for name in BY_TABLE_NAME:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).fetchall()


def assert_matches_sql(
    dtypes: list[tuple[str, str]], rows: list[tuple], data_dir: str, sql: str
) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected_schema = [
        (row[0], row[1]) for row in run_duckdb_query(data_dir, f"DESCRIBE {sql}")
    ]
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in dtypes
    ] == expected_schema
    assert_same_rows(rows, run_duckdb_query(data_dir, sql))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
