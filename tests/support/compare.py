"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a small tolerance."""

    def split_exact_and_floats(rows: Iterable[Sequence]) -> tuple[Counter, list[float]]:
        pairs = [
            (
                tuple(float if isinstance(value, float) else value for value in row),
                [value for value in row if isinstance(value, float)],
            )
            for row in rows
        ]
        sorted_pairs = sorted(
            (repr(exact), floats) for exact, floats in pairs if floats
        )
        return Counter(exact for exact, _ in pairs), [
            x for _, floats in sorted_pairs for x in floats
        ]

    (actual_counts, actual_floats), (expected_counts, expected_floats) = (
        split_exact_and_floats(actual),
        split_exact_and_floats(expected),
    )
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-15)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        assert df.dtypes == [
            (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        expected_rows = expected.fetchall()
    assert_same_rows(collect_rows(df), expected_rows)
    return len(expected_rows)
