"""Helpers for order-insensitive row comparison with floating-point tolerance."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wattloom.statements import load_sql_statements


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch seconds."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_normalize_value(row) for row in zip(*columns)]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_rows(df)]


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(statement)
        return list(result.columns), [
            _normalize_value(row) for row in result.fetchall()
        ]


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    columns, expected = run_sql(load_sql_statements()[query_name], data_dir)
    assert expected, "the tables give this query nothing to return"
    assert df.columns == columns
    assert_same_rows(df, expected)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(
            (
                collect_rows(rows)
                if isinstance(rows, DataFrame)
                else map(_normalize_value, rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or UTC).timestamp()
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{item:.4f}" if isinstance(item, int | float) else repr(item) for item in row
    )


def _close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple) and len(left) == len(right):
        return all(_close(a, b, tolerance) for a, b in zip(left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        # Compare integers such as timestamps exactly; relative tolerance would mask a 1s error.
        use_tolerance = not (
            left.is_integer() and float(right).is_integer() and abs(left) < 1e12
        )
        return use_tolerance and math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
