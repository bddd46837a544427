"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chartmill import plain_sql


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet file in `input_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def collect_sql_rows(input_dir: str | Path, query_name: str) -> list[dict]:
    """Run the library's SQL statement `query_name` and return its rows as dicts."""
    return run_sql(input_dir, plain_sql.load_statement(query_name)).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect `columns` (all columns by default) as a sorted list of row tuples."""
    table = _to_arrow(result)
    values = (table.column(name).to_pylist() for name in columns or table.column_names)
    return sort_rows(zip(*values))


def sort_rows(rows) -> list[tuple]:
    """Sort rows that may contain nulls, comparing floats last since they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(result: DataFrame | pa.Table, expected, *columns: str) -> None:
    """Assert that `result` contains exactly the `expected` rows, with a float tolerance of 1e-9."""
    actual = collect_sorted_rows(result, *columns)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, input_dir: str | Path, query_name: str
) -> None:
    """Assert that `result` has the same columns and rows as the library's query `query_name`."""
    actual = _to_arrow(result)
    expected = run_sql(input_dir, plain_sql.load_statement(query_name))
    assert actual.column_names == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _values_match(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return mine == theirs
