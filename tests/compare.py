"""Helpers for comparing Spark results against expected rows and DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shoptrail.schemas import SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(folder: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables in ``folder`` and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert (
            actual_schema == expected_schema
        ), f"columns {actual_schema} instead of {expected_schema}"
        assert_rows_equal(df, expected.fetchall())


def measure_window_spill(df: DataFrame) -> int:
    """Execute ``df`` and return the number of bytes spilled by its window operators."""

    def sum_spill_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_spill_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_spill_bytes(node.plan())
        node_spill = (
            node.metrics().apply("spillSize").value()
            if node_type == "WindowExec"
            else 0
        )
        children = node.children()
        return node_spill + sum(
            sum_spill_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_spill_bytes(df._jdf.queryExecution().executedPlan())


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
