"""Helpers for comparing query results with reference SQL and with each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from triagekit.plans.statements import load_statement
from triagekit.sources.datasets import TABLES, table_location

_SQL_TYPES = {
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(sql: str, data_dir) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables present in ``data_dir`` and return the rows."""
    connection = duckdb.connect()
    for table_name in TABLES:
        path = Path(table_location(data_dir, table_name))
        if path.exists():
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{parquet_path}'"
            )
    return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return _sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small relative tolerance for doubles."""
    actual, expected = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        mismatches = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _values_equal(a, b)
        ]
        assert not mismatches, f"{mismatches} in row {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir) -> int:
    """Assert that ``df`` has the same column names, types and rows as the named SQL query. Return the row count."""
    expected_schema = [
        row[:2] for row in run_sql(f"DESCRIBE {load_statement(query_name)}", data_dir)
    ]
    assert [
        (column, _SQL_TYPES[dtype]) for column, dtype in df.dtypes
    ] == expected_schema, f"{df.dtypes} != {expected_schema}"
    expected_rows = run_sql(load_statement(query_name), data_dir)
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            f"{value:.6f}" if isinstance(value, float) else value,
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
