"""Helpers for comparing DataFrames with each other and with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mailtremor.schemas import INPUT_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each input table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float columns first to tolerate floating-point error."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_col_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_col_indices]
    )


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> int:
    """Assert that column names, types and rows match, ignoring row order. Return the row count."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert actual.num_rows == expected.num_rows
    return actual.num_rows


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
