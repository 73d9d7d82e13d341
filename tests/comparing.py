"""Helpers for comparing job output with the results of reference SQL queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same column names, types and rows, ignoring order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert {c.name: c.type for c in actual.schema} == {
        c.name: c.type for c in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_equal(*pair), [
                    table.slice(index, 1).to_pylist() for table in (actual, expected)
                ]


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given expressions (default: all columns) as sorted tuples, or as scalars for a single column."""
    table = (rows.selectExpr(*columns) if columns else rows).toArrow()
    collected = list(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if table.num_columns == 1 else collected
