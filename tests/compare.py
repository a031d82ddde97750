"""Helpers for collecting results as plain Python values and comparing them with DuckDB."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb

from ledgerflow.plans.sql import build_duckdb_sql


def _row_sort_key(row):
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return str(non_float_keys), [value for value in row if isinstance(value, float)]


def _plain(value):
    if isinstance(value, Decimal):
        return float(value)
    return value.isoformat() if isinstance(value, date) else value


def collect_rows(df, *columns):
    """Collect some or all columns as sorted tuples, with dates as strings and decimals as floats."""
    rows = (df.select(*columns) if columns else df).collect()
    normalized_rows = [tuple(map(_plain, row)) for row in rows]
    return sorted(
        normalized_rows, key=lambda row: [(value is None, value) for value in row]
    )


def collect_column(df, name):
    return [value for (value,) in collect_rows(df, name)]


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def run_reference_sql(name, data_dir):
    """Run the reference query ``name`` in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(data_dir).sql(build_duckdb_sql(name)).to_arrow_table()


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_table(actual, expected):
    """Assert equal schemas and rows in any row order, tolerating float summation-order error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_row_sort_key)
        for table in (actual, expected)
    )
    assert [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ] == []
