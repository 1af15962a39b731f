"""Helpers for order-independent table comparison and for querying input tables with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.definitions import build_definition_query
from creditloom.sources.schemas import SCHEMAS
from tests.support import plain_workbooks


def to_records(table):
    """Convert a Spark DataFrame, Arrow table or iterable of dicts to a list of dicts."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def index_by_key(table, *keys):
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = to_records(table)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def _sort_key(row):
    """Build a sort key with non-float values first, so that floating-point error can't change the row order."""
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both tables have the same columns and rows, including duplicates, ignoring row order."""
    actual = sorted(to_records(actual), key=_sort_key)
    expected = sorted(to_records(expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def connect_duckdb(input_dir):
    """Return a DuckDB connection with views over the tables in ``input_dir`` and the workbooks parsed in pure Python."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(input_dir) / f"{table_name}.parquet"
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    files = connection.execute("SELECT path, content FROM bank_workbooks").fetchall()
    register, account_months = plain_workbooks.read_folders(files)
    connection.register("workbook_register", register)
    connection.register("workbook_account_months", account_months)
    return connection


def defined(connection, name):
    """Run the SQL definition ``name`` and return the result as an Arrow table."""
    return connection.sql(build_definition_query(name)).to_arrow_table()
