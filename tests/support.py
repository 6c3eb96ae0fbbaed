"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from cohortmill.extract import ROW_SEQ, TABLES, Extract
from cohortmill.queries.statements import build_statement
from cohortmill.runtime import create_local_df


def make_raw_table(spark, name, rows, extra_columns=()):
    """Build a raw table from tuples of its required and extra columns, numbering rows in input order."""
    columns_ddl = ", ".join(
        f"`{column}` string" for column in (*TABLES[name].required, *extra_columns)
    )
    return create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        f"{ROW_SEQ} bigint, {columns_ddl}",
    )


def make_raw_extract(spark, **rows_by_table):
    """Build a raw extract, leaving unspecified tables empty."""
    return Extract(
        {
            name: make_raw_table(spark, name, rows_by_table.get(name, []))
            for name in TABLES
        }
    )


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def run_duckdb_query(data_dir, name):
    """Return the DuckDB relation for the library's SQL statement `name`."""
    return connect_duckdb(data_dir).sql(build_statement(name))


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-12):
    """Assert that two collections of rows are equal, ignoring order and comparing floats with a tolerance."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=rel, abs=abs_tol) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_duckdb(df, relation):
    """Assert that a Spark DataFrame has the same columns and rows as a DuckDB relation."""
    assert df.columns == relation.columns
    assert_same_rows(df.collect(), relation.fetchall())


def collect_by_key(df, *key_columns):
    """Collect rows into a dict keyed by `key_columns`, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
