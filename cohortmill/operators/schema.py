"""Validate the columns of a table or file against its required schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    sha2,
    size,
    sort_array,
    split,
    substring,
    when,
)

from cohortmill.extract import TABLES

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


def schema_fingerprint(column_names: Column) -> Column:
    """Return an order-independent, 12-digit hex hash of a set of column names."""
    return substring(
        sha2(array_join(sort_array(array_distinct(column_names)), "|"), 256), 1, 12
    )


def required_columns(table_name: Column) -> Column:
    """Return the required columns of the given table as an array."""
    cases = [
        when(table_name == name, ",".join(spec.required))
        for name, spec in TABLES.items()
    ]
    return split(coalesce(*cases), ",")


def check_columns(schemas: DataFrame) -> DataFrame:
    """Add the fingerprint, missing and unexpected columns, and a status to rows of `table_name` and `column_names`.

    A missing column fails, because downstream stages cannot run without it. An unexpected column only warns: it
    signals schema drift in the site's export that should be reviewed, but no data is lost.
    """
    actual = col("column_names")
    required = required_columns(col("table_name"))
    schema_diff = schemas.withColumns(
        {
            "column_names": sort_array(array_distinct(actual)),
            "schema_fingerprint": schema_fingerprint(actual),
            "missing_columns": sort_array(array_except(required, actual)),
            "unexpected_columns": sort_array(array_except(actual, required)),
        }
    )
    status = (
        when(size("missing_columns") > 0, FAIL)
        .when(size("unexpected_columns") > 0, WARN)
        .otherwise(PASS)
    )
    return schema_diff.withColumn("status", status)
