"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, make_valid_utf8, transform

from cohortmill.functions import draws
from cohortmill.functions.text import null_to_empty, quoted
from cohortmill.operators.relational import with_column_no_pushdown


def read_text_column(name: str) -> Column:
    """Normalize a text column for the operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return null_to_empty(make_valid_utf8(quoted(name)))


def select_id_and_text(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select only the ID and text, aliased to `doc_id` and `text`, to avoid collisions with an operator's columns."""
    return docs.select(
        col(quoted(doc_id)).alias("doc_id"), read_text_column(text).alias("text")
    )


def with_temp_column(df: DataFrame, expr: Column) -> tuple[DataFrame, Column]:
    """Add `expr`, evaluated once per row, under an unused name. Return the DataFrame and the new column."""
    name = "_" * (1 + max(map(len, df.columns)))
    return with_column_no_pushdown(df, name, expr), col(name)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of `struct_expr` as a column, replacing any column of the same name."""
    extended_df, struct_col = with_temp_column(df, struct_expr)
    field_names = extended_df.schema[-1].dataType.names
    return extended_df.withColumns(
        {name: struct_col[name] for name in field_names}
    ).drop(struct_col)


def bounded_sample(df: DataFrame, total_rows: int, max_rows: int, key: str) -> pa.Table:
    """Sample at most `max_rows` of `total_rows` by hashing `key`, so the result is independent of partitioning."""
    draw = draws.uniform(0, "sample", key)
    return (
        df.filter(draw < max_rows / max(total_rows, 1))
        .orderBy(draw)
        .limit(max_rows)
        .toArrow()
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]
