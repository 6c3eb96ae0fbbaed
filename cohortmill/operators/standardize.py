"""Convert the string columns of a raw table to typed, standardized values. No rows are added or removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from cohortmill.extract import ROW_SEQ, STAGED_DATE, TABLES, Extract
from cohortmill.functions import acuity, codes, dates, text
from cohortmill.operators.relational import union_all, with_column_no_pushdown
from cohortmill.study import Standards


def fill_empty_cells(df: DataFrame) -> DataFrame:
    """Replace nulls in string columns with '', so that null and empty values compare, join and group the same way."""
    columns = [(text.quoted(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *[
            f"coalesce({col}, '') AS {col}" if dtype == "string" else col
            for col, dtype in columns
        ]
    )


def with_parsed_date(
    df: DataFrame, table: str, standards: Standards, name: str = "parsed_date"
) -> DataFrame:
    """Parse the table's date column into the column `name`. Values that match no accepted format become null."""
    if STAGED_DATE in df.columns:
        return df.withColumn(name, F.col(STAGED_DATE)).drop(STAGED_DATE)
    return with_column_no_pushdown(
        df, name, dates.parse_date(TABLES[table].date_column, standards.date_formats)
    )


def with_staged_date(raw: DataFrame, table: str, standards: Standards) -> DataFrame:
    """Parse a raw table's date column, if present, before staging, so that downstream steps need not parse it."""
    return (
        with_parsed_date(raw, table, standards, STAGED_DATE)
        if TABLES[table].date_column in raw.columns
        else raw
    )


def with_logmar(measurements: DataFrame) -> DataFrame:
    """Add `logmar` without validating its range."""
    return with_column_no_pushdown(
        measurements, "logmar", acuity.snellen_to_logmar("va_snellen")
    )


def standardize(
    raw: DataFrame,
    table: str,
    standards: Standards,
    flag_implausible: str | None = None,
) -> DataFrame:
    """Parse and normalize one raw table. Unparseable values become null and unexpected columns pass through.

    Out-of-range acuities also become null; `flag_implausible` names an optional column that flags those rows.
    """
    df = fill_empty_cells(raw)
    if table == "patients":
        df = df.withColumn("sex", codes.sex("sex"))
    elif table == "diagnoses":
        df = with_column_no_pushdown(
            df, "diagnosis_code", codes.normalize_icd10("diagnosis_code")
        )
    elif table == "injections":
        df = with_column_no_pushdown(df, "medication", text.strip("medication"))
    elif table == "visual_acuity":
        in_range = F.col("logmar").between(*standards.logmar_range)
        flags = {flag_implausible: ~in_range} if flag_implausible else {}
        df = with_logmar(df).withColumns(
            {"logmar": when(in_range, F.col("logmar")), **flags}
        )
    # Parse the date last, so that parsing is skipped for rows removed by a filter on diagnosis code or medication.
    return with_parsed_date(df, table, standards, TABLES[table].date_column)


def union_date_columns(raw: Extract, standards: Standards) -> DataFrame:
    """Union the date columns of all tables as `table_name`, `row_seq`, `site_id`, `raw_value` and `parsed_date`."""
    raw_dates = union_all(
        df.select(
            lit(name).alias("table_name"),
            ROW_SEQ,
            "site_id",
            F.col(TABLES[name].date_column).alias("raw_value"),
        )
        for name, df in raw.tables.items()
    )
    parsed_date = dates.parse_date("raw_value", standards.date_formats)
    return with_column_no_pushdown(
        fill_empty_cells(raw_dates), "parsed_date", parsed_date
    )
