"""Round-trip-safe CSV I/O that preserves whitespace, quotes, line breaks and literal strings such as `nan`."""

from __future__ import annotations

from collections.abc import Collection
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    min_by,
    monotonically_increasing_id,
    to_json,
)
from pyspark.sql.types import AtomicType

from cohortmill.extract import ROW_SEQ
from cohortmill.functions import csv_text
from cohortmill.functions.text import WHITE_SPACE, quoted
from cohortmill.operators.relational import (
    skew_aware_join,
    union_all,
    with_column_no_pushdown,
)
from cohortmill.operators.standardize import fill_empty_cells
from cohortmill.runtime import create_local_df
from cohortmill.sources import csv_records, files

# Limit output file size: gzip files are not splittable, and few readers can split files with multiline fields.
ROWS_PER_FILE = 1_000_000

CSV_FILES = "*.{[cC][sS][vV],[cC][sS][vV].gz}"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame, path: str, replace: bool = False, gzip: bool = False
) -> None:
    """Write a directory of CSV files with headers, optionally gzipped. Arrays and structs are serialised as JSON."""
    json_cols = {
        f.name: to_json(quoted(f.name))
        for f in rows.schema
        if not isinstance(f.dataType, AtomicType)
    }
    writer = rows.withColumns(json_cols).write.mode(
        "overwrite" if replace else "errorifexists"
    )
    writer = writer.options(**_DIALECT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, compression="gzip" if gzip else None)


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header or type mismatch."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return fill_empty_cells(reader.csv(path))


def read_raw_csv(
    spark: SparkSession,
    path: str,
    required: Collection[str] = (),
    parallel: bool = True,
) -> DataFrame:
    """Read a raw table with all columns as strings, plus `row_seq` to record row order.

    Files that already contain `row_seq` belong to one export and must share a header. Otherwise, rows are ordered by
    file name and position, and headers may differ: columns are matched by name, whereas Spark would silently match
    them by position. A `required` column is dropped unless every file contains it.

    Large files are split across tasks even if they have multiline fields, which needs an initial scan for quoted line
    breaks. `parallel=False` skips that scan but reads each file in one task, which suits previewing the first rows.
    A `.csv.gz` file is never splittable, so a large compressed table should be delivered as multiple files.
    """
    has_multiline = parallel and csv_records.spans_lines(
        spark.read.text(path, pathGlobFilter=CSV_FILES)
    )
    scans = [_scan_as_text(spark, path, multiline=not parallel)]
    if ROW_SEQ in scans[0].columns and not has_multiline:
        return fill_empty_cells(_trim_column_names(scans[0]))

    file_names = sorted(uri.rpartition("/")[2] for uri in scans[0].inputFiles())
    file_groups = _group_files_by_header(spark, path) if len(file_names) > 1 else []
    if len(file_groups) > 1:
        scans = [
            _scan_as_text(spark, group, multiline=not parallel) for group in file_groups
        ]
    if has_multiline:
        sources = zip(file_groups if len(file_groups) > 1 else [path], scans)
        dfs = [
            _parse_multiline_records(spark, paths, scan.columns)
            for paths, scan in sources
        ]
    else:
        position_cols = {
            "_file": col("_metadata.file_name"),
            "_position": csv_records.position(),
        }
        dfs = [scan.withColumns(position_cols) for scan in scans]

    stride = files.max_file_bytes(spark, path) + csv_records.ROWS_PER_TASK
    dfs = [
        _trim_column_names(_fill_missing_row_seq(df, file_names, stride)) for df in dfs
    ]
    missing_cols = {name for name in required for df in dfs if name not in df.columns}
    return fill_empty_cells(union_all(dfs).drop(*missing_cols))


def _scan_as_text(
    spark: SparkSession, paths: str | list[str], multiline: bool
) -> DataFrame:
    """Read CSV as strings. The header is read in single-line mode, as multiline treats brackets in paths as globs."""
    reader = spark.read.options(**_DIALECT, pathGlobFilter=CSV_FILES)
    return (
        reader.schema(reader.csv(paths).schema)
        .options(multiLine=multiline, enforceSchema=False)
        .csv(paths)
    )


def _parse_multiline_records(
    spark: SparkSession, paths: str | list[str], columns: list[str]
) -> DataFrame:
    records_df = csv_records.data_records(
        spark.read.text(paths, lineSep="\n", pathGlobFilter=CSV_FILES)
    )
    return with_column_no_pushdown(
        records_df, "cells", csv_text.fields(col("record"))
    ).select(
        *[get("cells", i).alias(name) for i, name in enumerate(columns)],
        col("file").alias("_file"),
        col("position").alias("_position"),
    )


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group file paths by header line. At most one row per file is collected to the driver."""
    lines_df = spark.read.text(path, pathGlobFilter=CSV_FILES).select(
        "value", "_metadata"
    )
    indexed_df = lines_df.filter("_metadata.file_block_start = 0").withColumn(
        "line_no", monotonically_increasing_id()
    )
    headers_df = (
        indexed_df.filter("value != ''")
        .groupBy("_metadata.file_path")
        .agg(min_by("value", "line_no"))
    )
    paths_by_header: dict[str, list[str]] = {}
    for uri, header in sorted(headers_df.collect()):
        paths_by_header.setdefault(header, []).append(files.escape_glob(unquote(uri)))
    return list(paths_by_header.values())


def _trim_column_names(df: DataFrame) -> DataFrame:
    data_cols = [
        col(quoted(name)).alias(name.strip(WHITE_SPACE))
        for name in df.columns
        if name != ROW_SEQ
    ]
    return df.select(col(ROW_SEQ).cast("bigint"), *data_cols)


def _fill_missing_row_seq(
    rows: DataFrame, file_names: list[str], stride: int
) -> DataFrame:
    """If absent, derive `row_seq` from `_file` (one of the sorted `file_names`) and `_position` (below `stride`)."""
    if ROW_SEQ not in rows.columns:
        offsets_df = create_local_df(
            rows.sparkSession,
            zip(file_names, count(0, stride)),
            "_file string, _base bigint",
        )
        rows = skew_aware_join(
            rows, offsets_df, ["_file"], row_id="_position"
        ).withColumn(ROW_SEQ, expr("_base + _position"))
    return rows.drop("_file", "_position", "_base")
