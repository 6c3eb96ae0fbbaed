"""Parquet I/O for unpartitioned input tables and tables partitioned by site."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, md5, when
from pyspark.sql.types import StructType

from cohortmill.extract import TABLES, Extract
from cohortmill.functions.text import quoted
from cohortmill.runtime import map_concurrently, create_local_df
from cohortmill.sources import files

SITE = "site_id"

# Spark's folder name for an empty partition value.
_NO_SITE = "__HIVE_DEFAULT_PARTITION__"
# A site id that is not path-safe, such as pasted free text, is partitioned under "~" plus its hash. This column
# preserves the original value for those rows and is null for all others.
_RAW_SITE_COLUMN = "_site_text"

# A task writes to fewer site partitions than this at once, since each open file holds buffers.
MAX_OPEN_FILES = 32
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_extract(
    spark: SparkSession, folder: str, tables: Iterable[str] = TABLES
) -> Extract:
    """Read raw tables from `<folder>/<name>.parquet`, each with string columns and `row_seq`."""
    return Extract(map_concurrently(spark, tables, partial(read_table, spark, folder)))


def has_few_sites(df: DataFrame) -> bool:
    """Return whether a task can keep a file open for every site."""
    return df.select(SITE).distinct().count() < MAX_OPEN_FILES


@contextmanager
def several_open_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers to avoid a sort, unless the session sets its own limit."""
    if spark.conf.get(_MAX_WRITERS_CONF, None):
        yield
        return
    spark.conf.set(_MAX_WRITERS_CONF, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_CONF)


def write_by_site(
    df: DataFrame,
    path: str,
    append: bool = False,
    rebalance: bool = True,
    order: Sequence[str] = (),
) -> None:
    """Write Parquet partitioned by site, so that a single-site query reads only that partition.

    With rebalancing, a small site gets one file and adaptive query execution splits a large site across tasks.
    Without it there is no shuffle, but every task writes a file for every site that it holds. Each file is sorted by
    the columns in `order`, if any.
    """
    spark = df.sparkSession
    site = col(SITE)
    mode = "append" if append else "errorifexists"
    output_df = df.withColumns(
        {
            SITE: _site_partition_value(site),
            _RAW_SITE_COLUMN: when(~_is_path_safe(site), site),
        }
    )
    if rebalance:
        output_df = output_df.hint("rebalance", SITE)
    if order:
        output_df = output_df.sortWithinPartitions(SITE, *order)
    output_df.write.mode(mode).partitionBy(SITE).parquet(path, compression="zstd")
    if not _list_site_partitions(spark, path):
        create_local_df(spark, [], output_df.drop(SITE).schema).write.parquet(
            f"{path}/{SITE}={_NO_SITE}"
        )


def read_by_site(
    spark: SparkSession,
    path: str,
    site: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a site-partitioned table, or only the partition for `site`, restoring the original site id strings.

    Without a `schema`, the schemas of all files are merged, which requires reading every file's footer.
    """
    partition_paths = _list_site_partitions(spark, path)
    if not partition_paths:
        raise FileNotFoundError(
            f"there are no {SITE} folders with Parquet files at {path}"
        )
    read_path = path
    if site is not None:
        partition = (
            create_local_df(spark, [(site,)], f"{SITE} string")
            .select(_site_partition_value(col(SITE)))
            .first()[0]
            or _NO_SITE
        )
        if partition not in partition_paths:
            return read_by_site(spark, path, schema=schema).limit(0)
        read_path = partition_paths[partition]

    reader = spark.read.option("basePath", path)
    schema = (
        schema
        or reader.option("mergeSchema", True)
        .parquet(files.escape_glob(read_path))
        .schema
    )
    # Declare the site as a string so that partition type inference does not turn "007" into the number 7.
    data_fields = [
        field for field in schema if field.name not in (SITE, _RAW_SITE_COLUMN)
    ]
    read_schema = (
        StructType(data_fields).add(_RAW_SITE_COLUMN, "string").add(SITE, "string")
    )
    return (
        reader.schema(read_schema)
        .parquet(files.escape_glob(read_path))
        .withColumn(SITE, coalesce(_RAW_SITE_COLUMN, SITE, lit("")))
        .select(*[quoted(name) for name in schema.names if name != _RAW_SITE_COLUMN])
    )


def _is_path_safe(site: Column) -> Column:
    return site.rlike(rf"^(?!~|{_NO_SITE})[ -~]{{0,64}}\z")


def _site_partition_value(site: Column) -> Column:
    return when(_is_path_safe(site), site).otherwise(concat(lit("~"), md5(site)))


def _list_site_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    return {
        unquote(folder.rpartition(f"/{SITE}=")[2]): folder
        for folder in files.glob_paths(spark, path, f"{SITE}=*")
    }
