"""Session-level helpers: shared scratch space, reliable checkpoints, concurrent jobs and local DataFrames."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.sources import files

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study generates several hundred classes; any evicted from this cache need recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression significantly slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("cohortmill").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, from `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder, which is removed when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="cohortmill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like `materialize`, but use Parquet for compression, column pruning and size estimates for join planning."""
    return _write_and_read_parquet(df, new_workspace(df.sparkSession, prefix))


@contextmanager
def storing() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function like `materialize_as_parquet`. Each call writes to a new directory that is deleted on exit."""
    with ExitStack() as cleanup:

        def materialize_temp(df: DataFrame, prefix: str) -> DataFrame:
            path = new_workspace(df.sparkSession, prefix)
            cleanup.callback(files.remove, df.sparkSession, path)
            return _write_and_read_parquet(df, path)

        yield materialize_temp


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


@contextmanager
def caching() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches DataFrames until context exit. Lineage is kept, so lost blocks are recomputed."""
    with ExitStack() as cleanup:

        def cache(df: DataFrame) -> DataFrame:
            cleanup.callback(df.unpersist)
            return df.persist()

        yield cache


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that stragglers in one do not leave the cluster idle.

    Waits for all tasks to succeed or fail before returning their results or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Apply `action` to a few names, such as table names, via `run_concurrently` and return the results by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *[partial(action, name) for name in names]))
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small local data, such as parameters or coefficients. Reading it runs no Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant array as a single expression; `lit` would create one expression per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for `df` in bytes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
