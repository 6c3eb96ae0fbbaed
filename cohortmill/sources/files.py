"""Directory listing and small-file I/O using the same Hadoop file systems as Spark."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def validate_folder_name(name: str) -> str:
    """Return `name` after checking that it is a single, non-hidden path segment, which prevents path traversal."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '.', '_' and '-'"
        )
    return name


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in `path`."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including the scheme of the file system that Spark resolves it to."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match a glob, or an empty list if the directory is missing."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def max_file_bytes(spark: SparkSession, directory: str) -> int:
    fs, hadoop_path = _resolve(spark, directory)
    return max((status.getLen() for status in fs.listStatus(hadoop_path)), default=0)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. New files are created atomically, so they can serve as commit markers."""
    fs, hadoop_path = _resolve(spark, path)
    is_new = not fs.exists(hadoop_path)
    write_path = (
        _resolve(spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")[1]
        if is_new
        else hadoop_path
    )
    stream = fs.create(write_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if is_new and not fs.rename(write_path, hadoop_path):
        raise FileExistsError(f"{path} was written by somebody else in the meantime")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory that the caller has just created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2))


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
