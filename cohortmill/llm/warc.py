"""Read and write web pages as Zstandard-compressed WARC archives with payload deduplication.

Tasks stream their archives through PyArrow's file systems, so `folder` may be a mounted path or an HDFS, S3, GCS or
Azure URI, and streaming needs memory for only one record regardless of archive size.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, nullif, sha2, substring, when
from pyspark.sql.pandas.types import from_arrow_schema

from cohortmill.functions.text import quoted
from cohortmill.llm.batches import DEFAULT_SLICE_SIZE, slice_bounds
from cohortmill.llm.frames import bounded_sample, read_text_column
from cohortmill.llm.warc_format import (
    InvalidRecord,
    Record,
    dictionary_frame,
    read_records,
    serialize,
)
from cohortmill.operators.relational import skew_aware_join
from cohortmill.runtime import materialize_as_parquet
from cohortmill.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 110 * 2**10
# Number of leading bytes of each sampled page used to train the compression dictionary.
SAMPLE_BYTES = 16 * 2**10

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    dictionary_pages: int = 1000,
    compression_level: int = 3,
    captured_at: datetime | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row and one archive per partition to a new `folder`, with a manifest in `_archives`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest integer id becomes a
    response record and the others become revisit records that refer to it. The compression dictionary is trained on at
    most `dictionary_pages` pages and omitted if there are too few. Each archive is written to a temporary file and
    renamed on completion, and a retried task overwrites it with the same records.

    Null html becomes an empty payload. A null or empty URL becomes `about:blank`, and spaces and control characters in
    a URL are percent-encoded. A row with a null id is written without one and is never a revisit target. Duplicate rows
    produce duplicate records. Other columns are ignored, and an empty DataFrame produces no archives.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    folder = files.qualify_path(spark, folder)
    df = pages.select(
        col(quoted(page_id)).cast("long").alias("page_id"),
        read_text_column(url).alias("url"),
        read_text_column(html).cast("binary").alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "size": length("payload")})
    dictionary = _train_dictionary(df, dictionary_pages, date)

    def write_partition(batches):
        batches, task = iter(batches), TaskContext.get()
        if (first_batch := next(batches, None)) is None:
            return
        fs, directory = _resolve_file_system(folder)
        filename = f"part-{task.partitionId():05d}.warc.zst"
        temp_path = f"{directory}/.{filename}.{task.taskAttemptId()}"
        n_records = 0
        compression_dict = dictionary and zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level, compression_dict, write_checksum=True
        )
        fs.create_dir(directory)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            archive.write(dictionary_frame(dictionary) if dictionary else b"")
            for batch in chain([first_batch], batches):
                n_records += len(batch)
                for start, stop in slice_bounds(batch["payload"]):
                    for page in batch[start:stop].to_pylist():
                        archive.write(
                            compressor.compress(_serialize_page(date, **page))
                        )
        fs.move(temp_path, f"{directory}/{filename}")
        yield pa.record_batch({"archive": [filename], "n_records": [n_records]})

    # The lookup table holds only duplicated payloads. As long as it is small, the pages are written without a shuffle.
    by_digest = df.where(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(F.min("page_id").alias("first"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = skew_aware_join(
        df, materialize_as_parquet(originals, "originals"), ["digest"], row_id="page_id"
    )
    joined = joined.withColumn("original", nullif("first", "page_id")).drop("first")
    joined = joined.withColumn(
        "payload", when(col("original").isNull(), col("payload")).otherwise(lit(b""))
    )
    joined.mapInArrow(
        write_partition, "archive string, n_records bigint"
    ).write.parquet(f"{folder}/_archives")


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read and validate the `.warc.zst` files at or below `path`, returning one `RECORD_SCHEMA` row per record.

    For a revisit, `payload` is null while `payload_bytes` and `payload_digest` describe the referenced payload.
    `page_id` and `refers_to` are null in archives from other writers. An invalid record fails the job if `strict`;
    otherwise it becomes a row with only `archive`, `offset` and `error` set. A folder without archives yields no rows.
    """

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            _rows(name, strict)
            for batch in batches
            for name in batch["path"].to_pylist()
        ):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload") or b"")
            if buffered_bytes >= DEFAULT_SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    # Spark lists the files and groups them into tasks by size. Only `path` is selected, so it reads no file content.
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return (
        reader.load(files.escape_glob(path))
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def _serialize_page(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    size: int,
    original: int | None = None,
) -> bytes:
    def make_record_id(page):
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page} {digest}').urn}>"

    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        )
        or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is not None:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"], headers["Refers-To-Page-ID"] = (
            make_record_id(original),
            original,
        )
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return serialize(headers, http_head.encode() + payload)


def _train_dictionary(df: DataFrame, n_pages: int, date: str) -> bytes | None:
    truncated = df.withColumn("payload", substring("payload", 1, SAMPLE_BYTES))
    sample = bounded_sample(truncated, df.count(), n_pages, "page_id")
    records = [_serialize_page(date, **page) for page in sample.to_pylist()]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _rows(archive: str, strict: bool) -> Iterator[dict]:
    fs, path = _resolve_file_system(archive)
    with io.BufferedReader(fs.open_input_file(path), 2**20) as stream:
        for offset, result in read_records(stream):
            if strict and isinstance(result, InvalidRecord):
                raise InvalidRecord(f"{archive}, offset {offset}: {result}")
            fields = (
                {"error": str(result)}
                if isinstance(result, InvalidRecord)
                else _extract_fields(result)
            )
            yield {"archive": archive, "offset": offset, **fields}


def _extract_fields(record: Record) -> dict:
    headers = record.headers
    is_revisit = record.headers["warc-type"] == "revisit"
    length_match = re.search(
        r"(?im)^content-length: *(\d+)", record.http_head.decode("latin-1")
    )
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int64(headers.get("page-id")),
        "refers_to": _parse_int64(headers.get("refers-to-page-id")),
        "payload_bytes": (
            _parse_int64(length_match and length_match[1])
            if is_revisit
            else len(record.payload)
        ),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload": None if is_revisit else record.payload,
        "headers": list(headers.items()),
    }


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location, which is not percent-encoded, to a PyArrow file system and path."""
    if location.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", location)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))
