"""Token counting with a cache keyed by content digest, to avoid re-encoding a text with the same tokenizer."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from cohortmill.llm.batches import apply_in_batches, broadcast_model
from cohortmill.llm.frames import select_id_and_text
from cohortmill.llm.vocabulary import Vocabulary
from cohortmill.operators.relational import skew_aware_join
from cohortmill.runtime import create_local_df, materialize_as_parquet
from cohortmill.sources import files

CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache: str,
    normalize: Callable[[Column], Column] | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Count the tokens in each full text, returning `doc_id`, `n_bytes`, `n_tokens` and a `cached` flag.

    `cache` is the path of a Parquet table of counts keyed by the content's SHA-256 and the tokenizer's version digest.
    Only digests are joined against it. For each cache miss, one copy of the text is fetched and encoded, and its count
    is appended before this function returns. Entries are immutable, so retrying an append after a failure is safe.

    Content is normalised before it is hashed, measured and encoded: null becomes the empty string (0 tokens), and
    `normalize` can apply further normalisation. Every row gets a result, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    version = vocabulary.version
    texts = select_id_and_text(docs, doc_id, text)
    if normalize:
        texts = texts.withColumn("text", coalesce(normalize(col("text")), lit("")))
    texts = texts.withColumns(
        {"content_digest": unhex(sha2("text", 256)), "holder": xxhash64("doc_id")}
    )
    digests = materialize_as_parquet(
        texts.withColumn("n_bytes", octet_length("text").cast("long")).drop("text"),
        "digests",
    )

    # Materialize each table so Spark knows its size and can broadcast it if small, without shuffling the cache or texts.
    distinct_digests = materialize_as_parquet(
        digests.groupBy("content_digest").agg(F.min("holder").alias("holder")),
        "contents",
    )
    cached_counts = read_cache(spark, cache, version).join(
        distinct_digests, "content_digest", "left_semi"
    )
    hits = materialize_as_parquet(_deduplicate_by_digest(cached_counts), "hits")
    misses = materialize_as_parquet(
        distinct_digests.join(hits, "content_digest", "left_anti"), "misses"
    )

    counts = hits.withColumn("cached", lit(True))
    if not misses.isEmpty():
        new_counts = materialize_as_parquet(
            _encode(texts.join(misses, misses.columns, "left_semi"), vocabulary),
            "counts",
        )
        new_counts.withColumn("tokenizer_digest", lit(version)).write.parquet(
            cache, "append", "tokenizer_digest"
        )
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    doc_counts = skew_aware_join(digests, counts, ["content_digest"], row_id="holder")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached")


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Read the cached counts for one tokenizer version. Partition pruning skips all other versions."""
    entries = create_local_df(spark, [], CACHE_SCHEMA)
    if files.exists(spark, cache):
        entries = spark.read.schema(CACHE_SCHEMA).parquet(files.escape_glob(cache))
    return entries.filter(col("tokenizer_digest") == version).drop("tokenizer_digest")


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vocabulary_bc = broadcast_model(texts.sparkSession, vocabulary)
    n_tokens = apply_in_batches(
        lambda batch: pa.array(vocabulary_bc.value.encode(batch).counts),
        "text",
        "bigint",
    )
    return _deduplicate_by_digest(
        texts.select("content_digest", n_tokens.alias("n_tokens"))
    )


def _deduplicate_by_digest(counts: DataFrame) -> DataFrame:
    return counts.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
