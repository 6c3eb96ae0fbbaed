"""Bloom filters that identify the rows needing a join or deduplication, so that all other rows avoid a shuffle.

A filter has no false negatives. False positives go through the same exact check as true matches, so a saturated filter
costs time but cannot change a result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from cohortmill.runtime import materialize_as_parquet

# Each key sets three bits of one 64-bit word. Six keys per word gives a false positive rate of about 2%.
KEYS_PER_WORD = 6
# Caps the broadcast size regardless of the number of keys.
MAX_WORDS = 2**20
# Approximate number of key hashes that a task buffers during duplicate detection.
CODES_PER_CHUNK = 2**21


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over the `key` columns, stored as the index (`_word`) and mask (`_bits`) of each nonzero word."""

    key: Sequence[str]
    words: DataFrame
    n_words: int


def build_key_filter(keys_df: DataFrame) -> KeyFilter:
    """Build a Bloom filter containing every row of `keys_df`."""
    return _build_filter_from_hashes(
        keys_df.select(_key_hash(keys_df.columns)), keys_df.columns
    )


def build_duplicate_key_filter(df: DataFrame, key: Sequence[str]) -> KeyFilter:
    """Build a Bloom filter of the duplicate keys in `df`. Finding them shuffles four bytes per row.

    The high bits of a key's hash select its bucket, and the low bits are shuffled as one array per bucket. Each chunk
    emits a hash at most twice, so a hot key cannot skew a bucket.
    """
    chunk_size = CODES_PER_CHUNK

    def bucket_hashes(chunk: list[np.ndarray]) -> pa.RecordBatch:
        distinct, counts = np.unique(np.concatenate(chunk), return_counts=True)
        hashes = np.repeat(distinct, np.minimum(counts, 2))
        buckets, offsets = np.unique(hashes >> 32, return_index=True)
        low_bits = pa.ListArray.from_arrays(
            np.append(offsets, len(hashes)).astype(np.int32), hashes.astype(np.int32)
        )
        return pa.record_batch({"bucket": buckets, "tails": low_bits})

    def bucket_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch["code"].to_numpy())
            if sum(map(len, chunk)) >= chunk_size:
                yield bucket_hashes(chunk)
                chunk = []
        if chunk:
            yield bucket_hashes(chunk)

    def find_duplicate_hashes(bucket: pa.Table) -> pa.Table:
        low_bits = np.concatenate(
            [chunk.flatten().to_numpy() for chunk in bucket["tails"].chunks]
        )
        distinct, counts = np.unique(low_bits.view(np.uint32), return_counts=True)
        return pa.table(
            {
                "code": distinct[counts > 1].astype(np.int64)
                | bucket["bucket"][0].as_py() << 32
            }
        )

    buckets = (
        df.select(_key_hash(key))
        .mapInArrow(bucket_partition, "bucket bigint, tails array<int>")
        .groupBy("bucket")
    )
    return _build_filter_from_hashes(
        buckets.applyInArrow(find_duplicate_hashes, "code bigint"), key
    )


def split(df: DataFrame, *filters: KeyFilter) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys are definitely in no filter, and possible matches. Each part rescans `df`."""
    probed_df = df.withColumn("_held", lit(False))
    for bloom in filters:
        key_hash = _key_hash(bloom.key)
        might_contain = bitwise_not("_bits").bitwiseAND(_bits(key_hash)).eqNullSafe(0)
        probed_df = probed_df.withColumn("_word", _word(key_hash, bloom.n_words)).join(
            broadcast(bloom.words), "_word", "left"
        )
        probed_df = probed_df.withColumn("_held", col("_held") | might_contain).drop(
            "_word", "_bits"
        )
    return probed_df.filter(~col("_held")).drop("_held"), probed_df.filter(
        "_held"
    ).drop("_held")


def _build_filter_from_hashes(hashes_df: DataFrame, key: Sequence[str]) -> KeyFilter:
    hashes_df = materialize_as_parquet(hashes_df, "key-codes")
    key_hash = col("code")
    n_words = min(hashes_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    words_df = hashes_df.groupBy(_word(key_hash, n_words).alias("_word")).agg(
        bit_or(_bits(key_hash)).alias("_bits")
    )
    return KeyFilter(
        tuple(key), materialize_as_parquet(words_df, "key-filter"), n_words
    )


def _key_hash(key: Sequence[str]) -> Column:
    """Return a 42-bit hash of the key. The low 18 bits determine its bitmask, and the rest its word index."""
    return shiftrightunsigned(xxhash64(*key), 22).alias("code")


def _word(code: Column, n_words: int) -> Column:
    return shiftright(code, 18) % n_words


def _bits(code: Column) -> Column:
    bit_positions = [
        shiftright(code, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    ]
    first, second, third = (
        call_function("shiftleft", expr("1L"), position) for position in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
