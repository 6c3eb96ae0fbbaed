"""Store a tokenised corpus as Parquet list columns, laid out for selective document reads and metadata-only queries.

    tokens/    one row per document, in ascending id order: doc_id, shard, shard_start, shard_stop, ids
    shards/    one row per token file: shard, n_documents, n_tokens and its `base` offset in the corpus

Offsets are stored relative to their shard, so each file is written independently in a single pass.
`shards` is written last and marks the store as complete.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, xxhash64

from cohortmill.llm.batches import broadcast_model, slice_bounds
from cohortmill.llm.frames import select_id_and_text
from cohortmill.llm.vocabulary import Vocabulary
from cohortmill.operators.relational import with_exclusive_running_total
from cohortmill.sources import files


@dataclass(frozen=True)
class FileLayout:
    """Parquet settings for token id encoding and data-skipping granularity (row groups and pages).

    `dictionary` suits token ids because a few values are very frequent; `delta` bit-packs differences and needs no
    dictionary page before the first read. The file's page index records min/max statistics for every page.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. In v2 files, integer columns without a dictionary are delta encoded."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenStore:
    """A token store at `path`, which may be on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        end_id: int | None,
        layout: FileLayout = FileLayout(),
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> None:
        """Tokenize each full text, append `end_id` and write the token ids. An existing store is never overwritten.

        Texts are sorted before encoding because they are smaller than their token ids. A null or empty text yields only
        the end id. Every row is stored: null ids sort first, and rows with the same id are ordered by a hash of their
        text. Other columns are ignored, and empty input produces an empty store.
        """
        texts = select_id_and_text(docs, doc_id, text)
        vocabulary_bc = broadcast_model(self.spark, vocabulary)

        def encode_shard(batches):
            shard, offset = TaskContext.get().partitionId(), 0
            for batch in batches:
                for start, stop in slice_bounds(batch["text"]):
                    tokens = vocabulary_bc.value.encode(
                        batch["text"][start:stop]
                    ).ending_in(end_id)
                    bounds = offset + tokens.offsets
                    offset = bounds[-1]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][start:stop],
                            "shard": np.full(stop - start, shard, np.int32),
                            "shard_start": bounds[:-1],
                            "shard_stop": bounds[1:],
                            "ids": tokens.as_lists(),
                        }
                    )

        id_type = texts.schema["doc_id"].dataType.simpleString()
        sort_keys = ["doc_id", xxhash64("text")]
        schema = f"doc_id {id_type}, shard int, shard_start bigint, shard_stop bigint, ids array<int>"
        encoded = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode_shard, schema)
        )
        encoded.write.options(**layout.writer_options()).parquet(f"{self.path}/tokens")

        size_aggs = count("*").alias("n_documents"), F.max("shard_stop").alias(
            "n_tokens"
        )
        shards = self._table("tokens").groupBy("shard").agg(*size_aggs)
        shards, _ = with_exclusive_running_total(
            shards, "base", col("n_tokens"), ["shard"]
        )
        shards.write.parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

        Filters on `doc_id` are pushed down to skip row groups and pages, and `ids` is pruned if the query omits it.
        """
        return self._positioned(self._table("tokens"))

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the `documents` rows that overlap the corpus token range [start, stop), trimmed to that range."""
        shard_end = col("base") + col("n_tokens")
        shard = struct("shard", "base")
        overlapping = self._table("shards").filter(
            (col("base") < stop) & (shard_end > start)
        )
        first, last = overlapping.agg(F.min(shard), F.max(shard)).first()
        if first is None or start >= stop:
            return self.documents().limit(0)
        # Compare stored columns with literals so the predicates can be pushed down to the Parquet page index.
        tokens_df = self._table("tokens").filter(
            col("shard").between(first.shard, last.shard)
            & ((col("shard") > first.shard) | (col("shard_stop") > start - first.base))
            & ((col("shard") < last.shard) | (col("shard_start") < stop - last.base))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return self._positioned(tokens_df).withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _positioned(self, tokens_df: DataFrame) -> DataFrame:
        return tokens_df.join(
            self._table("shards").select("shard", "base"), "shard"
        ).select(
            "doc_id",
            (col("base") + col("shard_start")).alias("start"),
            (col("shard_stop") - col("shard_start")).alias("n_tokens"),
            "ids",
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.escape_glob(f"{self.path}/{name}"))
