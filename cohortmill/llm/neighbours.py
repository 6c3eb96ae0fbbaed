"""Approximate nearest neighbour search by Euclidean distance, using an inverted file (IVF) index with adaptive pruning.

Only the quantizer is fitted on a sample; every row is indexed. Each inverted list is stored in bounded-size blocks and
its queries are hashed into buckets (lanes), so skew, such as one vector repeated in a third of the table, increases the
number of tasks rather than their size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
)

from cohortmill.functions.text import quoted
from cohortmill.llm.batches import apply_in_batches, sizes_to_offsets, broadcast_model
from cohortmill.llm.frames import bounded_sample
from cohortmill.llm.vector_scan import Block, Quantizer, scan
from cohortmill.operators.relational import top_n_per_key, deduplicate
from cohortmill.runtime import create_local_df, materialize_as_parquet

# Approximate number of indexed rows and queries compared in a single scan call.
BLOCK_ROWS = 2048
LANE_QUERIES = 2048
MIN_SAMPLE_PER_LIST = 16

_ROUTING_BATCH_SIZE = 512
_BLOCK_SCHEMA = "list int, block int, ids binary, vectors binary, columns array<binary>"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the materialized `blocks` table, its quantizer, and the row count of each inverted list."""

    blocks: DataFrame
    quantizer: Quantizer | None
    list_sizes: np.ndarray
    precision: type

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        probes: int | None = None,
        confidence: float = 2.1,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score` (exact distance).

        Each query probes the nearest `probes` lists (default: the calibrated number), or more if they contain too few
        rows. If there are fewer than `k` rows, all are returned. The closest lists are scanned first, and the resulting
        k-th distance is used to prune candidates in the remaining lists. A higher `confidence` prunes fewer candidates,
        and infinity never prunes one that could be among the nearest.

        Rows with the query's own id are excluded, and ties are broken by the smaller id. Queries that `build_index`
        would filter out return no rows, and queries are deduplicated by id. Other columns are ignored.
        """
        spark = queries.sparkSession
        if self.quantizer is None:
            return _rank_top_k(create_local_df(spark, [], _MATCH_SCHEMA), k)
        valid_df = _filter_valid_vectors(queries, vec_id, vector).filter(
            size("vector") == len(self.quantizer.origin)
        )
        routed = materialize_as_parquet(
            self._route(
                deduplicate(valid_df, ["id"], "vector"),
                k,
                probes or self.quantizer.probes,
            ),
            "routes",
        )

        near_probes = routed.select(
            "id", "vector", lit(math.inf).alias("radius"), explode("near").alias("list")
        )
        near_matches = materialize_as_parquet(
            _rank_top_k(self._scan(near_probes, near_probes, k, confidence), k),
            "nearest",
        )
        radii = near_matches.filter(col("rank") == k).select(
            col("query_id").alias("id"), col("score").alias("radius")
        )
        far_probes = routed.join(radii, "id", "left").fillna(math.inf, "radius")
        far_probes = far_probes.select(
            "id", "vector", "radius", explode("far").alias("list")
        )
        far_matches = self._scan(
            far_probes, routed.select(explode("far").alias("list")), k, confidence
        )
        return _rank_top_k(near_matches.drop("rank").unionByName(far_matches), k)

    def recall(
        self, queries: DataFrame, k: int = 10, **column_names: str
    ) -> float | None:
        """Return recall@k of `search`, or None if there are no true neighbours. Requires a full scan of every list."""
        ground_truth = self.search(
            queries, k, probes=len(self.list_sizes), confidence=math.inf, **column_names
        )
        hits = (
            self.search(queries, k, **column_names)
            .select("query_id", "vec_id", lit(1).alias("hit"))
            .distinct()
        )
        return (
            ground_truth.join(hits, ["query_id", "vec_id"], "left")
            .agg(avg(coalesce("hit", lit(0))))
            .first()[0]
        )

    def _route(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Add the lists each query probes: `near` for the first pass and `far` for the second."""
        quantizer_bc = broadcast_model(queries.sparkSession, self.quantizer)
        sizes = self.list_sizes

        def route_batch(vectors):
            order = quantizer_bc.value.lists_by_distance(_to_matrix(vectors)).astype(
                np.int32
            )
            probe_rank = np.arange(len(sizes))
            rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            is_near = (probe_rank < math.sqrt(probes)) | (rows_before <= k)
            probe_masks = is_near, ~is_near & (probe_rank < probes)
            lists = [
                pa.ListArray.from_arrays(sizes_to_offsets(mask.sum(1)), order[mask])
                for mask in probe_masks
            ]
            return pa.StructArray.from_arrays(lists, ["near", "far"])

        batch_size = _ROUTING_BATCH_SIZE * len(self.quantizer.origin)
        lists = apply_in_batches(
            route_batch, "vector", "near array<int>, far array<int>", batch_size
        )
        return queries.withColumn("lists", lists).select("id", "vector", "lists.*")

    def _scan(
        self, probes_df: DataFrame, probed_lists: DataFrame, k: int, confidence: float
    ) -> DataFrame:
        """Cogroup and scan every (block, query lane) pair of each list. `probed_lists` holds the probes' `list` column."""
        spark = probes_df.sparkSession
        precision = self.precision
        n_blocks = _blocks_per_list(self.list_sizes)
        quantizer_bc = broadcast_model(spark, self.quantizer)
        tile_keys = ["list", "block", "lane"]
        query_counts = probed_lists.groupBy("list").count().collect()
        splits = [
            (list_id, int(n_blocks[list_id]), math.ceil(count / LANE_QUERIES))
            for list_id, count in query_counts
        ]

        def with_splits(df):
            return df.join(
                broadcast(
                    create_local_df(spark, splits, "list int, blocks int, lanes int")
                ),
                "list",
            )

        def scan_tile(query_table, block_table):
            matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            if len(query_table) and len(block_table):
                vectors = _to_matrix(query_table["vector"].combine_chunks())
                queries = Block(
                    query_table["id"].to_numpy(),
                    vectors,
                    quantizer_bc.value.column_blocks(vectors),
                )
                matches = scan(
                    queries,
                    query_table["radius"].to_numpy(),
                    _load_block(block_table, precision),
                    k,
                    confidence,
                )
            return pa.table(list(matches), ["query_id", "vec_id", "score"])

        def explode_range(count_col):
            return explode(sequence(lit(0), col(count_col) - 1))

        queries_df = with_splits(probes_df).withColumn("block", explode_range("blocks"))
        queries_df = queries_df.withColumn("lane", pmod(F.hash("id"), "lanes"))
        blocks_df = with_splits(self.blocks).withColumn("lane", explode_range("lanes"))
        return (
            queries_df.groupBy(*tile_keys)
            .cogroup(blocks_df.groupBy(*tile_keys))
            .applyInArrow(scan_tile, _MATCH_SCHEMA)
        )


def build_index(
    df: DataFrame,
    sample_size: int = 32_768,
    n_lists: int | None = None,
    recall: float = 0.98,
    block_width: int = 16,
    seed: int = 0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Index every valid row and materialize the index in the shared directory.

    At most `sample_size` vectors are collected to the driver. Three quarters are used to fit `n_lists` centroids
    (default: the square root of the row count, limited by the sample size). The rest calibrate the number of probes
    needed to reach the target `recall`. Candidates are checked for pruning after every `block_width` dimensions.

    A row is skipped if its integer id is null, or its vector is null, empty or all zeros, contains a null or non-finite
    value, or does not have the most common length. Duplicate rows are separate candidates. An empty index returns no
    matches.
    """
    spark = df.sparkSession
    valid_df = _filter_valid_vectors(df, vec_id, vector)
    precision = np.float32 if valid_df.dtypes[1][1] == "array<float>" else np.float64
    most_common_size = (
        valid_df.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        return VectorIndex(
            create_local_df(spark, [], _BLOCK_SCHEMA), None, np.zeros(0, int), precision
        )
    dimensions, n_rows = most_common_size
    valid_df = valid_df.filter(size("vector") == dimensions)

    sample = (
        bounded_sample(valid_df, n_rows, sample_size, "id")
        or valid_df.limit(1).toArrow()
    )
    n_lists = n_lists or max(
        1, min(math.isqrt(n_rows), len(sample) // MIN_SAMPLE_PER_LIST)
    )
    quantizer = Quantizer.fit(
        _to_matrix(sample["vector"].combine_chunks()),
        n_lists,
        recall,
        block_width,
        seed,
    )
    quantizer_bc = broadcast_model(spark, quantizer)

    def assign_lists(vectors):
        return pa.array(
            quantizer_bc.value.nearest_list(_to_matrix(vectors)), pa.int32()
        )

    def make_block(group):
        vectors = _to_matrix(group["vector"].combine_chunks())
        serialized = {
            "ids": [group["id"].to_numpy().tobytes()],
            "vectors": [vectors.astype(precision).tobytes()],
            "columns": [
                [
                    columns.tobytes()
                    for columns in quantizer_bc.value.column_blocks(vectors)
                ]
            ],
        }
        return pa.table(
            {"list": group["list"][:1], "block": group["block"][:1], **serialized}
        )

    assigned_df = valid_df.withColumn(
        "list",
        apply_in_batches(
            assign_lists, "vector", "int", _ROUTING_BATCH_SIZE * dimensions
        ),
    )
    counts = dict(assigned_df.groupBy("list").count().collect())
    sizes = np.array(
        [counts.get(list_id, 0) for list_id in range(len(quantizer.centroids))]
    )
    splits = broadcast(
        create_local_df(
            spark, enumerate(_blocks_per_list(sizes).tolist()), "list int, blocks int"
        )
    )
    bucketed_df = assigned_df.join(splits, "list", "left").withColumn(
        "block", pmod(F.hash("id"), "blocks")
    )
    blocks = bucketed_df.groupBy("list", "block").applyInArrow(
        make_block, _BLOCK_SCHEMA
    )
    return VectorIndex(
        materialize_as_parquet(blocks, "vector-index"), quantizer, sizes, precision
    )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        col(quoted(vec_id)).cast("long").alias("id"),
        col(quoted(vector)).alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_key(matches, ["query_id"], struct("score", "vec_id"), k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _blocks_per_list(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(1, -(-sizes // BLOCK_ROWS))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def _load_block(block_table: pa.Table, precision: type) -> Block:
    (row,) = block_table.to_pylist()
    ids = np.frombuffer(row["ids"], np.int64)
    columns = [
        np.frombuffer(buffer, np.float32).reshape(len(ids), -1)
        for buffer in row["columns"]
    ]
    return Block(
        ids, np.frombuffer(row["vectors"], precision).reshape(len(ids), -1), columns
    )
