"""Test nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortmill.llm import neighbours, vector_scan
from cohortmill.llm.vector_scan import Block, Quantizer
from cohortmill.runtime import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows


def table(spark, rows, element_type="float"):
    return create_local_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(3)


def make_clustered_vectors(n, dimensions):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((25, dimensions))
    return (
        centroids[rng.integers(25, size=n)] + 0.4 * rng.standard_normal((n, dimensions))
    ).astype(np.float32)


def brute_force_neighbours(vectors, query_ids, k=10):
    """Return exact (query, rank, neighbour, distance) rows, using each vector's position as its ID."""
    vectors, rows = np.array(vectors, float), []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_partial_distances_prune_far_candidates_and_keep_nearest():
    vectors = make_clustered_vectors(2000, 128).astype(float)
    quantizer = Quantizer.fit(vectors, 1, 0.9, 16, seed=0)
    block = Block(np.arange(2000), vectors, quantizer.column_blocks(vectors))
    queries = Block(np.arange(50), vectors[:50], quantizer.column_blocks(vectors[:50]))
    expected = brute_force_neighbours(vectors, range(50))
    radii = np.array([row[3] for row in expected if row[1] == 10])

    partial_queries = queries._replace(columns=queries.columns[:1])
    assert (
        len(vector_scan.prune_candidates(partial_queries, radii, block, 10, 2.1)[0])
        < 0.1 * 50 * 2000
    )
    assert (
        len(
            vector_scan.prune_candidates(partial_queries, radii, block, 10, math.inf)[0]
        )
        > 0.3 * 50 * 2000
    )
    query_ids, neighbour_ids, _ = vector_scan.scan(
        queries, np.full(50, np.inf), block, 10, 2.1
    )
    assert (
        recall(
            [
                (query_id, 0, neighbour_id)
                for query_id, neighbour_id in zip(query_ids, neighbour_ids)
            ],
            expected,
        )
        > 0.99
    )


def test_index_fitted_on_sample_contains_all_rows_and_meets_recall_target(spark):
    vectors = make_clustered_vectors(4000, 40)
    vectors_df = with_conflicting_columns(
        table(spark, enumerate(vectors.tolist())), "id", "list", "score", "rank"
    )
    index = neighbours.build_index(vectors_df, sample_size=1000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = index.search(queries_df).collect()
    expected = brute_force_neighbours(vectors, range(0, 4000, 20))
    assert (
        index.list_sizes.sum() == 4000
        and index.quantizer.probes < len(index.list_sizes) / 4
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert index.recall(queries_df) == pytest.approx(recall(actual, expected))
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(vectors[query_id].astype(float) - vectors[neighbour_id]),
            rel=1e-14,
        )


@pytest.mark.parametrize("n_lists", [64, 512])
def test_probed_lists_cover_neighbours_of_high_dimensional_held_out_queries(n_lists):
    vectors = np.random.default_rng(0).standard_normal((40_000, 256))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, candidates = vectors[:300], vectors[300:]
    quantizer = Quantizer.fit(candidates[:8192], n_lists, 0.98, 16, seed=0)
    nearest_ids = np.argpartition(
        vector_scan.squared_distances(queries, candidates), 10, axis=1
    )[:, :10]
    probe_rank_by_list = quantizer.lists_by_distance(queries).argsort(1)
    probe_ranks = np.take_along_axis(
        probe_rank_by_list, quantizer.nearest_list(candidates)[nearest_ids], 1
    )
    assert quantizer.probes < len(quantizer.centroids) == n_lists
    assert (probe_ranks < quantizer.probes).mean() >= 0.97


def test_duplicate_vectors_split_across_blocks_and_ties_break_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    monkeypatch.setattr(neighbours, "LANE_QUERIES", 20)
    vectors = make_clustered_vectors(900, 20)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(vectors_df)
    assert index.blocks.selectExpr("max(length(ids) / 8)").first()[0] < 100
    results_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"),
        probes=len(index.list_sizes),
        confidence=math.inf,
    )
    assert_same_rows(
        results_df.collect(), brute_force_neighbours(vectors, range(0, 900, 20))
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = [
        [1.0, 0.0, 0.1],
        [0.0, 1e38, 0.0],
        [0.0, 0.0, 1e-30],
        [-1.0, 2.0, 3.0],
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [-math.inf, 1.0, 1.0],
        [1.0, 2.0],
    ]
    vectors_df = table(
        spark,
        [*enumerate(valid_vectors + invalid_vectors), (None, [1.0, 1.0, 1.0])],
        "double",
    )
    results_df = neighbours.build_index(vectors_df, n_lists=3).search(
        vectors_df.union(vectors_df)
    )
    assert_same_rows(
        results_df.collect(), brute_force_neighbours(valid_vectors, range(4))
    )


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1.0])])
    assert neighbours.build_index(empty_df).search(single_row_df).collect() == []
    index = neighbours.build_index(single_row_df)
    assert (
        index.search(single_row_df).collect() == index.search(empty_df).collect() == []
    )
