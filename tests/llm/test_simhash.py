"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from cohortmill.llm import components, simhash
from cohortmill.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(values)).min(1)
    ):
        labels = new_labels
    return labels.tolist()


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("max_distance", range(8))
def test_every_pair_within_max_distance_shares_a_shard(max_distance):
    masks = simhash.shard_masks(8 - max_distance).view(np.uint64).tolist()
    for differing_bytes in combinations(range(8), max_distance):
        assert any(
            not mask & sum(0xFF << 8 * i for i in differing_bytes) for mask in masks
        )


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**10, 10**12])
def test_random_fingerprints_cause_no_shard_skew_at_any_scale(n_fingerprints):
    shard_sizes = np.random.default_rng(0).poisson(n_fingerprints / 2**24, 10**6)
    assert shard_sizes.max() <= 2 * simhash.choose_part_size(
        n_fingerprints, simhash.shard_masks(5)
    )


@pytest.mark.parametrize("at_once", [1, 500, 2**20])
def test_close_pairs_within_a_tile_match_brute_force(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "_MEETINGS_AT_ONCE", at_once)
    rng = random.Random(1)
    values = sorted(
        {sum(1 << bit for bit in rng.sample(range(24, 64), 3)) for _ in range(300)}
    )
    masks = np.full(len(values), 0xFFFFFF)
    tiles = np.zeros(len(values), int)
    pair_batches = simhash.find_close_pairs(
        np.array(values, np.uint64).view(np.int64), masks, tiles, 3
    )
    expected = {
        (signed(a), signed(b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= 3
    }
    pairs = [
        pair
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert expected and sorted(pairs) == sorted(expected)


def test_grouping_of_edge_cases_and_near_duplicates_matches_brute_force(spark):
    long_text = generate_text(3, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper().replace("É", "é"),
        long_text + " tail",
        "ÉCOLE",
        "école",
        "two\twords",
    ]
    fingerprints = [brute_force_fingerprint(text) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            map(signed, fingerprints),
            brute_force_components(fingerprints, 3),
        )
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id", "mask"
    )
    assert_same_rows(simhash.near_duplicate_groups(docs_df).collect(), expected)
    assert [row[2] for row in expected[12:]] == [12, 12, 12, 15, 16, 4]


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    hashes_match = simhash.fingerprint(col("text")) == xxhash64(lit("one twö"))
    assert documents(spark, ["One  twö"]).select(hashes_match).first()[0]


@pytest.mark.parametrize("max_distance", [1, 3])
def test_grouping_handles_skewed_shards_duplicates_and_chains(
    spark, monkeypatch, without_broadcasts, max_distance
):
    monkeypatch.setattr(simhash, "MIN_PART_SIZE", 16)
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    dense_cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(30), rng.randint(1, 6)))
        for _ in range(400)
    ]
    for _ in range(150):
        chain.append(
            chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), max_distance))
        )
    values = [
        *dense_cluster,
        *chain,
        *[centre] * 500,
        *(rng.getrandbits(64) for _ in range(400)),
    ]
    rng.shuffle(values)
    fingerprints_df = create_local_df(
        spark, enumerate(map(signed, values)), "doc_id bigint, fingerprint bigint"
    )
    actual = sorted(simhash.group_fingerprints(fingerprints_df, max_distance).collect())
    assert [row.component_id for row in actual] == brute_force_components(
        values, max_distance
    )


def test_connected_components_merges_path_and_star_graphs_across_tasks(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    monkeypatch.setattr(components, "MERGED_AT_ONCE", 50)
    shuffled_nodes = random.Random(3).sample(range(1000, 1100), 100)
    edges = [(n + 1, n) for n in range(100)] + [(n, 2000) for n in range(2001, 2600)]
    edges += [
        (max(pair), min(pair)) for pair in zip(shuffled_nodes, shuffled_nodes[1:])
    ]
    actual = components.connected_components(
        create_local_df(spark, edges * 2, components.EDGES)
    ).collect()
    assert sorted(actual) == [
        (n, n // 1000 * 1000)
        for n in (*range(1, 101), *range(1001, 1100), *range(2001, 2600))
    ]


def test_drop_near_duplicates_keeps_one_document_per_group_with_all_columns(spark):
    long_text = generate_text(1, 2000)
    short_text = generate_text(2, 50)
    docs_df = documents(
        spark,
        [long_text + " more", long_text, short_text, short_text, short_text, "alone"],
        [4, 9, 2, 2, 7, None],
    )
    docs_df = with_conflicting_columns(docs_df, "row", "copy", "content")
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [(4, long_text + " more"), (2, short_text), (None, "alone")],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
