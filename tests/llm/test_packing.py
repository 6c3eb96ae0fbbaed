"""Test minimum bin slack packing against exhaustive search, and packed sequences against their source documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortmill.llm import packing
from cohortmill.llm.queries import WORD_VOCABULARY
from cohortmill.llm.vocabulary import load_vocabulary
from cohortmill.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    packed,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def max_packable_length(lengths, capacity):
    totals = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    return max(total for total in totals if total <= capacity)


def validate_and_group_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, total = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@given(lengths=st.lists(st.integers(1, 40), max_size=10))
def test_each_sequence_includes_longest_remaining_chunk_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in packing.minimum_slack_patterns(Counter(lengths), 40):
        for _ in range(repeats):
            *other_lengths, longest = sorted(remaining.elements())
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == longest + max_packable_length(
                other_lengths, 40 - longest
            )
            remaining -= pattern
    assert not remaining


def test_packs_optimally_where_best_fit_decreasing_needs_extra_sequence():
    assert (
        sum(repeats for _, repeats in packing.minimum_slack_patterns({4: 2, 3: 4}, 10))
        == 2
    )


def test_pattern_count_is_bounded_for_large_corpus():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**12 // length) for length in range(1, 513)}
    patterns = list(packing.minimum_slack_patterns(counts, 512))
    assert len(patterns) < 3 * 512
    assert (
        sum(repeats for _, repeats in patterns)
        < 1.001 * sum(k * n for k, n in counts.items()) / 512
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        "word",
        *(generate_text(seed, seed) for seed in range(80)),
    ]
    doc_ids = [None, *range(1, 14), 3, *range(15, len(texts))]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "length", "piece"
    )
    chunks_df = packing.chunk_documents(
        docs_df, load_vocabulary(WORD_VOCABULARY), 256, end_id=1
    )
    packed_df = packing.pack(
        with_conflicting_columns(chunks_df, "offset", "rank", "row", "lane"), 256
    )

    expected = [
        (
            doc_id,
            start // 256,
            start,
            len(token_ids[start : start + 256]),
            packed(token_ids[start : start + 256]),
        )
        for doc_id, token_ids in zip(
            doc_ids,
            ([*reference_token_ids(WORD_VOCABULARY, text), 1] for text in texts),
        )
        for start in range(0, len(token_ids), 256)
    ]
    rows = packed_df.collect()
    assert_same_rows([row[:5] for row in rows], expected)
    sequences = validate_and_group_sequences(rows, 256)
    assert len(sequences) <= math.ceil(sum(row.length for row in rows) / 256) + 1
    assembled = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(row.ids for row in sequence_rows)
        for sequence_id, sequence_rows in sequences.items()
    }


def test_packing_skewed_lengths_is_independent_of_partitioning(
    spark, without_broadcasts
):
    chunks_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, 1 + id % 97) AS length"
    )
    rows = packing.pack(chunks_df, 100).collect()
    assert sorted(rows) == sorted(packing.pack(chunks_df.repartition(5), 100).collect())
    assert (
        len(validate_and_group_sequences(rows, 100))
        < 1.01 * sum(row.length for row in rows) / 100
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = packing.chunk_documents(
        documents(spark, []), load_vocabulary(WORD_VOCABULARY), 8, 1
    )
    assert packing.pack(empty_df, 8).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_local_df(
                spark, enumerate([0, 9, None, 8]), "doc_id int, length int"
            ),
            8,
            key=["doc_id"],
        )
