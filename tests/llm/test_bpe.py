"""Test that tree concatenation produces the same token IDs as encoding the full text with the reference tokenizer."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm import bpe
from cohortmill.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from cohortmill.llm.vocabulary import load_vocabulary
from cohortmill.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library,
    reference_token_ids,
    packed,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import FRAGMENTS
from tests.support import assert_same_rows

repeated_fragments = st.builds(
    str.__mul__,
    st.sampled_from([*FRAGMENTS, "̖", "ᄀ", "ᅡ"]),
    st.sampled_from([1, 1, 1, 2, 70, 150]),
)


class RecordingTokenizer:
    """Tokenizer wrapper that records the input length of each `encode` call."""

    def __init__(self, tokenizer):
        self.tokenizer, self.lengths = tokenizer, []
        self.get_added_tokens_decoder = tokenizer.get_added_tokens_decoder

    def encode(self, text, **kwargs):
        self.lengths.append(len(text))
        return self.tokenizer.encode(text, **kwargs)


def encode_with_join_tree(name, text, leaf_chars):
    leaves = [
        bpe.encode_node(library(name), leaf)
        for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    recorder = RecordingTokenizer(library(name))
    return bpe.merge_nodes(recorder, leaves).ids.tolist(), recorder.lengths


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@settings(max_examples=150, deadline=None)
@given(
    parts=st.lists(repeated_fragments, min_size=15, max_size=40),
    leaf_chars=st.integers(100, 600),
)
def test_token_ids_match_reference_for_any_leaf_size(name, parts, leaf_chars):
    assert encode_with_join_tree(name, "".join(parts), leaf_chars)[
        0
    ] == reference_token_ids(name, "".join(parts))


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_merges_single_character_leaves(name):
    for text in EDGE_CASE_TEXTS[1:-2]:
        assert encode_with_join_tree(name, text, 1)[0] == reference_token_ids(
            name, text
        )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@pytest.mark.parametrize(
    "alphabet", ["the quick, ", "acgt", "aeénrst", "漢字かなの", "=-*'."]
)
def test_windows_stay_small_even_without_word_boundaries(name, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=16_000))
    ids, window_lengths = encode_with_join_tree(name, text, 1000)
    assert ids == reference_token_ids(name, text)
    assert len(window_lengths) >= 15 and sum(window_lengths) < len(text) / 3


def test_window_doubles_until_margin_tokens_match():
    left, right = (
        bpe.encode_node(library(WORD_VOCABULARY), generate_text(seed, 400))
        for seed in (1, 2)
    )
    # Corrupt the right node's tokens well beyond the initial window to force it to grow.
    right.tokens[:40, 0] = 7
    recorder = RecordingTokenizer(library(WORD_VOCABULARY))
    assert bpe.join(recorder, left, right).ids.tolist() == reference_token_ids(
        WORD_VOCABULARY, left.text + right.text
    )
    assert len(recorder.lengths) > 1 and recorder.lengths == sorted(recorder.lengths)


@pytest.mark.parametrize(
    ("name", "is_packed"), [(BYTE_VOCABULARY, False), (WORD_VOCABULARY, True)]
)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name, is_packed):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1], "y" * 900, "z" * 900]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 11, 11, None]
    vocabulary = load_vocabulary(name)
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "ids", "leaf", "copies"
    )
    encoded_df = with_conflicting_columns(
        bpe.encode(docs_df, vocabulary, is_packed, leaf_chars=500), "decoded"
    )
    expected = [
        (
            doc_id,
            packed(token_ids) if is_packed else token_ids,
            library(name).decode(token_ids, skip_special_tokens=False),
        )
        for doc_id, token_ids in zip(
            doc_ids, (reference_token_ids(name, text) for text in texts)
        )
    ]
    assert_same_rows(
        bpe.decode(encoded_df, vocabulary).select("doc_id", "ids", "decoded").collect(),
        expected,
    )
    if is_packed:
        assert_same_rows(
            bpe.round_trip(docs_df, vocabulary, leaf_chars=500).collect(), expected
        )


def test_decode_handles_empty_input_and_unknown_ids(spark):
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    ids_df = create_local_df(
        spark, [(None,), ([],), ([None, -1, 64, 10**9],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()] == [
        "",
        "",
        "a",
    ]
