"""Test vocabularies, cached token counts and the token store against the reference tokenizer libraries."""

from __future__ import annotations

import json
import os
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lower
from sentencepiece import SentencePieceProcessor

from cohortmill.llm import vocabulary as vocabularies
from cohortmill.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from cohortmill.llm.token_counts import count_tokens, read_cache
from cohortmill.llm.token_store import FileLayout, TokenStore
from cohortmill.llm.vocabulary import JsonVocabulary, load_vocabulary, pack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    packed,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

load_cached_vocabulary = cache(load_vocabulary)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "a",
    "The",
    "é",
    "É",
    "ÿ",
    "'s",
    "'",
    "re",
    ".",
    ",",
    "-",
    "9",
    "\x1f",
]
FRAGMENTS += ["<|endoftext|>", "́", "\u0085", " ", " ", " ", " ", "　", "Σ", "İ", "😀"]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def as_lists(vocabulary, texts):
    return (
        vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
        .as_lists()
        .to_pylist()
    )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert as_lists(load_cached_vocabulary(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_encoding_is_correct_when_word_cache_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(vocabularies, "REMEMBERED_BYTES", 3000)
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    for text in (generate_text(seed, 60) for seed in range(6)):
        assert as_lists(vocabulary, [text]) == [
            reference_token_ids(BYTE_VOCABULARY, text)
        ]


def test_encodes_whole_text_when_tokens_may_span_words():
    config = json.loads(load_cached_vocabulary(BYTE_VOCABULARY).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["truncation"] = {
        "direction": "Right",
        "max_length": 3,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    vocabulary = JsonVocabulary(json.dumps(config).encode())
    text = "one,two.\nthree four five"
    assert as_lists(vocabulary, [text]) == [
        reference_token_ids(BYTE_VOCABULARY, " " + text)
    ]
    assert vocabulary.version != load_cached_vocabulary(BYTE_VOCABULARY).version


def test_unsupported_vocabulary_format_raises():
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("ranks.txt")


def test_count_tokens_handles_edge_cases_and_encodes_distinct_texts_once(
    spark, tmp_path, without_broadcasts
):
    texts = [*EDGE_CASE_TEXTS, "word", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "n_tokens", "content_digest", "holder"
    )
    vocabulary = load_cached_vocabulary(BYTE_VOCABULARY)
    cache_dir = str(tmp_path / "cache")
    expected = [
        (
            i,
            len((t or "").encode()),
            len(reference_token_ids(BYTE_VOCABULARY, t)),
            False,
        )
        for i, t in zip(doc_ids, texts)
    ]
    assert_same_rows(count_tokens(docs_df, vocabulary, cache_dir).collect(), expected)
    n_distinct_texts = len({text or "" for text in texts})
    assert read_cache(spark, cache_dir, vocabulary.version).count() == n_distinct_texts

    second_run_df = count_tokens(
        documents(spark, ["word", "a new text", "a new text"]), vocabulary, cache_dir
    )
    assert_same_rows(
        second_run_df.collect(), [(0, 4, 1, True), (1, 10, 3, False), (2, 10, 3, False)]
    )
    assert (
        read_cache(spark, cache_dir, vocabulary.version).count() == n_distinct_texts + 1
    )


def test_cached_counts_are_reused_only_for_the_same_tokenizer(spark, tmp_path):
    docs_df = documents(spark, ["Über  tokens", "über  TOKENS"])
    cache_dir = str(tmp_path / "cache")
    vocabulary = load_cached_vocabulary(BYTE_VOCABULARY)
    # A fake count proves that cache hits are not re-encoded. It is stored twice to simulate a repeated append.
    cache_df = docs_df.selectExpr(
        "unhex(sha2(lower(text), 256)) AS content_digest", "77L AS n_tokens"
    )
    cache_df.write.parquet(f"{cache_dir}/tokenizer_digest={vocabulary.version}")
    assert [
        row.n_tokens
        for row in count_tokens(
            docs_df, vocabulary, cache_dir, normalize=lower
        ).collect()
    ] == [77, 77]

    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts_df = count_tokens(
        docs_df, load_vocabulary(model_path), cache_dir, normalize=lower
    )
    assert {row.n_tokens for row in counts_df.collect()} == {
        len(SentencePieceProcessor(model_path).encode("über  tokens"))
    }


def test_empty_input_produces_no_counts_and_an_empty_store(spark, tmp_path):
    empty_df = documents(spark, [])
    store = TokenStore(spark, str(tmp_path / "store"))
    assert (
        count_tokens(
            empty_df, load_cached_vocabulary(BYTE_VOCABULARY), str(tmp_path / "cache")
        ).collect()
        == []
    )
    store.write(empty_df, load_cached_vocabulary(BYTE_VOCABULARY), 0)
    assert store.documents().collect() == store.span(0, 10).collect() == []


def test_token_store_preserves_order_and_reads_arbitrary_spans(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 30) for seed in range(30))]
    doc_ids = [None, 1, 2, 3, 4, 5, 5, *range(7, len(texts))]
    store = TokenStore(spark, str(tmp_path / "store"))
    docs_df = with_conflicting_columns(
        documents(spark, texts[::-1], doc_ids[::-1]), "ids", "shard", "start"
    )
    store.write(docs_df, load_cached_vocabulary(BYTE_VOCABULARY), end_id=0)

    expected = [[*reference_token_ids(BYTE_VOCABULARY, text), 0] for text in texts]
    offsets = accumulate(map(len, expected), initial=0)
    actual = (
        store.documents()
        .withColumn("packed", pack_ids(col("ids")))
        .orderBy("start")
        .collect()
    )
    assert actual == [
        (i, start, len(tokens), tokens, packed(tokens))
        for i, start, tokens in zip(doc_ids, offsets, expected)
    ]
    assert len(list((tmp_path / "store/tokens").glob("*.parquet"))) > 3

    corpus = list(chain(*expected))
    for start, stop in [
        (0, 1),
        (2, 40),
        (30, len(corpus) - 200),
        (len(corpus) - 3, len(corpus) + 9),
        (9, 9),
    ]:
        span_rows = sorted(store.span(start, stop).select("start", "ids").collect())
        assert list(chain(*(row.ids for row in span_rows))) == corpus[start:stop]
    with pytest.raises(Exception, match="already exists"):
        store.write(docs_df, load_cached_vocabulary(BYTE_VOCABULARY), end_id=0)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoding, stored_as
):
    texts = [generate_text(seed, 400) for seed in range(200)]
    store = TokenStore(spark, str(tmp_path))
    layout = FileLayout(
        encoding, row_group_bytes=32 * 1024, page_bytes=4096, page_rows=4
    )
    store.write(
        documents(spark, texts), load_cached_vocabulary(BYTE_VOCABULARY), None, layout
    )

    (path,) = (tmp_path / "tokens").glob("*.parquet")
    row_groups = [
        pq.read_metadata(path).row_group(i)
        for i in range(pq.read_metadata(path).num_row_groups)
    ]
    assert len(row_groups) > 2
    assert np.all(
        np.diff([row_group.column(0).statistics.min for row_group in row_groups]) > 0
    )
    for row_group in row_groups:
        assert (
            row_group.column(0).has_column_index
            and row_group.column(4).has_offset_index
        )
        assert stored_as in row_group.column(4).encodings

    filtered_df = store.documents().filter("doc_id = 123")
    assert filtered_df.first().ids == reference_token_ids(BYTE_VOCABULARY, texts[123])
    plan = filtered_df.drop("ids")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,123)" in plan and "ids#" not in plan
