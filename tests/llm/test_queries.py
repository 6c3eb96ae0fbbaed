"""Test the built-in queries and corpus pipeline on the sample tables against Python, NumPy and SQL references."""

from __future__ import annotations

import hashlib
import math
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortmill.llm import queries
from cohortmill.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from cohortmill.runtime import create_local_df, materialize_as_parquet
from cohortmill.sources.parquet import read_table
from tests.llm.corpus import (
    library,
    reference_token_ids,
    packed,
    with_conflicting_columns,
)
from tests.llm.test_neighbours import brute_force_neighbours, recall
from tests.llm.test_packing import validate_and_group_sequences
from tests.llm.test_simhash import brute_force_components, brute_force_fingerprint
from tests.support import assert_matches_duckdb, connect_duckdb


def read_sorted_rows(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


@pytest.fixture(scope="module")
def texts(small_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_sorted_rows(small_dir, "documents")
    }


def test_token_counts(spark, small_dir, texts):
    counts = {
        doc_id: len(reference_token_ids(BYTE_VOCABULARY, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in counts.items()
    ]
    assert sorted(queries.token_counts(spark, small_dir).collect()) == expected


def test_stored_token_ids(spark, small_dir, texts):
    encoded_docs = [
        [*reference_token_ids(BYTE_VOCABULARY, text), 0] for text in texts.values()
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(packed(token_ids)))
        for doc_id, offset, token_ids in zip(texts, offsets, encoded_docs)
    ]
    assert sorted(queries.stored_token_ids(spark, small_dir).collect()) == expected


def test_near_duplicate_groups(spark, small_dir, texts):
    doc_ids = list(texts)
    fingerprints = [brute_force_fingerprint(text) for text in texts.values()]
    groups = zip(doc_ids, fingerprints, brute_force_components(fingerprints, 3))
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[min_index])
        for doc_id, fingerprint, min_index in groups
    ]
    assert sorted(queries.near_duplicate_groups(spark, small_dir).collect()) == expected


def test_nearest_neighbours(spark, data_root):
    vectors = [
        row["embedding"] for row in read_sorted_rows(f"{data_root}/sf0.1", "embeddings")
    ]
    actual = queries.nearest_neighbours(spark, f"{data_root}/sf0.1").collect()
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 100))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_bpe_round_trip(spark, small_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        token_ids = reference_token_ids(WORD_VOCABULARY, text)
        decoded = (
            library(WORD_VOCABULARY)
            .decode(token_ids, skip_special_tokens=False)
            .encode()
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(
                    hashlib.sha256(value).hexdigest()
                    for value in (packed(token_ids), decoded)
                ),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == expected


def test_language_predictions(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sorted_rows(medium_dir, "documents")
    }
    rows = queries.language_predictions(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        i for i in labels if zlib.crc32(str(i).encode()) % 3 == 1
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )
    assert len(rows) == len(labels) and sum(row.rejected for row in rows) < 0.01 * len(
        rows
    )


def test_packed_pieces(spark, small_dir, texts):
    rows = queries.packed_pieces(spark, small_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        token_ids = [*reference_token_ids(WORD_VOCABULARY, text), 1]
        chunks = [
            token_ids[start : start + 4096] for start in range(0, len(token_ids), 4096)
        ]
        expected += [
            (doc_id, n, 4096 * n, len(chunk), zlib.crc32(packed(chunk)))
            for n, chunk in enumerate(chunks)
        ]
    assert sorted(row[:5] for row in rows) == expected
    assert (
        len(validate_and_group_sequences(rows, 4096))
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_archive_round_trip(spark, medium_dir):
    assert_matches_duckdb(
        queries.archive_round_trip(spark, medium_dir),
        connect_duckdb(medium_dir).sql(queries.ARCHIVE_RECORDS_SQL),
    )


def test_quality_assessments(spark, medium_dir):
    assessments_df = queries.quality_assessments(spark, medium_dir)
    expected_metrics = connect_duckdb(medium_dir).sql(queries.TEXT_METRICS_SQL)
    assert_matches_duckdb(
        assessments_df.select(*expected_metrics.columns), expected_metrics
    )
    labelled_df = assessments_df.filter("NOT base_failed").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_each_pipeline_stage_takes_effect(spark, small_dir, texts):
    sample_df = read_table(spark, small_dir, "documents")
    clean_doc = (
        queries.quality_assessments(spark, small_dir)
        .filter("kept AND removed_chars = 0")
        .orderBy("n_words")
        .tail(1)[0]
    )
    original_text = texts[clean_doc.doc_id]
    # Inject documents for each stage to filter out, plus one that is a duplicate only after its menu is removed.
    injected_texts = {
        9001: "Этот текст написан на языке, которого корпус не знает. " * 3,
        9002: None,
        9003: " | ".join(original_text.split()),
        9004: original_text.encode().upper().decode(),
        9005: f"Home | News | Help\n{original_text}",
    }
    injected_df = create_local_df(
        spark,
        [(i, text, None, None, None) for i, text in injected_texts.items()],
        sample_df.schema,
    )
    docs_df = with_conflicting_columns(
        sample_df.union(injected_df), "kept", "rejected", "fingerprint", "length"
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, small_dir), name)
        doc_ids_by_stage.append(
            {row.doc_id for row in docs_df.select("doc_id").collect()}
        )
        assert docs_df.dtypes == expected_dtypes
    assert [doc_ids & set(injected_texts) for doc_ids in doc_ids_by_stage] == [
        {9003, 9004, 9005},
        {9004, 9005},
        set(),
    ]
    assert (
        len(doc_ids_by_stage[-1]) > 0.7 * len(texts)
        and docs_df.filter("n_chars != length(text)").isEmpty()
    )
    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, small_dir).collect()
    assert {row.doc_id for row in packed_rows} == doc_ids_by_stage[
        -1
    ] and validate_and_group_sequences(packed_rows, 4096)
    assert sorted(packed_rows) == sorted(
        corpus_pipeline.run(spark, small_dir).collect()
    )


def test_pipeline_handles_empty_input(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
