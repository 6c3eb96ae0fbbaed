"""Task retries cause no data loss or duplicates when every input task fails partway through its first attempt."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from cohortmill.llm import packing, simhash, warc
from cohortmill.llm.queries import BYTE_VOCABULARY
from cohortmill.llm.token_counts import count_tokens, read_cache
from cohortmill.llm.token_store import TokenStore
from cohortmill.llm.vocabulary import load_vocabulary
from tests.llm.corpus import documents, reference_token_ids, generate_text

TEXTS = [generate_text(seed % 40, 60) for seed in range(60)]


@pytest.fixture
def flaky(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch

    docs_df = documents(spark, TEXTS)
    return docs_df.mapInArrow(fail_first_attempt, docs_df.schema)


def test_archives_contain_each_page_once_after_retries(spark, flaky, tmp_path):
    warc.write_archives(
        flaky, str(tmp_path / "out"), page_id="doc_id", url="doc_id", html="text"
    )
    records_df = warc.read_archives(spark, str(tmp_path / "out")).select(
        "page_id", "refers_to"
    )
    assert sorted(records_df.collect()) == [
        (i, i - 40 if i >= 40 else None) for i in range(60)
    ]


def test_token_store_and_cache_contain_each_entry_once_after_retries(
    spark, flaky, tmp_path
):
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(flaky, vocabulary, end_id=None)
    expected = [reference_token_ids(BYTE_VOCABULARY, text) for text in TEXTS]
    assert [row.ids for row in store.documents().orderBy("start").collect()] == expected
    assert count_tokens(flaky, vocabulary, str(tmp_path / "cache")).count() == 60
    assert read_cache(spark, str(tmp_path / "cache"), vocabulary.version).count() == 40


def test_deduplication_and_packing_are_unaffected_by_retries(spark, flaky):
    def deduplicate_and_pack(docs_df):
        chunks_df = packing.chunk_documents(
            simhash.drop_near_duplicates(docs_df),
            load_vocabulary(BYTE_VOCABULARY),
            500,
            0,
        )
        return sorted(packing.pack(chunks_df, 500).collect())

    assert deduplicate_and_pack(flaky) == deduplicate_and_pack(documents(spark, TEXTS))
