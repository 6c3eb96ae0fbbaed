"""Test Kneser-Ney models against the textbook recursion, and language identification on held-out text."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortmill.llm import kneser_ney, language
from cohortmill.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

KNOWN = ("east", "north", "south")


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string").coalesce(3)


def extract_ngrams(text):
    symbols = "\0\0 " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[i : i + 4] for i in range(len(symbols) - 3)]


def count_model_ngrams(model):
    return sum(len(table.hashes) for table in model.shares)


def count_distinct_ngrams(text):
    return len({ngram[i:] for ngram in extract_ngrams(text) for i in range(4)})


def reference_entropy(training_texts, text):
    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(ngram_counts.values())
        discount = (
            count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            if count_of_counts[1] and count_of_counts[2]
            else 0.75
        )
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -np.mean([math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 20 + 3 * seed, lang), lang)
        for lang in KNOWN
        for seed in range(60)
    ]
    rows += [(generate_text(0, 500, "west"), None), (None, "north"), ("123", "digits")]
    return language.train(
        with_conflicting_columns(
            make_labelled_df(spark, rows), "gram", "set_aside", "n"
        )
    )


def test_cross_entropy_matches_reference(spark):
    training_texts = [
        generate_text(1, 150),
        "A, b",
        "한국어 ＡＢＣ",
        generate_text(1, 150),
        generate_text(2, 40, "north"),
    ]
    trained_identifier = language.train(
        make_labelled_df(spark, [(text, "any") for text in training_texts]),
        calibration_share=0.5,
    )
    texts = [
        generate_text(9, 25),
        "a",
        "unseen Ж 한국어 symbols",
        generate_text(3, 10, "north"),
    ]
    predictions = (
        language.predict(documents(spark, texts), trained_identifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.cross_entropy for row in predictions] == pytest.approx(
        [reference_entropy(training_texts, text) for text in texts]
    )


def test_pruned_model_stays_normalized_and_ties_break_by_language_name(spark):
    trained_identifier = language.train(
        make_labelled_df(
            spark, [(generate_text(1, 900), "b"), (generate_text(1, 900), "a")]
        ),
        max_ngrams=800,
    )
    model = trained_identifier.models["a"]
    assert (
        0
        < len(model.shares[-1].hashes)
        < len(set(extract_ngrams(generate_text(1, 900))))
    )
    assert (
        400 - kneser_ney.ORDER
        < count_model_ngrams(model)
        == count_model_ngrams(trained_identifier.models["b"])
        <= 400
    )
    for ngram in next(
        kneser_ney.ngrams(pa.array(["lami zz"]), trained_identifier.symbols)
    )[0]:
        assert model.probabilities(
            ngram & ~0xFFFF | np.arange(2**16)
        ).sum() == pytest.approx(1)
    assert language.predict(documents(spark, ["lami"]), trained_identifier).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_unequal_size_models_are_not_pruned_at_exact_ngram_limit(spark):
    texts = {"large": generate_text(1, 900), "small": generate_text(2, 10, "north")}
    ngram_counts = {lang: count_distinct_ngrams(text) for lang, text in texts.items()}
    trained_identifier = language.train(
        make_labelled_df(spark, zip(texts.values(), texts)),
        max_ngrams=sum(ngram_counts.values()),
    )
    assert {
        lang: count_model_ngrams(model)
        for lang, model in trained_identifier.models.items()
    } == ngram_counts


def test_ngrams_with_tied_counts_fill_remaining_budget(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "LANE_NGRAMS", 300)
    # Synthetic text with no repeated letters.
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 2000)))
    assert (
        count_model_ngrams(
            language.train(
                make_labelled_df(spark, [(text, "any")]), max_ngrams=1000
            ).models["any"]
        )
        == 1000
    )


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, identifier):
    labels = [lang for lang in (*KNOWN, "west") for _ in range(30)]
    docs_df = documents(
        spark,
        [
            generate_text(1000 + i, 8 + i % 30 * 9, lang)
            for i, lang in enumerate(labels)
        ],
    )
    rows = language.predict(docs_df, identifier).orderBy("doc_id").collect()
    assert list(identifier.models) == list(KNOWN)
    assert [row.lang_pred for row in rows[:90]] == labels[:90]
    assert [row.rejected for row in rows] == [lang == "west" for lang in labels]
    assert min(row.score for row in rows[:90]) > 0.99

    filtered_df = language.filter_identified(
        with_conflicting_columns(docs_df, "rejected"), identifier
    )
    assert (
        filtered_df.columns == ["doc_id", "text", "rejected", "odd.name"]
        and filtered_df.count() == 90
    )


def test_edge_case_predictions_are_well_defined_and_batch_independent(
    spark, identifier
):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
    )
    rows = language.predict(docs_df, identifier).orderBy("doc_id").collect()
    for text, row in zip(EDGE_CASE_TEXTS, rows):
        if any(character.isalpha() for character in text or ""):
            single_prediction = identifier.identify(pa.array([text]))[0].as_py()
            assert row.lang_pred in KNOWN and 0 < row.score <= 1
            assert row.cross_entropy == pytest.approx(
                single_prediction["cross_entropy"]
            )
        else:
            assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )


def test_scores_are_independent_of_ngram_batch_size(identifier, monkeypatch):
    texts = pa.array(
        ["a", "", "b c", generate_text(1, 40), "?", "de", generate_text(2, 9, "east")]
    )
    expected = identifier.identify(texts).to_pylist()
    monkeypatch.setattr(kneser_ney, "NGRAMS_AT_ONCE", 3)
    assert identifier.identify(texts).to_pylist() == [
        pytest.approx(result) for result in expected
    ]


def test_prediction_uses_full_text_not_just_prefix(spark, identifier):
    text = generate_text(1, 1000, "north") + generate_text(2, 30_000, "east")
    assert (
        language.predict(documents(spark, [text]), identifier).first().lang_pred
        == "east"
    )


def test_untrained_identifier_rejects_only_texts_without_letters(spark, identifier):
    untrained_identifier = language.train(make_labelled_df(spark, []))
    predictions_df = language.predict(
        documents(spark, ["some text", "42"]), untrained_identifier
    ).orderBy("doc_id")
    assert predictions_df.select("lang_pred", "rejected").collect() == [
        ("und", False),
        ("und", True),
    ]
    assert language.predict(documents(spark, []), identifier).collect() == []
