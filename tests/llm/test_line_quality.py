"""Test line-level quality rules on synthetic pages, and text metrics against reference SQL."""

from __future__ import annotations

import random

import duckdb

from cohortmill.llm.line_quality import QualityRules, assess, filter_and_clean
from cohortmill.llm.queries import TEXT_METRICS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_duckdb

BODY = generate_text(1, 300)
# Synthetic web page lines, each mapped to the rule that removes it (None if it is kept).
LINES = {
    "Home | Products | Pricing | About us.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more...": "navigation",
    "© 2031 Example Ltd. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without a full stop": "punctuation",
    "www.example.com/a.html": "punctuation",
    "cheap$$$ pills### now***.": "punctuation",
    "BUY!! IT!! NOW!!": "punctuation",
    'She said, "It works."': None,
    "Cut off after one sentence. And then": None,
    "You will need:": None,
    "これは文です。": None,
    "Prices rose by 5% at the home fair, to $3.\r": None,
    generate_text(2, 50) + " The privacy policy is discussed at length.": None,
    "   ": None,
}


def test_metrics_match_sql_on_edge_cases(spark):
    eight_words = "a b c d e f g h "
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        eight_words * 2,
        f"{eight_words}1 {BODY} {eight_words}i",
    ]
    texts += ["l\n\nl\n \n \nl\r\nl", "#*$%&|<>@"]
    docs_df = documents(spark, texts)
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    expected = connection.sql(TEXT_METRICS_SQL)
    assessed_df = assess(with_conflicting_columns(docs_df, "N_WORDS", "kept", "_"))
    assert_matches_duckdb(assessed_df.select(*expected.columns), expected)
    assert assessed_df.filter("base_failed AND kept OR kept IS NULL").collect() == []


def test_repetition_metrics_do_not_cross_document_boundaries(spark):
    rng = random.Random(5)
    # Use a two-word vocabulary so that n-grams and lines repeat both within and across documents.
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\x0b"], k=rng.randrange(40)))
        for _ in range(300)
    ]
    docs_df = documents(spark, texts).coalesce(1)
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    expected = connection.sql(TEXT_METRICS_SQL)
    assert_matches_duckdb(assess(docs_df).select(*expected.columns), expected)


def test_each_rule_removes_only_matching_lines(spark):
    rows = sorted(
        assess(documents(spark, [f"{line}\n{BODY}" for line in LINES])).collect()
    )
    for row, (line, rule) in zip(rows, LINES.items()):
        assert [name for name, n in row.removed_lines.asDict().items() if n] == (
            [rule] if rule else []
        ), line
        assert row.kept and (row.clean_text, row.removed_chars) == (
            (BODY, len(line)) if rule else (row.text, 0)
        )


def test_drops_documents_over_removal_threshold_and_cleans_the_rest(spark):
    menu = " | ".join(generate_text(3, 300).split())
    texts = [
        f"{menu}\n{BODY}",
        f"Menu\n{BODY}",
        f"Menu\n{BODY}",
        "Too short.",
        None,
        "Again and again. " * 30,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 1, 3, None, 5]), "clean_text", "kept"
    )
    cleaned_df = filter_and_clean(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert cleaned_df.select("doc_id", "text").collect() == [(1, BODY)] * 2
    lenient_rules = QualityRules(max_removed_percent=70, navigation_labels=())
    assert [row.text for row in filter_and_clean(docs_df, lenient_rules).collect()] == [
        BODY
    ] * 3


def test_empty_input_returns_no_rows(spark):
    assert (
        assess(documents(spark, [])).collect()
        == filter_and_clean(documents(spark, [])).collect()
        == []
    )
