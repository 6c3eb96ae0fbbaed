"""Test on synthetic data that large-table code paths limit shuffle and storage size without changing results."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

from cohortmill.extract import TABLES, Extract
from cohortmill.operators import curate, key_filters, quality
from cohortmill.operators.rules import get_study_rules
from cohortmill.plans import stages
from cohortmill.queries.inputs import STUDY, new_run
from cohortmill.sources import lake
from tests.support import assert_same_rows
from tests.test_physical_plans import capture_physical_plans

N_ROWS = 6000


@pytest.fixture(scope="module")
def raw(spark):
    """Build a raw extract with a few duplicates, missing dates, and missing or unknown patient IDs."""
    base_df = spark.range(0, N_ROWS, 1, 2).selectExpr(
        "id AS row_seq", "if(id % 50 = 7, id div 100, id) AS n"
    )
    column_exprs = {
        "patient_id": "CASE n % 500 WHEN 3 THEN NULL WHEN 4 THEN '' WHEN 5 THEN 'X' || n ELSE 'P' || n % 300 END",
        "encounter_id": "'E' || n",
        "site_id": "'S' || row_seq % 3",
        "diagnosis_code": "if(row_seq % 2 = 0, 'E11.311', 'e11311')",
        "va_snellen": "if(row_seq % 40 = 0, '20/1', '20/40')",
    }
    date_expr = "date_format(date'2020-01-01' + int(n div 300), if(row_seq % 2 = 0, 'yyyy-MM-dd', 'yyyy/MM/dd'))"

    def build_table(name):
        overrides = {TABLES[name].date_column: f"if(row_seq % 97 = 0, '', {date_expr})"}
        overrides |= {"patient_id": "'P' || n"} if name == "patients" else {}
        columns = [
            expr((column_exprs | overrides).get(column, "'F'")).alias(column)
            for column in TABLES[name].required
        ]
        return base_df.select("row_seq", *columns)

    return Extract({name: build_table(name) for name in TABLES})


def test_csv_extract_is_compressed_and_round_trips(spark, raw, tmp_path):
    df = raw["encounters"].withColumn(
        "note", when(col("row_seq") == 9, 'a "note",\nof two lines').otherwise("")
    )
    lake.write_csv_extract(Extract({"encounters": df}), str(tmp_path))
    expected = df.fillna("").collect()
    assert (
        sorted(lake.read_csv_extract(spark, str(tmp_path))["encounters"].collect())
        == expected
    )
    stored_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("encounters/part-*")
    )
    assert stored_bytes < sum(len(str(value)) for row in expected for value in row) / 2


@pytest.fixture
def run_as_large(configure):
    """Provide a query runner that disables auto-broadcast and AQE and returns the rows and per-shuffle row counts."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    def run(build_query):
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure("spark.sql.adaptive.enabled", "false")
        df = build_query()
        return df.collect(), sorted(
            iter_shuffle_counts(df._jdf.queryExecution().executedPlan())
        )

    return run


@pytest.mark.parametrize("table", ["patients", "encounters", "diagnoses"])
def test_curation_shuffles_only_candidate_orphans_and_duplicates(
    raw, run_as_large, table
):
    subset = Extract(
        {
            "patients": raw["patients"].filter("row_seq < 300"),
            "encounters": raw["encounters"],
        }
    )

    def build_curated_df():
        return curate.curate(
            subset.with_tables(**{table: raw[table]}), STUDY.standards
        )[table]

    expected = build_curated_df().collect()
    actual, shuffle_counts = run_as_large(build_curated_df)
    assert_same_rows(actual, expected)
    assert 0.9 * N_ROWS < len(actual) < N_ROWS and max(shuffle_counts) < N_ROWS / 5


@pytest.mark.parametrize("max_words", [1, key_filters.MAX_WORDS])
def test_key_filter_finds_all_duplicates_across_chunks_even_when_saturated(
    spark, monkeypatch, configure, max_words
):
    monkeypatch.setattr(key_filters, "MAX_WORDS", max_words)
    monkeypatch.setattr(key_filters, "CODES_PER_CHUNK", 700)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    df = spark.range(0, 5200, 1, 2).selectExpr(
        "id", "if(id between 300 and 309, NULL, id % 5000) AS key"
    )
    split_dfs = key_filters.split(
        df, key_filters.build_duplicate_key_filter(df, ["key"])
    )
    unique_ids, candidate_ids = (
        {row.id for row in split_df.collect()} for split_df in split_dfs
    )
    assert (
        candidate_ids >= {*range(200), *range(300, 310), *range(5000, 5200)}
        and unique_ids == set(range(5200)) - candidate_ids
    )


def test_counting_duplicates_shuffles_only_candidate_duplicates(raw, run_as_large):
    rules = [
        rule
        for rule in get_study_rules(STUDY)
        if rule.unique_on and rule.table == "encounters"
    ]
    expected = quality.findings_by_group(raw, STUDY, rules, ["site_id"]).collect()
    expected_with_examples = quality.findings(raw, STUDY, rules).collect()
    actual, shuffle_counts = run_as_large(
        lambda: quality.findings_by_group(
            curate.with_unknown_ids(raw), STUDY, rules, ["site_id"]
        )
    )
    assert_same_rows(actual, expected)
    assert all(row.n_flagged for row in actual) and max(shuffle_counts) < N_ROWS / 5
    assert (
        quality.findings(curate.with_unknown_ids(raw), STUDY, rules).collect()
        == expected_with_examples
    )


def test_counting_orphans_shuffles_only_candidate_orphans(raw, run_as_large):
    subset = raw.with_tables(patients=raw["patients"].filter("row_seq < 300"))
    rules = [
        rule
        for rule in get_study_rules(STUDY)
        if rule.name == "orphan_encounters" and rule.table == "encounters"
    ]
    expected = quality.findings_by_group(subset, STUDY, rules, ["site_id"]).collect()
    actual, shuffle_counts = run_as_large(
        lambda: quality.findings_by_group(
            curate.with_unknown_ids(subset), STUDY, rules, ["site_id"]
        )
    )
    assert_same_rows(actual, expected)
    assert all(row.n_flagged for row in actual) and max(shuffle_counts) < N_ROWS / 5


def test_write_rebalances_only_large_tables_with_many_sites(spark, raw, configure):
    raw = raw.with_tables(
        diagnoses=raw["diagnoses"].withColumn("site_id", expr("string(row_seq % 40)"))
    )
    expected = stages.transform(new_run(spark), raw).collect()
    actual = []
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = capture_physical_plans(
        spark, lambda: actual.extend(stages.transform(new_run(spark), raw).collect())
    )
    rebalance_plans = "".join(
        plan for plan in plans.split("== Physical Plan ==") if "REBALANCE" in plan
    )
    assert set(re.findall(r"/curated/[^/]+/(\w+)", rebalance_plans)) == {"diagnoses"}
    assert actual == expected


def test_write_with_few_sites_skips_sort_and_restores_session_config(
    spark, raw, tmp_path
):
    data_lake = lake.Lake(spark, str(tmp_path))
    patients_extract = Extract({"patients": raw["patients"]})
    plans = capture_physical_plans(
        spark,
        lambda: data_lake.write_curated(patients_extract, unshuffled=["patients"]),
    )
    assert (
        "Sort" not in plans
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    )
    assert_same_rows(
        data_lake.read_curated(["patients"])["patients"].collect(),
        raw["patients"].collect(),
    )
