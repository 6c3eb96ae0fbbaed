from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col, xxhash64

from cohortmill import Extract, Standards
from cohortmill.operators import curate
from cohortmill.sources.parquet import read_extract
from tests.support import assert_same_rows, make_raw_extract, make_raw_table

STANDARDS = Standards()
DAY = date(2024, 3, 4)
PATIENTS = [
    ("P1", "", "U", None, "S1"),
    ("P1", "1960-01-01", "M", "White", "S2"),
    (None, "1/2/1970", "2", "x", None),
]


def curated(spark, table, rows):
    return curate.curate_table(
        make_raw_extract(spark, **{"patients": PATIENTS, table: rows}), table, STANDARDS
    ).collect()


def test_patient_deduplication_keeps_first_record_even_if_less_complete(spark):
    assert_same_rows(
        curated(spark, "patients", PATIENTS),
        [("P1", None, None, "", "S1"), ("", date(1970, 1, 2), "F", "x", "")],
    )


def test_encounter_deduplication_keeps_first_valid_record(spark):
    rows = [
        ("E1", "P1 ", "never", "a", "S1"),
        ("E1", "P1", "never", "b", "S1"),
        ("E1", "P1", "2024-03-04", "c", "S1"),
        ("E1", "P1", "2020-01-01", "d", "S1"),
        (None, "", "2024-03-04", "e", None),
    ]
    assert_same_rows(
        curated(spark, "encounters", rows),
        [("E1", "P1", DAY, "c", "S1"), ("", "", DAY, "e", "")],
    )
    orphans_df = curate.find_orphan_rows(
        make_raw_extract(spark, patients=PATIENTS, encounters=rows),
        "encounters",
        STANDARDS,
    )
    assert orphans_df.collect() == [(0, "E1", "P1 ", None, "a", "S1")]


def test_diagnoses_are_deduplicated_after_normalization(spark):
    rows = [
        ("P1", "e11311", "03/04/2024", "S9"),
        ("P1", "E11.311", "4-mar-2024", "S1"),
        ("P1", "nan", "2024-03-04", "S1"),
    ]
    assert curated(spark, "diagnoses", rows) == [("P1", "E11.311", DAY, "S9")]


def test_acuity_deduplication_keeps_first_record_even_if_implausible(spark):
    rows = [
        ("P1", value, "2024-03-04", eye, "S1")
        for value, eye in (("20/10", "OD"), ("20/20", "OD"), ("20/2000", "od"))
    ]
    expected = [
        ("P1", "20/10", DAY, "OD", "S1", None),
        ("P1", "20/2000", DAY, "od", "S1", 2.0),
    ]
    assert_same_rows(curated(spark, "visual_acuity", rows), expected)


def test_drug_names_are_trimmed_and_unexpected_columns_pass_through(spark):
    rows = [
        ("P1", drug, "2024-03-04", "OD", "S1", dose)
        for drug, dose in (("\xa0Drug A\t", None), ("Drug A", "2"), ("drug a", "3"))
    ]
    raw = make_raw_extract(spark, patients=PATIENTS).with_tables(
        injections=make_raw_table(spark, "injections", rows, ["dose.mg"])
    )
    expected = [
        ("P1", "Drug A", DAY, "OD", "S1", ""),
        ("P1", "drug a", DAY, "OD", "S1", "3"),
    ]
    assert_same_rows(
        curate.curate_table(raw, "injections", STANDARDS).collect(), expected
    )


def test_curation_is_idempotent(spark, small_dir):
    first_pass = curate.curate(
        read_extract(spark, small_dir, ["patients", "diagnoses"]), STANDARDS
    )
    string_tables = {
        name: df.select(
            xxhash64(*df.columns).alias("row_seq"),
            *[col(c).cast("string") for c in df.columns],
        )
        for name, df in first_pass.tables.items()
    }
    assert_same_rows(
        curate.curate(Extract(string_tables), STANDARDS)["diagnoses"].collect(),
        first_pass["diagnoses"].collect(),
    )
