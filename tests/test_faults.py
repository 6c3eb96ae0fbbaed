"""Test that injected faults occur at the configured rates, are deterministic per seed, and are reversible or detectable."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from cohortmill import Standards
from cohortmill.functions import codes
from cohortmill.operators import faults
from cohortmill.queries import faults as queries
from cohortmill.runtime import create_local_df
from cohortmill.sources.parquet import read_table
from tests.support import assert_same_rows, run_duckdb_query, make_raw_extract


def approx_expected_count(n, rate):
    return pytest.approx(n * rate, abs=4 * math.sqrt(n * rate))


def test_injected_duplicates_depend_on_seed_not_row_order(spark, medium_dir):
    source_df = read_table(spark, medium_dir, "injections")

    def collect_duplicates(df, seed):
        return set(
            faults.plant_duplicates(df, seed)
            .filter("is_copy")
            .drop("is_copy")
            .collect()
        )

    assert (
        collect_duplicates(source_df, 1)
        == collect_duplicates(source_df.repartition(5), 1)
        != collect_duplicates(source_df, 2)
    )
    assert len(collect_duplicates(source_df, 1)) == approx_expected_count(
        source_df.count(), 0.015
    )
    originals_df = (
        queries.inject_duplicates(spark, medium_dir)
        .filter("NOT is_copy")
        .drop("is_copy")
    )
    assert_same_rows(originals_df.collect(), source_df.collect())


def test_orphan_ids_do_not_collide_with_existing_ids(spark):
    existing_ids = ["ORPHAN", "ORPHAN-0", "ORPHAN-1", "ORPHAN-1-1", "", None]
    raw = make_raw_extract(
        spark,
        patients=[(i, "", "", "", "") for i in existing_ids],
        encounters=[(i, i, "d", None, "s") for i in existing_ids],
    )
    rows = faults.plant_orphans(
        raw["encounters"], raw["patients"], seed=1, rate=1.0
    ).collect()
    assert [row[:-1] for row in rows if not row.is_copy] == raw["encounters"].collect()
    for column in ("encounter_id", "patient_id"):
        assert len(
            {row[column] for row in rows if row.is_copy} - set(existing_ids)
        ) == len(existing_ids)
    assert {row[3:6] for row in rows} == {("d", None, "s")}


def test_inject_date_shift(spark, medium_dir):
    rows = queries.inject_date_shift(spark, medium_dir).collect()
    dated_rows = [row for row in rows if row.original_date]
    assert (
        sum(row.planted for row in rows)
        == sum(row.planted for row in dated_rows)
        == approx_expected_count(len(dated_rows), 0.02)
    )
    assert all(
        row.original_date - row.injection_date == timedelta(400 * row.planted)
        for row in dated_rows
    )


def test_inject_bad_values(spark, data_root):
    result_df = queries.inject_bad_values(spark, f"{data_root}/sf0.1")
    assert result_df.filter(
        "NOT planted AND NOT original_value <=> new_value"
    ).isEmpty()
    row_counts = dict(result_df.groupBy("table_name").count().collect())
    expected = {
        ("patients", value): approx_expected_count(row_counts["patients"], 0.006 / 3)
        for value in ("", "U", "Unknown")
    }
    for value in ("20/0", "0/20", "-1", "20/2000"):
        expected["visual_acuity", value] = approx_expected_count(
            row_counts["visual_acuity"], 0.003 / 4
        )
    assert (
        dict(
            Counter(
                map(
                    tuple,
                    result_df.filter("planted")
                    .select("table_name", "new_value")
                    .collect(),
                )
            )
        )
        == expected
    )


def test_normalization_reverts_every_code_variant(spark, medium_dir):
    rows = (
        queries.inject_code_variants(spark, medium_dir)
        .withColumn("again", codes.normalize_icd10("diagnosis_code"))
        .collect()
    )
    assert all(row.again == row.clean_code for row in rows)
    assert {row.variant for row in rows if row.clean_code is None} == {"none"}
    code_by_variant = {
        row.variant: row.diagnosis_code for row in rows if row.clean_code == "H35.81"
    }
    assert code_by_variant == {
        "none": "H35.81",
        "lower": "h35.81",
        "dash": "H35-81",
        "no_dot": "H3581",
        "padded": " H35.81 ",
    }
    counts = Counter(row.variant for row in rows if row.clean_code)
    assert all(
        counts[variant] == approx_expected_count(counts.total(), rate)
        for variant, rate in faults.CODE_VARIANT_RATES.items()
    )


def test_dates_use_declared_site_format(spark):
    site_formats = [
        *((fmt, fmt) for fmt in Standards().date_formats),
        ("", "MM/DD/YYYY"),
        ("odd", "YYMMDD"),
    ]
    expected = {
        "YYYY-MM-DD": ("0987-03-05", True),
        "MM/DD/YYYY": ("03/05/0987", True),
        "DD-Mon-YYYY": ("05-Mar-0987", True),
        "YYYY/MM/DD": ("0987/03/05", True),
        "DD/MM/YYYY": ("05/03/0987", False),
        "odd": ("0987-03-05", True),
        "unlisted": ("0987-03-05", True),
        None: ("03/05/0987", True),
    }
    rows = [
        *((i, site, date(987, 3, 5)) for i, site in enumerate(expected)),
        (9, "odd", None),
    ]
    dates_df = create_local_df(
        spark, rows, "row_seq bigint, site_id string, parsed_date date"
    )
    formatted_df = faults.format_dates_by_site(
        dates_df,
        create_local_df(spark, site_formats, "site_id string, date_format string"),
        Standards(),
    )
    assert formatted_df.orderBy("row_seq").select(
        "date_text", "reads_back"
    ).collect() == [*expected.values(), ("", True)]


def test_only_ambiguous_day_first_dates_fail_round_trip(spark, small_dir):
    misparsed_rows = (
        queries.render_dates_by_site(spark, small_dir)
        .filter(~col("reads_back"))
        .collect()
    )
    assert misparsed_rows and all(
        r.date_text == f"{r.parsed_date:%d/%m/%Y}" and r.parsed_date.day <= 12
        for r in misparsed_rows
    )


def test_schema_drift_populates_lot_number_for_one_site_from_start_date(
    spark, small_dir
):
    parsed_dates = run_duckdb_query(small_dir, "standardize_dates").filter(
        "table_name = 'injections'"
    )
    date_by_row_seq = dict(parsed_dates.select("row_seq, parsed_date").fetchall())
    for row in queries.inject_schema_drift(spark, small_dir).collect():
        assert row.planted == (
            row.site_id == "SITE_05"
            and (date_by_row_seq[row.row_seq] or date.min) >= date(2023, 7, 1)
        )
        assert (
            re.fullmatch(r"LOT-\d{4}", row.lot_number)
            if row.planted
            else row.lot_number is None
        )
