"""Test each quality rule by injecting one defect into a clean two-patient extract, and test status assignment."""

from __future__ import annotations

from pyspark.sql.functions import lit

from cohortmill import Extract, Study
from cohortmill.extract import TABLES
from cohortmill.operators import quality, schema
from cohortmill.operators.rules import get_study_rules
from cohortmill.operators.standardize import union_date_columns
from cohortmill.runtime import create_local_df
from cohortmill.sources.lake import Lake
from tests.support import collect_by_key, make_raw_extract

STUDY = Study()
CLEAN_TABLES = {
    "patients": [
        ("P1", "1960-01-01", "M", "White", "S1"),
        ("P2", "1970-01-01", "F", "Asian", "S1"),
    ],
    "encounters": [
        ("E1", "P1", "2024-01-01", "outpatient", "S1"),
        ("E2", "P2", "2024-01-01", "outpatient", "S1"),
    ],
    "diagnoses": [
        ("P1", "E11.311", "2024-01-01", "S1"),
        ("P2", "e11-311", "2024-01-01", "S1"),
    ],
    "injections": [
        ("P1", "Drug A", "2024-02-01", "OD", "S1"),
        ("P2", "Drug C", "2024-01-01", "OS", "S1"),
    ],
    "visual_acuity": [
        ("P1", "20/40", "2025-12-31", "OD", "S1"),
        ("P2", "20/2000", "2024-02-01", "OS", "S1"),
    ],
}

# Maps each (table, column, value) injected into the second row to the expected findings and their examples.
DEFECTS = {
    ("patients", "race", ""): {},
    ("patients", "sex", "female"): {("missing_sex", "patients"): ["female"]},
    ("patients", "birth_date", " "): {("missing_birth_date", "patients"): ["P2"]},
    ("patients", "birth_date", "1900-01-01"): {("implausible_age", "patients"): ["P2"]},
    ("patients", "birth_date", "2065-01-01"): {
        ("implausible_age", "patients"): ["P2"],
        ("diagnosis_before_birth", "diagnoses"): ["P2"],
    },
    ("encounters", "encounter_id", "E1"): {("duplicate_records", "encounters"): ["E1"]},
    ("encounters", "patient_id", "p2"): {("orphan_encounters", "encounters"): ["p2"]},
    ("diagnoses", "patient_id", None): {
        ("orphan_encounters", "diagnoses"): [""],
        ("missing_patient_id", "diagnoses"): [],
    },
    ("diagnoses", "diagnosis_date", "NaT"): {
        ("unparseable_dates", "diagnoses.diagnosis_date"): ["NaT"]
    },
    ("injections", "injection_date", "12/31/2023"): {
        ("treatment_before_diagnosis", "injections"): ["P2"]
    },
    ("injections", "injection_date", "1-JAN-2026"): {
        ("followup_beyond_data_cutoff", "injections.injection_date"): ["1-JAN-2026"]
    },
    ("visual_acuity", "va_snellen", "20/10"): {
        ("va_out_of_range", "visual_acuity"): ["20/10"]
    },
    ("visual_acuity", "va_snellen", None): {("va_out_of_range", "visual_acuity"): [""]},
}


def test_each_defect_produces_only_expected_findings_in_its_own_extract(spark):
    tables = {}
    for name, spec in TABLES.items():
        rows = []
        for trial, (table, column, value) in enumerate(DEFECTS):
            second_row = dict(zip(spec.required, CLEAN_TABLES[name][1])) | (
                {column: value} if table == name else {}
            )
            rows += [
                (trial, 2, *second_row.values()),
                (trial, 1, *CLEAN_TABLES[name][0]),
            ]
        tables[name] = create_local_df(
            spark,
            rows,
            f"trial int, row_seq bigint, {' string, '.join(spec.required)} string",
        )
    headers = [
        (trial, name, list(spec.required))
        for trial in range(len(DEFECTS))
        for name, spec in TABLES.items()
    ]
    layout_df = create_local_df(
        spark, headers, "trial int, table_name string, column_names array<string>"
    )
    findings = quality.build_report(
        Extract(tables, ("trial",), layout_df), STUDY
    ).collect()

    assert len(findings) == 32 * len(DEFECTS)
    for trial, expected in enumerate(DEFECTS.values()):
        violations = [
            row for row in findings if row.trial == trial and row.status != "PASS"
        ]
        assert {
            (row.rule, row.table_name): row.examples for row in violations
        } == expected
        assert all(
            (row.n_flagged, row.n_total, row.rate, row.status) == (1, 2, 0.5, "FAIL")
            for row in violations
        )


def test_empty_tables_pass_and_schema_drift_is_reported(spark):
    raw = make_raw_extract(spark, patients=CLEAN_TABLES["patients"])
    raw = raw.with_tables(
        injections=raw["injections"].drop("eye"),
        patients=raw["patients"].withColumn("zip", lit("")),
    )
    report_df = quality.build_report(raw, STUDY)
    findings = collect_by_key(report_df, "rule", "table_name")
    assert findings["duplicate_records", "encounters"][3:7] == ("PASS", 0, 0, 0.0)
    assert findings["schema_drift", "injections"][3:10] == (
        "FAIL",
        1,
        5,
        0.0,
        None,
        None,
        [],
    )
    decision = quality.evaluate_gate(
        create_local_df(spark, findings.values(), report_df.schema)
    ).first()
    assert tuple(decision) == (32, 30, 1, 1, "FAIL", ["schema_drift"], ["schema_drift"])


def test_status_escalates_only_when_rate_exceeds_threshold(spark):
    cases = [
        (1, 100, 0.01, 0.05),
        (5, 100, 0.01, 0.05),
        (50_001, 10**6, 0.01, 0.05),
        (0, 0, 0.0, 0.0),
        (9, 9, None, None),
    ]
    counts_df = create_local_df(
        spark,
        cases,
        "n_flagged bigint, n_total bigint, threshold_warn double, threshold_fail double",
    )
    assert [
        row.status for row in quality.with_rate_and_status(counts_df).collect()
    ] == ["PASS", "WARN", "FAIL", "PASS", "PASS"]


def test_counts_all_duplicates_and_reports_earliest_as_examples(spark):
    patient_ids = ["A", "B", "B", *["A"] * 40, None, ""]
    raw = make_raw_extract(
        spark,
        patients=[(pid, "", "", "", f"S{i % 2}") for i, pid in enumerate(patient_ids)],
    )
    raw = raw.with_tables(patients=raw["patients"].repartition(5))
    rules = [
        r
        for r in get_study_rules(STUDY)
        if (r.name, r.table) == ("duplicate_records", "patients")
    ]
    finding = quality.findings(raw, STUDY, rules).first()
    assert (finding.n_flagged, finding.examples) == (42, ["B", "A", "A", "A", "A"])
    site_findings = collect_by_key(
        quality.findings_by_group(raw, STUDY, rules, by=["site_id"]), "site_id"
    )
    assert {
        site: (row.n_flagged, row.n_total) for site, row in site_findings.items()
    } == {"S0": (22, 23), "S1": (20, 22)}


def test_detects_day_first_date_format_per_site(spark):
    dates_by_site = {
        "european": [
            "13/04/2024",
            " 25/12/2023",
            "03/04/2024",
            "5/6/2024",
            "07/07/2024",
            "31/02/2024",
        ],
        "american": ["04/13/2024", "03/04/2024"],
        "unclear": ["03/04/2024"],
        "iso": ["2024-03-04", "2024/03/04"],
    }
    raw = make_raw_extract(
        spark,
        patients=[
            ("P", date, "", "", site)
            for site, dates in dates_by_site.items()
            for date in dates
        ],
    )
    assert sorted(
        quality.date_order_by_site(union_date_columns(raw, STUDY.standards)).collect()
    ) == [
        ("american", 0, 1, 1, "month_first", 0),
        ("european", 2, 0, 2, "day_first", 2),
        ("unclear", 0, 0, 1, "unknown", None),
    ]


def test_fingerprints_ignore_column_order(spark):
    raw = make_raw_extract(spark)
    reordered_df = raw["patients"].select(*raw["patients"].columns[::-1])
    schema_checks = collect_by_key(
        schema.check_columns(raw.with_tables(patients=reordered_df).layout()),
        "table_name",
    )
    assert schema_checks["patients"].schema_fingerprint == "7db3b6849bd3"
    assert schema_checks["injections"].schema_fingerprint == "15b7ac1bb058"
