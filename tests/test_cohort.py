"""Test the boundaries of every time window and eligibility criterion, with one synthetic patient per case."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from cohortmill import CohortDefinition, Standards
from cohortmill.operators import cohort
from cohortmill.operators.curate import curate_for_cohort
from cohortmill.runtime import materialize, create_local_df
from tests.support import assert_same_rows, collect_by_key, make_raw_extract

DEFINITION = CohortDefinition()
DEFAULT_PATIENT = {
    "age_days": 20_000,
    "sex": "F",
    "code": "H35.81",
    "doses": [(0, "Drug B", "OD")],
    "readings": [(0, "20/80", "OD"), (365, "20/40", "OD")],
}

# Case name -> (overrides of DEFAULT_PATIENT, expected column values). Every patient is diagnosed on day 0.
PATIENTS = {
    "usual": (
        {},
        {
            "reason": "included",
            "improved_12mo": 1,
            "time_to_event_days": 365,
            "injection_count_yr1": 1,
        },
    ),
    "near miss of a code": ({"code": "E11.3111"}, {"reason": "no_diagnosis"}),
    "other drug": (
        {"doses": [(0, "Drug C", "OD"), (0, "drug a", "OD")]},
        {"reason": "no_index", "ever_treated": False},
    ),
    "treated only before": (
        {"doses": [(-1, "Drug A", "OD")]},
        {"reason": "no_index", "ever_treated": True},
    ),
    "both drugs at once": (
        {
            "doses": [
                (0, "Drug B", "OD"),
                (0, "Drug A", "OS"),
                (365, "Drug B", "OD"),
                (366, "Drug B", "OD"),
            ]
        },
        {"treatment": "Drug A", "injection_count_yr1": 3},
    ),
    "inside washout": (
        {"doses": [(-365, "Drug A", "OS"), (0, "Drug B", "OD")]},
        {"reason": "prior_use"},
    ),
    "outside washout": (
        {"doses": [(-366, "Drug A", "OD"), (0, "Drug B", "OD")]},
        {"reason": "included"},
    ),
    "almost 18": ({"age_days": 6574}, {"reason": "age"}),
    "just 18": ({"age_days": 6575}, {"reason": "included"}),
    "almost 95": ({"age_days": 34_698}, {"reason": "included"}),
    "just 95": ({"age_days": 34_699}, {"reason": "age"}),
    "no birth date": ({"age_days": None, "sex": ""}, {"reason": "unknown_birth_date"}),
    "no sex": ({"sex": "U"}, {"reason": "unknown_sex"}),
    "misses baseline": (
        {"readings": [(day, "20/80", "OD") for day in (-31, 1, 365)]},
        {"reason": "no_baseline"},
    ),
    "misses follow-up": (
        {"readings": [(day, "20/80", "OD") for day in (0, 274, 456)]},
        {"reason": "no_followup"},
    ),
    "early edges": (
        {"readings": [(-30, "20/80", "OD"), (275, "20/80", "OD")]},
        {"reason": "included"},
    ),
    "late edge": (
        {"readings": [(0, "20/80", "OD"), (455, "20/80", "OD"), (456, "20/20", "OD")]},
        {"reason": "included", "time_to_event_days": 455, "event_observed": 0},
    ),
    "ties": (
        {
            "readings": [
                (0, "20/80", "OD"),
                (0, "20/200", None),
                (370, "20/20", "OD"),
                (360, "20/40", "OS"),
                (365, "CF", "OD"),
            ]
        },
        {"baseline_logmar": 1.0, "followup_logmar": math.log10(2)},
    ),
    "relapse": (
        {"readings": [(0, "20/80", "OD"), (90, "20/40", "OS"), (365, "20/80", "OD")]},
        {"improved_12mo": 0, "event_observed": 1, "time_to_event_days": 90},
    ),
    "one short line": (
        {"readings": [(0, "20/25", "OD"), (365, "20/20", "OD")]},
        {"improved_12mo": 0, "event_observed": 0},
    ),
}


def date_at_offset(offset_days):
    return (date(2023, 6, 1) + timedelta(offset_days)).isoformat()


@pytest.fixture(scope="module")
def curated(spark):
    patients = {
        name: DEFAULT_PATIENT | overrides for name, (overrides, _) in PATIENTS.items()
    }.items()
    raw = make_raw_extract(
        spark,
        patients=[
            (
                name,
                p["age_days"] and date_at_offset(-p["age_days"]),
                p["sex"],
                "White",
                "S1",
            )
            for name, p in patients
        ],
        diagnoses=[
            *((name, p["code"], date_at_offset(0), "S2") for name, p in patients),
            ("stranger", "H35.81", date_at_offset(0), "S2"),
        ],
        injections=[
            (name, drug, date_at_offset(day), eye, "S2")
            for name, p in patients
            for day, drug, eye in p["doses"] * 2
        ],
        visual_acuity=[
            (name, value, date_at_offset(day), eye, "S2")
            for name, p in patients
            for day, value, eye in p["readings"]
        ],
    )
    return curate_for_cohort(raw, Standards())


@pytest.fixture(scope="module")
def screened(curated):
    return materialize(cohort.screen_patients(curated, DEFINITION))


@pytest.fixture(scope="module")
def found(screened):
    return collect_by_key(screened, "patient_id")


@pytest.mark.parametrize("name", PATIENTS)
def test_patient_screening_matches_expected_values(found, name):
    expected = PATIENTS[name][1]
    assert {column: found[name][column] for column in expected} == approx(expected)


def test_cohort_matches_patients_included_by_screening(curated, screened, found):
    assert set(found) == set(PATIENTS)
    assert_same_rows(
        cohort.new_user_cohort(curated, DEFINITION).collect(),
        cohort.included(screened).collect(),
    )


def test_attrition(screened):
    assert [row[2:] for row in cohort.attrition(screened).collect()] == [
        (20, None, None),
        (19, 1, 95.0),
        (18, 1, 94.7),
        (10, 8, 55.6),
    ]
    assert [row[2:] for row in cohort.attrition(screened.limit(0)).collect()] == [
        (0, None, None),
        *[(0, 0, None)] * 3,
    ]


def test_custom_cohort_definition_is_applied(curated):
    definition = CohortDefinition(
        study_drugs=("Drug B", "Drug C"), min_age=60, under_age=200, min_logmar_gain=0.5
    )
    rows = (
        cohort.new_user_cohort(curated, definition)
        .select("patient_id", "improved_12mo")
        .collect()
    )
    assert dict(rows) == {"almost 95": 0, "just 95": 0}


def test_eye_level_cohort_evaluates_each_eye_independently(curated):
    eyes = collect_by_key(
        cohort.eye_level_cohort(curated, DEFINITION), "patient_id", "eye"
    )
    assert ("inside washout", "OD") in eyes and ("both drugs at once", "OS") not in eyes
    assert eyes["both drugs at once", "OD"].treatment == "Drug B"
    assert eyes["ties", "OD"].logmar_change == approx(math.log10(4))


@pytest.mark.parametrize(
    ("sizes", "labels"),
    [
        ([4], "high"),
        ([5, 5], "mid high"),
        ([6, 4, 2], "high mid low"),
        ([1] * 8, "low low mid mid mid high high high"),
    ],
)
def test_site_tertiles(spark, sizes, labels):
    df = create_local_df(
        spark,
        [(f"S{site}",) for site, size in enumerate(sizes) for _ in range(size)],
        "site_id string",
    )
    assert [
        row.site_volume_tertile
        for row in sorted(cohort.site_volume_tertiles(df).collect())
    ] == labels.split()


def test_strata_are_unchanged_when_sites_exceed_broadcast_limit(
    spark, without_broadcasts, monkeypatch
):
    df = spark.range(200).selectExpr(
        "id AS patient_id", "string(int(sqrt(id))) AS site_id", "id / 2 AS age_at_index"
    )
    expected = cohort.with_strata(df).collect()
    monkeypatch.setattr(cohort, "MAX_BROADCAST_SITES", 3)
    assert_same_rows(cohort.with_strata(df).collect(), expected)
