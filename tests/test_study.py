from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from cohortmill import AnalysisPlan, CohortDefinition, CustomRule, Study, Threshold
from cohortmill.cli import load_study


def test_config_overrides_round_trip_and_change_parameter_hash():
    study = Study.from_dict(
        {
            "version": "v2",
            "standards": {"data_cutoff": "2024-06-30"},
            "cohort": {"study_drugs": ["Drug B", "Drug C"]},
            "thresholds": {"missing_sex": {"warn": 0.2}},
        }
    )
    assert study.standards.data_cutoff == date(2024, 6, 30)
    assert study.thresholds["missing_sex"] == Threshold(0.2, None)
    assert (
        study.thresholds["duplicate_records"] == Study().thresholds["duplicate_records"]
    )
    assert Study.from_dict(study.to_dict()) == study
    assert (
        study.parameter_hash
        != Study().parameter_hash
        == Study.from_dict({}).parameter_hash
    )


def test_example_config_matches_defaults():
    example = load_study(str(Path(__file__).parents[1] / "examples" / "study.toml"))
    assert example == Study() and example.parameter_hash == Study().parameter_hash


@pytest.mark.parametrize(
    "build",
    [
        lambda: Threshold(0.5, 0.1),
        lambda: CohortDefinition(study_drugs=()),
        lambda: CohortDefinition(tolerance_days=365),
        lambda: AnalysisPlan(alpha=0),
        lambda: AnalysisPlan(confounders=("injection_count_yr1",)),
        lambda: Study(custom_rules=(CustomRule("ungraded", "patients", "race = ''"),)),
        lambda: Study.from_dict({"cohort": {"washout": 10}}),
    ],
)
def test_invalid_config_is_rejected(build):
    with pytest.raises((ValueError, TypeError)):
        build()
