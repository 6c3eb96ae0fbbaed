"""Queries for the study cohort, its intermediate steps and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators import cohort, sensitivity, utilisation
from cohortmill.operators.curate import curate_for_cohort, curate_table
from cohortmill.queries.inputs import STUDY, load_cohort_inputs, build_study_cohort
from cohortmill.sources.parquet import read_extract, read_table

_START_TABLES = ("patients", "diagnoses", "injections")


def first_qualifying_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each patient's earliest qualifying diagnosis."""
    curated = load_cohort_inputs(spark, data_dir, "patients", "diagnoses")
    diagnosed = cohort.with_demographics(
        cohort.first_diagnoses(curated, STUDY.cohort), curated
    )
    return diagnosed.select("patient_id", "first_dme_date")


def index_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first study drug after diagnosis and its start date.

    Using treatment start as the index date avoids immortal time bias.
    """
    return _load_starters(spark, data_dir).select(
        "patient_id", "index_date", "treatment"
    )


def exposure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each initiator used a study drug during the washout period, and their first-year injection count."""
    return _load_starters(spark, data_dir).select(
        "patient_id", "index_date", "has_prior_use", "injection_count_yr1"
    )


def cohort_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all treatment initiators with their eligibility attributes, before exclusions are applied."""
    demographics = ("sex", "race", "site_id", "birth_date", "age_at_index")
    return _load_starters(spark, data_dir).select(
        "patient_id", "index_date", "treatment", *demographics, "has_prior_use"
    )


def baseline_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each initiator's latest valid acuity measurement in the window up to the index date."""
    return (
        _load_starters_with_outcomes(spark, data_dir)
        .select("patient_id", "baseline_date", "baseline_logmar")
        .dropna()
    )


def followup_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each initiator's valid acuity measurement closest to twelve months after the index date."""
    return (
        _load_starters_with_outcomes(spark, data_dir)
        .select("patient_id", "followup_date", "followup_logmar")
        .dropna()
    )


def time_to_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days to each initiator's first qualifying improvement from baseline, censored at the last measurement."""
    with_followup = _load_starters_with_outcomes(spark, data_dir).dropna(
        subset=["baseline_logmar", "days_last_obs"]
    )
    return with_followup.select(
        "patient_id",
        "days_to_improve",
        "days_last_obs",
        "time_to_event_days",
        "event_observed",
    )


def new_user_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis-ready cohort: adult new users of a study drug, measured at baseline and at twelve months."""
    return build_study_cohort(spark, data_dir)


def site_volume_tertile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site a low, mid or high tertile by cohort patient count, as a proxy for its practice patterns."""
    return cohort.site_volume_tertiles(build_study_cohort(spark, data_dir))


def attrition_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients remaining at each step from the source population to the cohort."""
    return cohort.attrition(
        cohort.screen_patients(load_cohort_inputs(spark, data_dir), STUDY.cohort)
    )


def exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eligibility criterion that each patient fails, or `included`."""
    return cohort.screen_patients(
        load_cohort_inputs(spark, data_dir), STUDY.cohort
    ).select("patient_id", "site_id", "reason")


def cohort_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort sizes and crude effects under alternative washouts, windows and improvement thresholds."""
    return sensitivity.design_sensitivity(load_cohort_inputs(spark, data_dir), STUDY)


def eye_level_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort per treated eye, so that treatment, baseline and follow-up all refer to the same eye."""
    eyes = cohort.eye_level_cohort(load_cohort_inputs(spark, data_dir), STUDY.cohort)
    outcomes = ("baseline_logmar", "followup_logmar", "logmar_change", "improved_12mo")
    return eyes.select(
        "patient_id",
        "eye",
        "index_date",
        "treatment",
        "age_at_index",
        *outcomes,
        "injection_count_yr1",
    )


def treatment_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each patient switched to the other study drug in their first year.

    Arm assignment ignores switching, so this shows how much crossover dilutes the comparison.
    """
    return cohort.completers(
        load_cohort_inputs(spark, data_dir), STUDY.cohort
    ).selectExpr(
        "patient_id",
        "treatment",
        "n_same_drug",
        "n_other_drug",
        "n_other_drug > 0 AS switched",
        "days_to_switch",
    )


def retention_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve-month retention by baseline severity and arm, to detect differential loss to follow-up."""
    return sensitivity.retention_by_severity(
        cohort.eligible_initiators(load_cohort_inputs(spark, data_dir), STUDY.cohort)
    )


def missing_outcome_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound the crude risk difference with best- and worst-case outcomes for patients lost to follow-up."""
    eligible = cohort.eligible_initiators(
        load_cohort_inputs(spark, data_dir), STUDY.cohort
    )
    return sensitivity.missing_outcome_bounds(eligible, STUDY.analysis.comparator)


def site_practice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sites by volume and visit frequency."""
    raw = read_extract(spark, data_dir, ["patients", "encounters"])
    return utilisation.site_practice_profile(
        curate_table(raw, "encounters", STUDY.standards)
    )


def visits_around_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each initiator's encounters in the years before and after the index date, as a measure of utilisation."""
    raw = read_extract(spark, data_dir, [*_START_TABLES, "encounters"])
    initiators = cohort.treatment_initiators(
        curate_for_cohort(raw, STUDY.standards), STUDY.cohort
    )
    return utilisation.visits_around_index(
        initiators, curate_table(raw, "encounters", STUDY.standards), STUDY.cohort
    )


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patient counts per site, monthly and overall, for feasibility checks before curation."""
    return utilisation.approx_active_patients(
        read_table(spark, data_dir, "encounters"), STUDY.standards
    )


def _load_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.treatment_initiators(
        load_cohort_inputs(spark, data_dir, *_START_TABLES), STUDY.cohort
    )


def _load_starters_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    curated = load_cohort_inputs(spark, data_dir)
    return cohort.with_outcomes(
        cohort.treatment_initiators(curated, STUDY.cohort), curated, STUDY.cohort
    )
