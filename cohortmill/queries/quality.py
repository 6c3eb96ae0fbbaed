"""Data quality findings for the raw extract, by rule category and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators import quality
from cohortmill.operators.rules import get_study_rules
from cohortmill.operators.standardize import union_date_columns
from cohortmill.queries.inputs import STUDY
from cohortmill.sources.parquet import read_extract


def missing_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a missing patient ID and patients with a missing birth date or sex."""
    return _findings(
        spark, data_dir, "missing_patient_id", "missing_birth_date", "missing_sex"
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that duplicate an earlier record, for example because a site resent an export."""
    return _findings(spark, data_dir, "duplicate_records")


def orphan_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in each event table that reference an unknown patient."""
    return _findings(spark, data_dir, "orphan_encounters")


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty date values that cannot be parsed with any accepted format."""
    return _findings(spark, data_dir, "unparseable_dates")


def treatment_before_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count injections dated before the related diagnosis. A high count suggests misparsed dates or a bad join."""
    return _findings(spark, data_dir, "treatment_before_diagnosis")


def diagnosis_before_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses dated before the patient's birth, usually caused by a year assigned to the wrong century."""
    return _findings(spark, data_dir, "diagnosis_before_birth")


def plausible_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range acuities and ages, and events dated after the data cutoff."""
    return _findings(
        spark,
        data_dir,
        "va_out_of_range",
        "followup_beyond_data_cutoff",
        "implausible_age",
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the extract passes the quality gate, with the rules that determined the result."""
    return quality.evaluate_gate(
        quality.build_report(read_extract(spark, data_dir), STUDY)
    )


def quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each row-level rule per site to identify which export caused a warning or failure."""
    return quality.findings_by_group(
        read_extract(spark, data_dir), STUDY, get_study_rules(STUDY), by=["site_id"]
    )


def date_order_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sites that use day-first dates, which can be silently misparsed as month-first."""
    return quality.date_order_by_site(
        union_date_columns(read_extract(spark, data_dir), STUDY.standards)
    )


def _findings(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    rules = [rule for rule in get_study_rules(STUDY) if rule.name in names]
    raw = read_extract(
        spark, data_dir, {table for rule in rules for table in rule.reads}
    )
    return quality.findings(raw, STUDY, rules).drop("detail")
