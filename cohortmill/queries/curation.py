"""Queries for standardised columns and curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortmill.extract import ROW_SEQ, TABLES
from cohortmill.functions import acuity, codes
from cohortmill.functions.text import null_to_empty
from cohortmill.operators.curate import curate_table, find_orphan_rows
from cohortmill.operators.standardize import union_date_columns, with_logmar
from cohortmill.plans import stages
from cohortmill.queries.inputs import STUDY, new_run
from cohortmill.runtime import materialize
from cohortmill.sources.parquet import read_extract, read_table


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date value in the extract with its parsed date, to audit the parser on real exports."""
    return union_date_columns(read_extract(spark, data_dir), STUDY.standards).drop(
        "site_id"
    )


def standardize_icd10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw diagnosis code with its upper-case dotted form, used to match code lists across sites."""
    return read_table(spark, data_dir, "diagnoses").select(
        ROW_SEQ,
        null_to_empty("diagnosis_code").alias("raw_code"),
        codes.normalize_icd10("diagnosis_code").alias("diagnosis_code"),
    )


def standardize_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sex value with its standardised code: M, F or null."""
    patients = read_table(spark, data_dir, "patients")
    return patients.select(
        ROW_SEQ, null_to_empty("sex").alias("raw_sex"), codes.sex("sex").alias("sex")
    )


def snellen_to_logmar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each Snellen fraction to logMAR and a letter score, both of which can be averaged."""
    return with_logmar(read_table(spark, data_dir, "visual_acuity")).select(
        ROW_SEQ,
        null_to_empty("va_snellen").alias("va_snellen"),
        "logmar",
        acuity.logmar_to_letters(col("logmar")).alias("letters"),
    )


def snap_to_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each acuity to the nearest standard chart line, so that measurements from other charts can be tabulated."""
    measurements = with_logmar(read_table(spark, data_dir, "visual_acuity"))
    return measurements.withColumn(
        "line", acuity.nearest_chart_line(col("logmar"))
    ).select(ROW_SEQ, "logmar", "line.*")


def curate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed patient records, deduplicated to each patient's first registration."""
    return _load_curated_table(spark, data_dir, "patients")


def curate_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses of registered patients, deduplicated by patient, standardised code and date."""
    return _load_curated_table(spark, data_dir, "diagnoses")


def curate_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated encounters that have a date and a registered patient."""
    return _load_curated_table(spark, data_dir, "encounters")


def curate_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return injections of registered patients, deduplicated by patient, drug, date and eye."""
    return _load_curated_table(spark, data_dir, "injections")


def curate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acuity measurements of registered patients, deduplicated by patient, date and eye.

    Implausible measurements are retained with a null `logmar`.
    """
    measurements = _load_curated_table(spark, data_dir, "visual_acuity")
    return measurements.select(
        *TABLES["visual_acuity"].key, "va_snellen", "logmar", "site_id"
    )


def quarantine_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters with unknown patient IDs, and quarantine them as CSV for their sites to review."""
    raw = read_extract(spark, data_dir, ["patients", "encounters"])
    orphans = materialize(find_orphan_rows(raw, "encounters", STUDY.standards))
    stages.quarantine(new_run(spark), orphans)
    return orphans


def _load_curated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return curate_table(
        read_extract(spark, data_dir, {"patients", table}), table, STUDY.standards
    )
