"""Inject known faults into the raw tables to test quality rules and cleaning steps at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortmill.extract import ROW_SEQ, TABLES
from cohortmill.operators import faults
from cohortmill.operators.relational import union_all
from cohortmill.operators.standardize import union_date_columns
from cohortmill.queries.inputs import STUDY
from cohortmill.sources.parquet import read_extract, read_table

SEED = 1


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate a sample of injection records to test the duplicate rule."""
    faulty_df = faults.plant_duplicates(read_table(spark, data_dir, "injections"), SEED)
    return faulty_df.select(
        ROW_SEQ, "is_copy", *TABLES["injections"].required, "lot_number"
    )


def inject_date_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift a sample of injection dates back by over a year to test the treatment-before-diagnosis rule."""
    shifted_df = faults.shift_injection_dates(
        read_table(spark, data_dir, "injections"), STUDY.standards, SEED
    )
    return shifted_df.select(
        ROW_SEQ, "patient_id", "original_date", "injection_date", "planted"
    )


def inject_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add encounters with unknown patient IDs to test the orphan rule and the quarantine."""
    raw = read_extract(spark, data_dir, ["patients", "encounters"])
    faulty_df = faults.plant_orphans(raw["encounters"], raw["patients"], SEED)
    return faulty_df.select(ROW_SEQ, "is_copy", *TABLES["encounters"].required)


def inject_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sex and acuity values, with a sample replaced by invalid ones to test the value rules."""
    fault_specs = {
        "patients": ("sex", faults.BAD_SEX_VALUES, faults.BAD_SEX_RATE),
        "visual_acuity": (
            "va_snellen",
            faults.BAD_ACUITY_VALUES,
            faults.BAD_ACUITY_RATE,
        ),
    }
    raw = read_extract(spark, data_dir, fault_specs)
    return union_all(
        faults.plant_bad_values(raw[table], column, values, rate, SEED).select(
            lit(table).alias("table_name"),
            ROW_SEQ,
            "original_value",
            col(column).alias("new_value"),
            "planted",
        )
        for table, (column, values, rate) in fault_specs.items()
    )


def inject_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a sample of diagnosis codes in other source systems' formats to test code standardisation."""
    variants_df = faults.respell_codes(read_table(spark, data_dir, "diagnoses"), SEED)
    return variants_df.select(ROW_SEQ, "clean_code", "variant", "diagnosis_code")


def render_dates_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each date in its site's declared format and flag whether it round-trips through the parser."""
    dates_df = union_date_columns(read_extract(spark, data_dir), STUDY.standards)
    formatted_df = faults.format_dates_by_site(
        dates_df, read_table(spark, data_dir, "site_formats"), STUDY.standards
    )
    return formatted_df.select(
        "table_name", ROW_SEQ, "parsed_date", "date_text", "reads_back"
    )


def inject_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one site adding lot numbers to its injection records to test the schema checks."""
    drifted_df = faults.start_sending_lots(
        read_table(spark, data_dir, "injections"), STUDY.standards, SEED
    )
    return drifted_df.select(
        ROW_SEQ, *TABLES["injections"].required, "lot_number", "planted"
    )


def fault_detection_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the injected rows, and those detected by the matching rule, for each of four fault types."""
    raw = read_extract(
        spark, data_dir, ["patients", "encounters", "diagnoses", "injections"]
    )
    return faults.evaluate_fault_detection(raw, STUDY, SEED)
