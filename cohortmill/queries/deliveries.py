"""Queries over files uploaded by individual practices and the manifests of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators import audit, intake
from cohortmill.plans.audit_table import AuditTable
from cohortmill.runtime import materialize, new_workspace
from cohortmill.sources.parquet import read_table


def file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each landed file to a clinical table based only on its path."""
    routed = intake.route_files(read_table(spark, data_dir, "landed_files"))
    return routed.select(
        "file_id", "object_key", "table_name", "failed_check", "status"
    )


def file_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed file has a readable header, the required columns and enough rows."""
    file_checks = intake.preflight_files(read_table(spark, data_dir, "landed_files"))
    columns = ("schema_fingerprint", "missing_columns", "unexpected_columns")
    return file_checks.select(
        "file_id", "table_name", "status", "failed_check", "data_rows", *columns
    )


def batch_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the files covered by each arrival notice pass preflight before expensive processing starts."""
    file_checks = intake.preflight_files(read_table(spark, data_dir, "landed_files"))
    return intake.preflight_triggers(
        read_table(spark, data_dir, "arrival_notices"), file_checks
    )


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all delivered table files as strings, mapping columns by each file's own header."""
    return intake.scan_records(read_table(spark, data_dir, "landed_files"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table file with the sender's previous delivery to detect format or volume drift."""
    return intake.drift_between_loads(read_table(spark, data_dir, "landed_files"))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all manifests into a stored audit table and return one record per run and stage."""
    table = AuditTable(spark, new_workspace(spark, "audit"))
    table.load(read_table(spark, data_dir, "run_manifests"))
    return table.records.read().drop("written_at", "entry_no", "code_pin")


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run and the latest run with reportable results for each study version."""
    return audit.latest_runs(_audit_records(spark, data_dir))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a study's consecutive runs to show whether code, parameters or data changed when estimates differ."""
    return audit.compare_runs(materialize(_audit_records(spark, data_dir)))


def _audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = audit.parse_manifests(read_table(spark, data_dir, "run_manifests"))
    return audit.deduplicate_stage_records(audit.extract_stage_records(parsed))
