"""Study stages and jobs, each run in an isolated lake after its upstream stages."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, unhex

from cohortmill.extract import COHORT_TABLES, Extract
from cohortmill.operators.audit import HEADLINE_ESTIMATES
from cohortmill.operators.cohort import with_strata
from cohortmill.operators.pseudonyms import patient_activity
from cohortmill.operators.schema import FAIL, WARN
from cohortmill.plans import jobs, reports, stages
from cohortmill.plans.run import STAGES, SUMMARY_SCHEMA
from cohortmill.queries.inputs import STUDY, new_lake, new_run, build_study_cohort
from cohortmill.runtime import materialize, create_local_df
from cohortmill.sources import files
from cohortmill.sources.lake import Lake, read_cohort_csv, read_csv_extract
from cohortmill.sources.parquet import read_extract


def study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full study, from landing the raw extract to effect estimation, and return a one-row summary."""
    run = jobs.run_study(
        spark, new_lake(spark).root, STUDY, source=read_extract(spark, data_dir)
    )
    return create_local_df(spark, [list(run.summary().values())], SUMMARY_SCHEMA)


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the five tables unchanged as CSV, then read them back and report each table's size and columns."""
    run = new_run(spark)
    landing_dir = run.lake.land(read_extract(spark, data_dir))
    return stages.ingest(run, read_csv_extract(spark, landing_dir), landing_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all structural and clinical rules and publish the findings with their statuses."""
    return stages.validate(new_run(spark), read_extract(spark, data_dir))


def curate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated layer, bypassing the quality gate, and reconcile row counts for each table."""
    return stages.transform(new_run(spark), read_extract(spark, data_dir))


def cohort_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort from the stored curated layer, publish it, and return the published copy."""
    run = new_run(spark)
    stages.write_curated(run, read_extract(spark, data_dir, COHORT_TABLES))
    return stages.build_cohort(run, run.lake.read_curated(COHORT_TABLES))


def effect_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the published cohort and return crude, adjusted, weighted and time-to-event effect estimates."""
    run = new_run(spark)
    return stages.analyze(
        run, read_cohort_csv(spark, _publish_cohort(run.lake, data_dir))
    )


def estimates_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the published cohort and read back each estimate with its estimand, formula, risks and event counts."""
    run = new_run(spark)
    stages.analyze(run, read_cohort_csv(spark, _publish_cohort(run.lake, data_dir)))
    return reports.read_stored_estimates(run.lake, run.run_id)


def pseudonymized_layer(
    spark: SparkSession, data_dir: str, secret: str = "demo"
) -> DataFrame:
    """Publish a pseudonymised copy of the curated layer and cohort, and return a per-patient summary of it.

    The default secret is only for demos on synthetic data.
    """
    source_run = new_run(spark)
    stages.write_curated(source_run, read_extract(spark, data_dir))
    lake = jobs.publish_pseudonymized(spark, source_run.lake.root, STUDY, secret).lake
    # Shuffle pseudonyms as binary, which is half the size of their hex strings.
    binary_id = {"patient_id": unhex("patient_id")}
    tables = {
        name: df.withColumns(binary_id)
        for name, df in lake.read_curated().tables.items()
    }
    activity_df = patient_activity(Extract(tables))
    activity_df = activity_df.select(
        "patient_id", "site_id", "birth_date", "n_events", "last_event_date"
    )
    cohort_df = lake.read_cohort(STUDY).select(
        "patient_id", "index_date", "treatment", "age_at_index", "logmar_change"
    )
    joined_df = activity_df.join(cohort_df.withColumns(binary_id), "patient_id", "left")
    return joined_df.withColumn(
        "patient_id", lower(F.hex("patient_id"))
    ).withColumnRenamed("patient_id", "pseudonym")


def extended_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full statistical report for the published cohort and return its ratios by model and term."""
    lake = new_lake(spark)
    return reports.extended_report(
        spark, _publish_cohort(lake, data_dir), f"{lake.root}/report", STUDY.analysis
    )


def validate_and_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first batch job on landed CSV and return validation results and curation status per table."""
    lake = new_lake(spark)
    lake.land(read_extract(spark, data_dir))
    run = jobs.validate_and_curate(spark, lake.root, STUDY)

    gate = run.detail("validate", "gate")
    counts = run.detail("transform", "row_counts")
    findings = (
        files.read_json(spark, f"{run.metadata}/validation_report.json")["findings"]
        if gate
        else []
    )
    statuses = Counter(
        (finding["table_name"].partition(".")[0], finding["status"])
        for finding in findings
    )
    rows = [
        (
            name,
            rows_in,
            statuses[name, WARN],
            statuses[name, FAIL],
            gate,
            bool(counts),
            counts and counts[name]["out"],
        )
        for name, rows_in in run.detail("ingest", "tables").items()
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, rows_in bigint, n_warn bigint, n_fail bigint, "
        "gate string, curated boolean, rows_out bigint",
    )


def cohort_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second batch job on the stored curated layer and return attrition counts and headline estimates."""
    curation_run = new_run(spark)
    stages.write_curated(curation_run, read_extract(spark, data_dir, COHORT_TABLES))
    run = jobs.cohort_and_analyze(
        spark, curation_run.lake.root, STUDY, curation_run.run_id
    )
    attrition_counts = [step["n"] for step in run.detail("cohort", "attrition")]
    return create_local_df(
        spark,
        [
            (
                run.outcome,
                *attrition_counts,
                *(run.detail("analyze", name) for name in HEADLINE_ESTIMATES),
            )
        ],
        "outcome string, n_source bigint, n_diagnosed bigint, n_treated bigint, cohort_n bigint, "
        "crude_or double, adjusted_or double, iptw_or double, cox_hr double",
    )


def study_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a study after curation, resume it using only its run ID, and return the stored audit records."""
    lake_root = new_lake(spark).root
    run_id = jobs.validate_and_curate(
        spark, lake_root, STUDY, source=read_extract(spark, data_dir)
    ).run_id
    audit_records = jobs.resume_study(spark, lake_root, run_id).stored_records()
    rows = [
        (STAGES.index(r.stage) + 1, r.stage, r.attempt, r.status, r.n)
        for r in audit_records
    ]
    return create_local_df(
        spark, rows, "stage_no int, stage string, attempt int, status string, n bigint"
    )


def _publish_cohort(lake: Lake, data_dir: str) -> str:
    cohort_dir = lake.publish_cohort(
        with_strata(materialize(build_study_cohort(lake.spark, data_dir))), STUDY
    )
    return lake.cohort_csv(STUDY, cohort_dir)
