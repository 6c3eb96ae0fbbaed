"""Parse JSON run manifests into an audit table with one record per run and stage.

The input has one row per job: `manifest_id`, `run_id`, `written_at` and `manifest_json`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    json_array_length,
    lit,
    map_entries,
    map_values,
    posexplode,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)

from cohortmill.operators.relational import (
    deduplicate,
    with_column_no_pushdown,
    with_lag,
)
from cohortmill.operators.schema import FAIL

HEADLINE_ESTIMATES = ("crude_or", "adjusted_or", "iptw_or", "cox_hr")
# Estimates that differ by no more than this count as reproduced.
ESTIMATE_TOLERANCE = 1e-6
RECORD_KEY = ("run_id", "stage")

MANIFEST_SCHEMA = """
    study struct<id: string, version: string>,
    pins struct<config_sha256: string, code_git_sha: string, code_sha256: string>,
    stages array<struct<
        stage: string, status: string, gate: string, n: bigint,
        tables: map<string, bigint>,
        fingerprints: map<string, string>,
        row_counts: map<string, struct<out: bigint>>,
        crude_or: double, adjusted_or: double, iptw_or: double, cox_hr: double>>
"""


def parse_manifests(manifests_df: DataFrame) -> DataFrame:
    """Add the parsed `manifest` and a `readable` flag, true for a single complete JSON object with a stages array.

    `from_json` alone would return partial results for truncated input. Wrapping the text in brackets and checking the
    array length verifies that it is complete and has no trailing content.
    """
    raw_json = col("manifest_json")
    is_complete = json_array_length(concat(lit("["), raw_json, lit("]"))) == 1
    json_options = {"allowSingleQuotes": "false"}
    manifest = when(
        raw_json.rlike(r"^\s*\{") & is_complete,
        from_json(raw_json, MANIFEST_SCHEMA, json_options),
    )
    parsed_df = with_column_no_pushdown(manifests_df, "manifest", manifest)
    return parsed_df.withColumn("readable", col("manifest.stages").isNotNull())


def extract_stage_records(parsed_df: DataFrame) -> DataFrame:
    """Explode readable manifests into one row per named stage entry. Rerun stages are not deduplicated."""
    entries_df = parsed_df.select(
        "*", posexplode("manifest.stages").alias("entry_no", "entry")
    )
    stage = col("entry.stage")
    status = when(stage == "ingest", col("entry.status")).when(
        stage == "validate", col("entry.gate")
    )
    n_rows = (
        when(stage == "ingest", _sum_counts(map_values("entry.tables")))
        .when(stage == "transform", _sum_counts(map_values("entry.row_counts")["out"]))
        .when(stage.isin("cohort", "analyze"), col("entry.n"))
    )
    fingerprint_pairs = transform(
        map_entries("entry.fingerprints"),
        lambda e: concat(e["key"], lit("="), e["value"]),
    )
    return entries_df.filter(stage != "").select(
        "run_id",
        stage,
        "manifest_id",
        col("manifest.study.id").alias("study_id"),
        col("manifest.study.version").alias("study_version"),
        "manifest.pins.config_sha256",
        status.alias("status"),
        n_rows.alias("n_rows"),
        sort_array(array_compact(fingerprint_pairs)).alias("fingerprints"),
        *[f"entry.{name}" for name in HEADLINE_ESTIMATES],
        "written_at",
        "entry_no",
        coalesce("manifest.pins.code_git_sha", "manifest.pins.code_sha256").alias(
            "code_pin"
        ),
    )


def latest_first() -> Column:
    """Return the sort order that ranks the latest record of a run and stage first."""
    return struct("written_at", "manifest_id", "entry_no").desc()


def deduplicate_stage_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate by run and stage, keeping the last entry of the latest manifest."""
    return deduplicate(records_df, RECORD_KEY, latest_first())


def latest_runs(audit_df: DataFrame) -> DataFrame:
    """Return the run counts, the latest run and the latest run with results for each study version."""
    version_key = ["study_id", "study_version"]
    results = struct(col("n_rows").alias("cohort_n"), "adjusted_or", "cox_hr")
    runs_df = (
        audit_df.dropna(subset=version_key)
        .groupBy(*version_key, "run_id")
        .agg(
            F.max("written_at").alias("written_at"),
            bool_or((col("stage") == "validate") & (col("status") == FAIL)).alias(
                "failed_gate"
            ),
            F.max(when(col("stage") == "analyze", results)).alias("results"),
        )
    )
    run = struct("written_at", "run_id", "results")
    summary_df = runs_df.groupBy(*version_key).agg(
        count("*").alias("n_runs"),
        count_if("failed_gate").alias("n_gate_failures"),
        F.max(run)["run_id"].alias("latest_run_id"),
        F.max(when(col("results").isNotNull(), run)).alias("analysed"),
    )
    return summary_df.select(
        "*", col("analysed.run_id").alias("result_run_id"), "analysed.results.*"
    ).drop("analysed")


def compare_runs(audit_df: DataFrame) -> DataFrame:
    """Compare each analysed run with its study's previous one, flagging changes in inputs and estimates.

    A flag or difference is null if either run is missing a compared value. Changed estimates are `unexplained` only if
    code, config, schema and volume are all known to be unchanged. All comparisons are null for a study's first run.
    """
    ingested_df = audit_df.filter("stage = 'ingest'").select(
        "run_id", "fingerprints", col("n_rows").alias("volume")
    )
    analysed_df = audit_df.filter("stage = 'analyze' AND study_id IS NOT NULL").drop(
        "fingerprints"
    )
    runs_df = analysed_df.join(ingested_df, "run_id", "left")
    cause_columns = {
        "code": "code_pin",
        "config": "config_sha256",
        "schema": "fingerprints",
        "volume": "volume",
    }
    run_snapshot = struct(
        "run_id", "n_rows", *cause_columns.values(), *HEADLINE_ESTIMATES
    )
    lagged_df = with_lag(
        runs_df, "previous", run_snapshot, ["study_id"], ["written_at", "run_id"]
    )

    def diff_from_previous(name: str) -> Column:
        return try_subtract(name, col("previous")[name])

    change_flags = {
        f"{cause}_changed": col(name) != col("previous")[name]
        for cause, name in cause_columns.items()
    }
    estimates_changed = (
        sum(
            (F.abs(diff_from_previous(name)) > ESTIMATE_TOLERANCE).cast("int")
            for name in HEADLINE_ESTIMATES
        )
        > 0
    )
    is_unexplained = estimates_changed & (
        sum(flag.cast("int") for flag in change_flags.values()) == 0
    )
    return lagged_df.select(
        "run_id",
        "study_id",
        col("previous.run_id").alias("previous_run_id"),
        *[flag.alias(name) for name, flag in change_flags.items()],
        estimates_changed.alias("estimates_changed"),
        diff_from_previous("n_rows").alias("cohort_n_change"),
        diff_from_previous("adjusted_or").alias("adjusted_or_change"),
        when(col("previous").isNotNull(), coalesce(is_unexplained, lit(False))).alias(
            "unexplained"
        ),
    )


def _sum_counts(counts: Column) -> Column:
    return aggregate(array_compact(counts), lit(0).cast("bigint"), try_add)
