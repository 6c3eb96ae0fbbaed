"""The five stages of a study. Each writes its outputs and reports, records its status, and returns its main table."""

from __future__ import annotations

import logging
from itertools import chain
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, create_map, lit, struct

from cohortmill.extract import Extract
from cohortmill.models.analysis import CohortAnalysis
from cohortmill.operators import (
    cohort,
    curate,
    describe,
    quality,
    schema,
    survival,
    weighting,
)
from cohortmill.operators.relational import is_small, union_all
from cohortmill.operators.rules import get_study_rules
from cohortmill.operators.schema import FAIL, PASS
from cohortmill.plans.reports import TOTAL_EFFECT, headline_estimates
from cohortmill.plans.run import Run
from cohortmill.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    create_local_df,
    storing,
)
from cohortmill.sources import files
from cohortmill.sources.parquet import has_few_sites

log = logging.getLogger(__name__)

_TRANSFORM_SCHEMA = (
    "table_name string, rows_in bigint, rows_out bigint, rows_dropped bigint, n_sites bigint, "
    "quarantined_orphans bigint, nulled_implausible bigint"
)
_ESTIMATES_SCHEMA = "estimator string, estimate double, ci_low double, ci_high double, p double, n_analyzed bigint"
_HEADLINE_ESTIMATORS = {
    "crude_or": "crude",
    "adjusted_or": "adjusted_logistic",
    "iptw_or": "iptw",
    "cox_hr": "cox",
}


def ingest(run: Run, raw: Extract, folder: str) -> DataFrame:
    """Count rows and validate the schema of the extract read from `folder`. Any missing column fails the stage."""
    counts = _row_counts(raw)
    count_map = create_map(*[lit(item) for entry in counts.items() for item in entry])
    schema_checks = schema.check_columns(
        raw.layout().withColumn("n_rows", count_map[col("table_name")].cast("bigint"))
    )
    tables = schema_checks.collect()
    status = FAIL if any(table.status == FAIL for table in tables) else PASS
    report = {"status": status, "tables": [table.asDict() for table in tables]}
    files.write_json(run.spark, f"{run.metadata}/ingest_report.json", report)
    run.record(
        "ingest",
        status,
        sum(counts.values()),
        folder=folder,
        tables=counts,
        fingerprints={table.table_name: table.schema_fingerprint for table in tables},
        missing_columns={
            table.table_name: table.missing_columns
            for table in tables
            if table.missing_columns
        },
    )
    other_cols = [
        name for name in schema_checks.columns if name not in ("table_name", "n_rows")
    ]
    return schema_checks.select(
        "table_name", "n_rows", *other_cols, lit(status).alias("overall_status")
    )


def validate(run: Run, raw: Extract) -> DataFrame:
    """Evaluate all data quality rules and publish the findings, whether they pass or fail.

    The stage's status is the quality gate result. Each table runs as a separate Spark job, so that one can execute
    while the next is being planned.
    """
    raw, rules = raw.with_required_columns(), get_study_rules(run.study)
    column_findings = quality.schema_findings(raw)
    facts = quality.patient_facts(raw, run.study, rules)

    def collect_findings(table: str) -> list[Row]:
        return quality.findings(
            raw, run.study, [rule for rule in rules if rule.table == table], facts
        ).collect()

    by_table = map_concurrently(run.spark, raw.tables, collect_findings)
    rows = sorted(
        chain(column_findings.collect(), *by_table.values()),
        key=attrgetter("rule", "table_name"),
    )
    findings = create_local_df(
        run.spark, rows, column_findings.schema.toNullable()
    ).coalesce(1)
    gate_result = quality.evaluate_gate(findings).first().asDict()
    report = {
        "summary": gate_result,
        "findings": [finding.asDict() for finding in rows],
    }
    files.write_json(run.spark, f"{run.metadata}/validation_report.json", report)
    run.write_metadata("validation_report", findings)
    if gate_result["gate"] == FAIL:
        log.error(
            "run %s is stopped by the rules %s",
            run.run_id,
            ", ".join(gate_result["failing_rules"]),
        )
    run.record("validate", gate_result["gate"], len(rows), **gate_result)
    return findings


def transform(run: Run, raw: Extract) -> DataFrame:
    """Replace the curated layer and reconcile its row counts with `raw`. The caller enforces the quality gate.

    Each table is joined to the patients once. The join result is persisted for the two tables with a second output.
    """
    registered_ids = curate.materialize_registered_ids(raw)
    flagged = {}
    raw = curate.with_unknown_ids(raw, registered_ids)
    with storing() as store:

        def build_curated_table(name: str) -> DataFrame:
            persist = store if name in ("encounters", "visual_acuity") else None
            flagged[name] = curate.flag_rows(
                raw, name, run.study.standards, registered_ids, persist
            )
            return curate.deduplicate_records(flagged[name], name)

        folder = run.lake.build_curated(
            raw.tables, build_curated_table, _tables_to_skip_rebalance(raw)
        )
        rows_in, output_counts, n_orphans, n_nulled = run_concurrently(
            run.spark,
            lambda: _row_counts(raw),
            lambda: _row_and_site_counts(run.lake.read_curated(raw.tables, folder)),
            lambda: quarantine(run, curate.filter_orphans(flagged["encounters"])),
            lambda: curate.filter_implausible(flagged["visual_acuity"]).count(),
        )
    table_stats = [
        {
            "table_name": name,
            "rows_in": rows_in[name],
            "rows_out": rows_out,
            "rows_dropped": rows_in[name] - rows_out,
            "n_sites": n_sites,
            "quarantined_orphans": n_orphans if name == "encounters" else None,
            "nulled_implausible": n_nulled if name == "visual_acuity" else None,
        }
        for name, (rows_out, n_sites) in output_counts.items()
    ]
    files.write_json(
        run.spark, f"{run.metadata}/transform_statistics.json", table_stats
    )
    row_counts = {
        stats["table_name"]: {"in": stats["rows_in"], "out": stats["rows_out"]}
        for stats in table_stats
    }
    run.record(
        "transform",
        PASS,
        sum(stats["rows_out"] for stats in table_stats),
        folder=folder,
        row_counts=row_counts,
    )
    return create_local_df(
        run.spark, [list(stats.values()) for stats in table_stats], _TRANSFORM_SCHEMA
    )


def write_curated(run: Run, raw: Extract) -> str:
    """Curate the tables of `raw` into a new version of the curated layer, and return its folder."""
    return run.lake.write_curated(
        curate.curate(raw, run.study.standards), _tables_to_skip_rebalance(raw)
    )


def quarantine(run: Run, orphans: DataFrame) -> int:
    """Quarantine encounters with unknown patient IDs for their sites to review, and return the row count.

    Nothing is written if `orphans` is empty. It is evaluated twice, so it should be persisted or materialised.
    """
    if n_orphans := orphans.count():
        run.write_metadata("quarantined_encounters", orphans)
    return n_orphans


def build_cohort(run: Run, curated: Extract) -> DataFrame:
    """Publish the cohort and its attrition table from a single screening pass. An empty cohort fails the stage."""
    screened = materialize(cohort.screen_patients(curated, run.study.cohort))

    def write_attrition() -> list[dict]:
        attrition_df = cohort.attrition(screened)
        steps = attrition_df.collect()
        run.write_metadata(
            "attrition",
            create_local_df(run.spark, steps, attrition_df.schema).coalesce(1),
        )
        return [step.asDict() for step in steps]

    def publish() -> str:
        return run.lake.publish_cohort(
            cohort.with_strata(cohort.included(screened)), run.study
        )

    folder, attrition = run_concurrently(run.spark, publish, write_attrition)
    n = attrition[-1]["n"]
    run.record("cohort", PASS if n else FAIL, n, folder=folder, attrition=attrition)
    return run.lake.read_cohort(run.study, folder)


def analyze(run: Run, cohort_df: DataFrame) -> DataFrame:
    """Run all planned estimators and write the estimates, Table 1, Kaplan-Meier curves and covariate balance."""
    analysis = CohortAnalysis(cohort_df, run.study.analysis)
    analysis.fit(
        analysis.outcome_model,
        analysis.direct_model,
        analysis.propensity_model,
        analysis.hazard_model,
    )
    weighted = weighting.with_capped_weights(analysis)
    estimates, balance, *_ = run_concurrently(
        run.spark,
        lambda: headline_estimates(analysis, weighted),
        lambda: weighting.balance_table(analysis, weighted).collect(),
        lambda: run.write_result("table_one", describe.table_one(analysis.rows)),
        lambda: run.write_result("kaplan_meier", survival.kaplan_meier(analysis.rows)),
    )
    report = {
        "n_analyzed": analysis.n,
        "comparator": analysis.plan.comparator,
        "confounder_terms": [term.name for term in analysis.confounder_terms],
        "mediator_terms": [term.name for term in analysis.mediator_terms],
        "estimates": estimates,
        "balance": [row.asDict() for row in sorted(balance)],
    }
    files.write_json(run.spark, f"{run.results}/estimates.json", report)

    headlines = {
        name: estimates[estimator]["estimate"]
        for name, estimator in _HEADLINE_ESTIMATORS.items()
    }
    design = {
        "adjusted_for": list(analysis.plan.confounders),
        "mediators_excluded": list(analysis.plan.mediators),
    }
    run.record(
        "analyze",
        PASS,
        analysis.n,
        **headlines,
        primary_estimand=TOTAL_EFFECT,
        **design,
    )
    rows = [
        (name, e["estimate"], e["ci_low"], e["ci_high"], e["p"], analysis.n)
        for name, e in estimates.items()
    ]
    return create_local_df(run.spark, rows, _ESTIMATES_SCHEMA)


def _tables_to_skip_rebalance(raw: Extract) -> list[str]:
    """List the large tables with few sites, which produce well-sized files without a shuffle by site."""
    can_skip = map_concurrently(
        raw.spark,
        raw.tables,
        lambda name: not is_small(raw[name]) and has_few_sites(raw[name]),
    )
    return [name for name in can_skip if can_skip[name]]


def _row_counts(extract: Extract) -> dict[str, int]:
    return dict.fromkeys(extract.tables, 0) | dict(
        _union_tables(extract).groupBy("table_name").count().collect()
    )


def _row_and_site_counts(extract: Extract) -> dict[str, tuple[int, int]]:
    counts = (
        _union_tables(extract, "site_id")
        .groupBy("table_name")
        .agg(struct(count("*"), count_distinct("site_id")))
    )
    return dict.fromkeys(extract.tables, (0, 0)) | dict(counts.collect())


def _union_tables(extract: Extract, *columns: str) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), *columns)
        for name, df in extract.tables.items()
    )
