"""Effect estimate reports: the analysis stage's headline estimates and the extended stand-alone report."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortmill.models.analysis import EXPOSED, CohortAnalysis
from cohortmill.models.cox import Cox
from cohortmill.models.logistic import Logistic
from cohortmill.operators import describe, effects, survival, weighting
from cohortmill.operators.relational import union_all
from cohortmill.runtime import run_concurrently, map_concurrently, create_local_df
from cohortmill.sources import files
from cohortmill.sources.csv_tables import write_csv
from cohortmill.sources.lake import Lake, read_cohort_csv
from cohortmill.sources.versions import VersionedFolder
from cohortmill.study import AnalysisPlan

TOTAL_EFFECT = "total effect"
MARGINAL_EFFECT = "marginal total effect (standardised over observed covariates)"
DIRECT_EFFECT = "controlled direct effect (mediator held fixed)"

_CONTRASTS = ("marginal_or", "risk_difference", "risk_ratio")
_CONTEXT_TYPES = {
    "estimand": "string",
    "formula": "string",
    "mediators_adjusted": "array<string>",
    "risk_treated": "double",
    "risk_untreated": "double",
    "n_events": "bigint",
    "n_at_risk": "bigint",
}


def headline_estimates(
    analysis: CohortAnalysis, weighted: DataFrame
) -> dict[str, dict[str, Any]]:
    """Return each estimator's point estimate, confidence interval, p-value and the metadata to interpret them.

    The estimators answer different questions, so each record states its `question`. `converged` distinguishes a
    failed fit from an estimate that the data cannot identify.
    """
    plan = analysis.plan
    crude, iptw, standardized = run_concurrently(
        analysis.spark,
        lambda: effects.crude_odds_ratio(analysis.rows, plan),
        lambda: weighting.naive_odds_ratio(weighted, plan),
        lambda: effects.g_computation(analysis),
    )
    adjusted = effects.adjusted_odds_ratio(analysis)
    hazard = survival.hazard_ratio(analysis)
    estimates = {
        "crude": _build_estimate_record(crude, "unadjusted association"),
        "adjusted_logistic": _build_estimate_record(
            adjusted, "total effect, given the confounders", analysis.outcome_model
        )
        | {"estimand": TOTAL_EFFECT, "formula": analysis.formula(*plan.confounders)},
        "iptw": _build_estimate_record(
            iptw,
            "total effect in the whole cohort, by weighting",
            analysis.propensity_model,
        ),
        "cox": _build_estimate_record(
            hazard,
            "effect on the rate of first improvement",
            analysis.hazard_model,
            "hazard_ratio",
        ),
    }
    for measure in _CONTRASTS:
        question = "total effect in the whole cohort, by standardisation"
        estimates[measure] = _build_estimate_record(
            standardized, question, analysis.outcome_model, measure
        )
        estimates[measure]["estimand"] = MARGINAL_EFFECT
    if plan.mediators:
        direct = _build_estimate_record(
            effects.direct_effect(analysis),
            "effect with mediators fixed",
            analysis.direct_model,
        )
        estimates["direct_effect_logistic"] = direct | {
            "estimand": DIRECT_EFFECT,
            "formula": analysis.formula(*plan.confounders, *plan.mediators),
            "mediators_adjusted": list(plan.mediators),
        }
    return estimates


def read_stored_estimates(lake: Lake, run_id: str) -> DataFrame:
    """Read a run's stored results, one row per estimator. G-computation is represented by its marginal odds ratio."""
    report = files.read_json(lake.spark, f"{lake.results(run_id)}/estimates.json")
    estimates = report["estimates"] | {
        "g_computation": report["estimates"]["marginal_or"]
    }
    rows = [
        (
            name,
            record["estimate"],
            report["n_analyzed"],
            report["comparator"],
            *map(record.get, _CONTEXT_TYPES),
        )
        for name, record in estimates.items()
        if name not in _CONTRASTS
    ]
    context_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _CONTEXT_TYPES.items()
    )
    schema = f"estimator string, estimate double, n_analyzed bigint, reference_treatment string, {context_ddl}"
    return create_local_df(lake.spark, rows, schema)


def extended_report(
    spark: SparkSession,
    cohort_path: str,
    output: str,
    plan: AnalysisPlan = AnalysisPlan(),
) -> DataFrame:
    """Run the full analysis on a cohort's CSV export and return all ratios, one row per model and term.

    Unlike the analysis stage, this weights without clipping or capping and adjusts the Cox model for all confounders.
    All tables, including the data for diagnostic plots, are written to a new version under `output`. The
    proportional-hazards test is written regardless of its result.
    """
    analysis = CohortAnalysis(read_cohort_csv(spark, cohort_path), plan)
    analysis.fit(
        analysis.outcome_model, analysis.propensity_model, analysis.full_hazard_model
    )
    weighted = weighting.with_uncapped_weights(analysis)
    odds_ratios = union_all(
        [
            _ratio_rows("crude", effects.crude_odds_ratio(analysis.rows, plan)),
            _ratio_rows("adjusted", effects.adjusted_odds_ratio(analysis)),
        ]
    )
    weighted_ratio = weighting.quasibinomial_odds_ratio(weighted, plan)
    hazard_ratios = survival.hazard_ratio_table(analysis)
    tables = {
        "table_one": describe.table_one(analysis.rows),
        "odds_ratios": odds_ratios.coalesce(1),
        "iptw_estimate": weighted_ratio,
        "cox_terms": hazard_ratios.coalesce(1),
        "covariate_balance": weighting.balance_table(analysis, weighted),
        "cumulative_incidence": survival.cumulative_incidence(
            survival.kaplan_meier(analysis.rows), plan.z
        ),
        "risk_table": survival.risk_table(analysis.rows, plan.risk_table_days),
        "proportional_hazards_test": survival.proportional_hazards_test(
            analysis
        ).coalesce(1),
        "schoenfeld_residuals": survival.schoenfeld_residuals(analysis),
    }
    with VersionedFolder(spark, output).new_version() as folder:
        map_concurrently(
            spark, tables, lambda name: write_csv(tables[name], f"{folder}/{name}")
        )
    return union_all(
        [
            odds_ratios,
            _ratio_rows("iptw", weighted_ratio),
            _ratio_rows("cox", hazard_ratios),
        ]
    )


def _build_estimate_record(
    df: DataFrame,
    question: str,
    model: Logistic | Cox | None = None,
    estimate_col: str = "odds_ratio",
) -> dict[str, Any]:
    row = df.first().asDict()
    return {
        "question": question,
        "estimate": row[estimate_col],
        **{field: row.get(field) for field in ("ci_low", "ci_high", "p")},
        "interval_kind": row.get("interval_kind", "wald" if "ci_low" in row else None),
        "converged": model is None or not model.done or model.fit.converged,
        **{field: row[field] for field in _CONTEXT_TYPES if field in row},
    }


def _ratio_rows(model: str, df: DataFrame) -> DataFrame:
    term = col("term") if "term" in df.columns else lit(EXPOSED)
    ratio = col("odds_ratio" if "odds_ratio" in df.columns else "hazard_ratio")
    leading_cols = (
        lit(model).alias("model"),
        term.alias("term"),
        ratio.alias("estimate"),
    )
    return df.select(*leading_cols, "std_error", "ci_low", "ci_high", "p")
