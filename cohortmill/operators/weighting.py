"""Inverse probability of treatment weighting (IPTW): balance the treatment arms, then compare their outcomes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from cohortmill.functions.ratios import odds_ratio
from cohortmill.models.analysis import EXPOSED, CohortAnalysis, wald_ratio_summary
from cohortmill.models.distributions import student_two_sided
from cohortmill.models.fit import Fit
from cohortmill.models.logistic import probability
from cohortmill.operators import temporal
from cohortmill.operators.describe import standardized_differences
from cohortmill.operators.effects import (
    ODDS_RATIO_SCHEMA,
    log_odds_ratio,
    outcome_cells,
)
from cohortmill.operators.quantiles import exact_quantile
from cohortmill.operators.relational import with_column_no_pushdown
from cohortmill.runtime import create_local_df
from cohortmill.study import AnalysisPlan, CohortDefinition

REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def with_scores(analysis: CohortAnalysis) -> DataFrame:
    """Add propensity scores to the analysis set: `raw_score` (unclipped) and `propensity_score` (clipped).

    Both scores, and all weights derived from them, are null if there is only one arm or the model did not converge.
    """
    fit = _propensity_fit(analysis)
    df = analysis.rows
    score = lit(None).cast("double")
    if fit:
        df = fit.with_linear_predictor(df)
        score = probability(col("linear_predictor"))
    raw, (low, high) = col("raw_score"), analysis.plan.score_range
    clipped = when(raw < low, low).when(raw > high, high).otherwise(raw)
    return (
        with_column_no_pushdown(df, "raw_score", score)
        .drop("linear_predictor")
        .withColumn("propensity_score", clipped)
    )


def with_raw_weights(analysis: CohortAnalysis) -> DataFrame:
    """Add the stabilised `raw_weight`, computed from the clipped propensity score."""
    return with_scores(analysis).withColumn(
        "raw_weight", _stabilized_weight(analysis, "propensity_score")
    )


def with_capped_weights(analysis: CohortAnalysis) -> DataFrame:
    """Add `weight` by capping `raw_weight` at its exact upper quantile, `weight_cap`. No rows are dropped."""
    weighted, cap = with_raw_weights(analysis), None
    if _propensity_fit(analysis):
        cap = exact_quantile(
            weighted, "raw_weight", analysis.plan.weight_cap_quantile, analysis.n
        )
    cap_col = lit(cap).cast("double")
    return weighted.withColumns(
        {"weight_cap": cap_col, "weight": least("raw_weight", cap_col)}
    )


def with_uncapped_weights(analysis: CohortAnalysis) -> DataFrame:
    """Add `weight` without clipping or capping. It is less biased than the capped weight, but less stable."""
    return with_scores(analysis).withColumn(
        "weight", _stabilized_weight(analysis, "raw_score")
    )


def balance_table(analysis: CohortAnalysis, weighted: DataFrame) -> DataFrame:
    """Compute each confounder term's standardised mean difference between arms, before and after weighting."""
    differences = standardized_differences(
        weighted,
        analysis.confounder_terms,
        smd_unweighted=lit(1.0),
        smd_weighted=col("weight"),
    )
    return differences.withColumn(
        "balanced", col("smd_weighted") < analysis.plan.balance_threshold
    )


def naive_odds_ratio(weighted: DataFrame, plan: AnalysisPlan) -> DataFrame:
    """Estimate the marginal odds ratio with a naive confidence interval.

    The interval treats the weights as frequency weights, so it is not valid and is labelled `naive`.
    """
    n, cells = weighted.agg(count("*"), outcome_cells(col("weight"))).first()
    estimate = create_local_df(
        weighted.sparkSession,
        [(n, *wald_ratio_summary(log_odds_ratio(cells), plan.z))],
        ODDS_RATIO_SCHEMA,
    )
    return estimate.drop("p").withColumn("interval_kind", lit("naive"))


def robust_odds_ratio(weighted: DataFrame, plan: AnalysisPlan) -> DataFrame:
    """Estimate the marginal odds ratio with a sandwich confidence interval, treating the weights as known.

    For a 2x2 table, the sandwich variance is sum(weight^2) / sum(weight)^2 per cell, summed over the cells.
    """
    weight = col("weight")
    n, cells, squares = weighted.agg(
        count("*"), outcome_cells(weight), outcome_cells(weight * weight)
    ).first()
    if estimate := log_odds_ratio(cells):
        estimate = estimate._replace(
            std_error=math.sqrt(sum(s / total**2 for s, total in zip(squares, cells)))
        )
    return create_local_df(
        weighted.sparkSession,
        [(n, *wald_ratio_summary(estimate, plan.z))],
        ODDS_RATIO_SCHEMA,
    ).drop("p")


def quasibinomial_odds_ratio(weighted: DataFrame, plan: AnalysisPlan) -> DataFrame:
    """Estimate the marginal odds ratio, scaling its variance by the Pearson dispersion estimate."""
    n, cells = weighted.agg(count("*"), outcome_cells(col("weight"))).first()
    values = (None,) * 6
    if estimate := log_odds_ratio(cells):
        dispersion = sum(cells) / (n - 2)
        estimate = estimate._replace(
            std_error=estimate.std_error * math.sqrt(dispersion)
        )
        p = student_two_sided(estimate.value / estimate.std_error, n - 2)
        values = (*wald_ratio_summary(estimate, plan.z)[:-1], p, dispersion)
    return create_local_df(
        weighted.sparkSession, [(n, *values)], f"{ODDS_RATIO_SCHEMA}, dispersion double"
    )


def approx_weight_quantiles(
    weighted: DataFrame, percentiles: Sequence[int] = REPORTED_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of `raw_weight` per arm and overall (`all`) in a single pass."""
    approx_percentiles = percentile_approx(
        "raw_weight", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    by_arm = (
        weighted.select(
            explode(array("treatment", lit("all"))).alias("arm"), "raw_weight"
        )
        .groupBy("arm")
        .agg(count("raw_weight").alias("n"), approx_percentiles.alias("weights"))
    )
    return by_arm.select(
        "arm", "n", posexplode("weights").alias("position", "approx_weight")
    ).select(
        "arm",
        get(lit(list(percentiles)), "position").alias("pct"),
        "n",
        "approx_weight",
    )


def negative_control_outcomes(
    weighted: DataFrame, diagnoses: DataFrame, definition: CohortDefinition
) -> DataFrame:
    """Compute crude and weighted odds ratios for each unrelated diagnosis recorded during follow-up.

    The drug should not cause these outcomes, so a weighted ratio far from 1 suggests residual confounding.
    """
    arm_conditions = {"a": col(EXPOSED) == 1, "b": col(EXPOSED) == 0}
    agg_exprs = [
        count_if(in_arm).alias(f"cases_{arm}") for arm, in_arm in arm_conditions.items()
    ]
    agg_exprs += [
        F.sum(when(in_arm, col("weight"))).alias(f"weight_{arm}")
        for arm, in_arm in arm_conditions.items()
    ]
    arm_totals = weighted.agg(*agg_exprs).first()

    def compute_odds_ratio(measure: str) -> Column:
        a = col(f"{measure}_a")
        c = col(f"{measure}_b")
        return odds_ratio(
            a,
            lit(arm_totals[f"{measure}_a"]) - a,
            c,
            lit(arm_totals[f"{measure}_b"]) - c,
        )

    unrelated = diagnoses.filter(
        ~col("diagnosis_code").isin(*definition.qualifying_codes)
    )
    followup_diagnoses = temporal.join_events_in_window(
        weighted.select("patient_id", "index_date", EXPOSED, "weight"),
        unrelated.select("patient_id", "diagnosis_code", "diagnosis_date").distinct(),
        ["patient_id"],
        "diagnosis_date",
        days=(1, definition.followup_days),
        how="inner",
    )
    cases = followup_diagnoses.select(
        "patient_id", "diagnosis_code", EXPOSED, "weight"
    ).distinct()
    crude = (
        cases.groupBy("diagnosis_code")
        .agg(*agg_exprs)
        .withColumn("crude_or", compute_odds_ratio("cases"))
    )
    return crude.withColumn(
        "iptw_or", when(col("crude_or").isNotNull(), compute_odds_ratio("weight"))
    )


def _propensity_fit(analysis: CohortAnalysis) -> Fit | None:
    model = analysis.propensity_model
    if analysis.exposed_share is None:
        return None
    analysis.fit(model)
    return model.fit if model.fit.converged else None


def _stabilized_weight(analysis: CohortAnalysis, score_col: str) -> Column:
    share = lit(analysis.exposed_share).cast("double")
    return when(col(EXPOSED) == 1, try_divide(share, score_col)).otherwise(
        try_divide(1 - share, 1 - col(score_col))
    )
