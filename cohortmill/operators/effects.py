"""Treatment effects from outcome models.

An effect that is not estimable, as with a single arm or an empty cohort, is returned as null and never raises an error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count

from cohortmill.functions.ratios import two_by_two
from cohortmill.models.analysis import (
    CHANGE,
    EXPOSED,
    OUTCOME,
    CohortAnalysis,
    wald_ratio_summary,
)
from cohortmill.models.fit import Estimate
from cohortmill.models.logistic import Logistic, probability
from cohortmill.runtime import create_local_df
from cohortmill.study import AnalysisPlan

ODDS_RATIO_SCHEMA = "n bigint, odds_ratio double, std_error double, ci_low double, ci_high double, p double"


def outcome_cells(weight: Column | None = None) -> Column:
    """Return an aggregate expression for the 2x2 contingency table of exposure by outcome, as an array."""
    return array(*two_by_two(F.col(EXPOSED) == 1, F.col(OUTCOME) == 1, weight))


def log_odds_ratio(cells: Sequence[float]) -> Estimate | None:
    """Compute the log odds ratio of a 2x2 table, equivalent to a logistic regression on exposure alone."""
    if min(cells) <= 0:
        return None
    a, b, c, d = cells
    return Estimate(
        math.log(a * d / (b * c)), math.sqrt(sum(1 / cell for cell in cells))
    )


def crude_odds_ratio(df: DataFrame, plan: AnalysisPlan) -> DataFrame:
    """Compute the unadjusted odds ratio of an analysis set, as a baseline for assessing the effect of adjustment."""
    n, cells = df.agg(count("*"), outcome_cells()).first()
    return create_local_df(
        df.sparkSession,
        [(n, *wald_ratio_summary(log_odds_ratio(cells), plan.z))],
        ODDS_RATIO_SCHEMA,
    )


def adjusted_odds_ratio(analysis: CohortAnalysis) -> DataFrame:
    """Estimate the total effect as a conditional odds ratio, adjusted for confounders but not for mediators."""
    return _exposure_odds_ratio(analysis, analysis.outcome_model)


def odds_ratio_table(analysis: CohortAnalysis) -> DataFrame:
    """Return the odds ratio of each term in the adjusted model. Those of confounders are associations, not effects."""
    analysis.fit(analysis.outcome_model)
    fit = analysis.outcome_model.fit
    rows = [
        (
            term.name,
            analysis.n,
            *wald_ratio_summary(fit.estimate(term.name), analysis.plan.z),
        )
        for term in fit.terms
    ]
    return create_local_df(analysis.spark, rows, f"term string, {ODDS_RATIO_SCHEMA}")


def direct_effect(analysis: CohortAnalysis) -> DataFrame:
    """Estimate the controlled direct effect: the adjusted odds ratio with the mediators held fixed as well."""
    return _exposure_odds_ratio(analysis, analysis.direct_model)


def standardized_risks(analysis: CohortAnalysis) -> tuple[float, float] | None:
    """Return the mean predicted counterfactual risks with all patients exposed and with none exposed."""
    analysis.fit(analysis.outcome_model)
    fit = analysis.outcome_model.fit
    if (effect := fit.estimate(EXPOSED)) is None:
        return None
    log_odds = [
        F.col("linear_predictor") + effect.value * (arm - F.col(EXPOSED))
        for arm in (1, 0)
    ]
    return tuple(
        fit.with_linear_predictor(analysis.rows)
        .agg(*[avg(probability(col)) for col in log_odds])
        .first()
    )


def marginal_contrasts(treated: float, untreated: float) -> dict[str, float]:
    """Return the risk difference, risk ratio and marginal odds ratio of two risks."""
    return {
        "risk_difference": treated - untreated,
        "risk_ratio": treated / untreated,
        "marginal_or": treated * (1 - untreated) / (untreated * (1 - treated)),
    }


def g_computation(analysis: CohortAnalysis) -> DataFrame:
    """Estimate population-level effects from the adjusted model.

    Odds ratios are non-collapsible, so weighting should reproduce this marginal odds ratio, not the conditional one.
    """
    risks = standardized_risks(analysis)
    values = (*risks, *marginal_contrasts(*risks).values()) if risks else (None,) * 5
    return create_local_df(
        analysis.spark,
        [(analysis.n, *values)],
        "n bigint, risk_treated double, risk_untreated double, "
        "risk_difference double, risk_ratio double, marginal_or double",
    )


def continuous_change_model(analysis: CohortAnalysis) -> DataFrame:
    """Return least-squares coefficients for the change in logMAR, which keeps detail that the binary outcome loses."""
    model = analysis.linear_model(CHANGE)
    analysis.fit(model)
    is_estimable = model.fit.estimable.all() and model.residual_df > 0
    rows = []
    for name in model.fit.names if analysis.n else []:
        if is_estimable:
            coef, std_error = model.fit.estimate(name)
            rows.append(
                (
                    name,
                    coef,
                    std_error,
                    coef - analysis.plan.z * std_error,
                    coef + analysis.plan.z * std_error,
                )
            )
        else:
            rows.append((name, None, None, None, None))
    schema = "term string, coefficient double, std_error double, ci_low double, ci_high double"
    return create_local_df(analysis.spark, rows, schema)


def mediator_paths(analysis: CohortAnalysis, mediator: str | None = None) -> DataFrame:
    """Estimate the treatment-to-mediator and mediator-to-outcome paths of a numeric mediator (by default the first)."""
    mediator = mediator or analysis.plan.mediators[0]
    mediator_model = analysis.linear_model(mediator)
    analysis.fit(mediator_model, analysis.direct_model)
    paths = {
        "treatment_to_mediator": mediator_model.fit.estimate(EXPOSED),
        "mediator_to_outcome": analysis.direct_model.fit.estimate(mediator),
    }
    rows = [
        (path, analysis.n, *(estimate or (None, None)))
        for path, estimate in paths.items()
    ]
    return create_local_df(
        analysis.spark,
        rows,
        "path string, n bigint, coefficient double, std_error double",
    )


def _exposure_odds_ratio(analysis: CohortAnalysis, model: Logistic) -> DataFrame:
    analysis.fit(model)
    row = (
        analysis.n,
        *wald_ratio_summary(model.fit.estimate(EXPOSED), analysis.plan.z),
    )
    return create_local_df(analysis.spark, [row], ODDS_RATIO_SCHEMA)
