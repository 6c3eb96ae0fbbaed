"""Profile-likelihood intervals, which have better coverage than Wald intervals when some cell counts are small."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortmill.models.analysis import EXPOSED, CohortAnalysis
from cohortmill.models.design import Term
from cohortmill.models.logistic import Logistic, ProfileLimits
from cohortmill.models.passes import Model
from cohortmill.operators.effects import log_odds_ratio, outcome_cells
from cohortmill.operators.weighting import with_uncapped_weights
from cohortmill.runtime import create_local_df

_Interval = tuple[float | None, float | None, float | None]


def profile_likelihood_intervals(analysis: CohortAnalysis) -> DataFrame:
    """Return the crude, adjusted and weighted odds ratios, with limits found by inverting a likelihood-ratio test.

    The weighted model uses fixed, uncapped weights, and its test is scaled by the estimated dispersion. An odds ratio
    that is not estimable is null, as are its confidence limits.
    """
    loglik_drop = round(NormalDist().inv_cdf(1 - analysis.plan.alpha / 2) ** 2, 6) / 2
    analysis.fit(analysis.outcome_model, analysis.propensity_model)
    counts, weighted = (
        with_uncapped_weights(analysis)
        .agg(outcome_cells(), outcome_cells(col("weight")))
        .first()
    )
    intervals = {
        "crude": _contingency_table_interval(counts, loglik_drop),
        "adjusted": _adjusted_model_interval(analysis, loglik_drop),
        "iptw": _contingency_table_interval(
            weighted, loglik_drop * sum(weighted) / max(analysis.n - 2, 1)
        ),
    }
    rows = [(model, analysis.n, *interval) for model, interval in intervals.items()]
    return create_local_df(
        analysis.spark,
        rows,
        "model string, n bigint, odds_ratio double, ci_low double, ci_high double",
    )


def _adjusted_model_interval(analysis: CohortAnalysis, loglik_drop: float) -> _Interval:
    if not (estimate := analysis.outcome_model.fit.estimate(EXPOSED)):
        return None, None, None
    analysis.fit(profile := ProfileLimits(analysis.outcome_model, EXPOSED, loglik_drop))
    return _to_ratio_scale(estimate.value, profile)


def _contingency_table_interval(
    cells: Sequence[float], loglik_drop: float
) -> _Interval:
    """Compute the interval from the 2x2 table, which is a sufficient statistic when exposure is the only term."""
    if not (estimate := log_odds_ratio(cells)):
        return None, None, None
    features = {EXPOSED: np.array([1.0, 1.0, 0.0, 0.0])}
    outcomes = np.array([[1.0], [0.0], [1.0], [0.0]])

    def fit_locally(model: Model) -> None:
        while not model.done:
            model.absorb(model.kernel()(features))

    fit_locally(
        logistic := Logistic(
            [Term(EXPOSED)],
            lambda _: outcomes,
            lambda _: np.array(cells, float)[:, None],
        )
    )
    if not logistic.fit.estimate(EXPOSED):
        return math.exp(estimate.value), None, None
    fit_locally(profile := ProfileLimits(logistic, EXPOSED, loglik_drop))
    return _to_ratio_scale(estimate.value, profile)


def _to_ratio_scale(log_ratio: float, profile: ProfileLimits) -> _Interval:
    return math.exp(log_ratio), *(
        map(math.exp, profile.limits) if profile.limits else (None, None)
    )
