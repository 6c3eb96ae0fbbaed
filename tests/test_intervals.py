"""Test profile-likelihood confidence limits by maximising a row-level reference likelihood at each limit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pytest import approx

from cohortmill.operators.intervals import profile_likelihood_intervals
from tests import brute_force
from tests.support import collect_by_key
from tests.test_effects import COHORT, make_analysis


def profile_log_likelihood(x, y, weights, odds_ratio):
    """Return the maximum log-likelihood with the exposure odds ratio held fixed.

    Newton steps are solved by least squares so that iteration can continue when a coefficient diverges.
    """
    offset = math.log(odds_ratio) * x.exposed.to_numpy()
    x = brute_force.add_intercept(x.iloc[:, 1:])
    y = y.to_numpy()
    beta = np.zeros(x.shape[1])
    for _ in range(150):
        p = brute_force.sigmoid(offset + x @ beta)
        step = np.linalg.lstsq(
            x.T @ (x * (weights * p * (1 - p))[:, None]),
            x.T @ (weights * (y - p)),
            rcond=1e-14,
        )[0]
        beta += step / max(1, np.abs(x @ step).max() / 2)
    return -(weights * np.logaddexp(0, (1 - 2 * y) * (offset + x @ beta))).sum()


@pytest.mark.parametrize(
    "cohort",
    [
        pytest.param(COHORT, id="ample"),
        pytest.param(brute_force.make_synthetic_cohort(n=45, seed=5), id="sparse"),
        pytest.param(
            COHORT.assign(
                improved_12mo=COHORT.improved_12mo.where(COHORT.race != "", 1)
            ),
            id="diverging",
        ),
    ],
)
def test_likelihood_ratio_statistic_equals_critical_value_at_both_limits(spark, cohort):
    actual = collect_by_key(
        profile_likelihood_intervals(make_analysis(spark, cohort)), "model"
    )
    x = brute_force.terms(cohort)
    weights = brute_force.stabilized_weights(
        cohort, brute_force.propensity_scores(cohort)
    )
    models = {
        "crude": (x[["exposed"]], 1.0, 1.0),
        "adjusted": (x, 1.0, 1.0),
        "iptw": (x[["exposed"]], weights, weights.sum() / (len(cohort) - 2)),
    }
    for name, (terms, weight, dispersion) in models.items():
        _, n, *ratios = actual[name]
        max_loglik, *limit_logliks = (
            profile_log_likelihood(terms, cohort.improved_12mo, weight, ratio)
            for ratio in ratios
        )
        assert n == len(cohort) and ratios[1] < ratios[0] < ratios[2]
        assert [2 * (max_loglik - loglik) for loglik in limit_logliks] == approx(
            [3.841459 * dispersion] * 2
        )


@pytest.mark.parametrize("arm", ["Drug A", None])
def test_single_arm_or_empty_cohort_returns_null_intervals(spark, arm):
    cohort = COHORT.assign(
        treatment="Drug A", age_at_index=COHORT.age_at_index if arm else math.nan
    )
    rows = profile_likelihood_intervals(make_analysis(spark, cohort)).collect()
    assert [row[1:] for row in rows] == [(600 if arm else 0, None, None, None)] * 3
