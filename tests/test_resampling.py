"""Test the bootstrap against explicit resampling, and multiple imputation against held-out outcomes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from pytest import approx

from cohortmill import AnalysisPlan, Study
from cohortmill.models import kernels
from cohortmill.models.analysis import CohortAnalysis
from cohortmill.models.fit import Estimate
from cohortmill.operators import resampling
from cohortmill.operators.sensitivity import with_e_values
from cohortmill.runtime import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, collect_by_key


def test_resample_counts_are_independent_poisson_draws():
    counts = kernels.resample_weights({"identity": np.arange(20_000.0)}, 20)
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == approx(
        (1, 1, math.exp(-1)), abs=0.01
    )
    assert np.abs(np.corrcoef(counts.T) - np.eye(20)).max() < 0.04


def test_bootstrap_matches_explicit_resampling_in_any_row_order(spark, small_blocks):
    cohort = brute_force.make_synthetic_cohort()
    x = brute_force.terms(cohort)
    y = cohort.improved_12mo
    rng = np.random.default_rng(5)
    counts = rng.multinomial(len(x), np.full(len(x), 1 / len(x)), 1000)
    risk_exposed, risk_unexposed = np.array(
        [brute_force.standardized_risks(x, y, weights) for weights in [None, *counts]]
    ).T
    reference_estimates = {
        "risk_difference": risk_exposed - risk_unexposed,
        "risk_ratio": np.log(risk_exposed / risk_unexposed),
        "marginal_or": np.log(
            risk_exposed * (1 - risk_unexposed) / (risk_unexposed * (1 - risk_exposed))
        ),
    }
    results = [
        resampling.bootstrap_intervals(
            CohortAnalysis(
                spark.createDataFrame(pdf).repartition(partitions), AnalysisPlan()
            )
        )
        for pdf, partitions in ((cohort, 1), (cohort[::-1], 3))
    ]
    assert_same_rows(results[0].collect(), results[1].collect())
    for measure, row in collect_by_key(results[0], "measure").items():
        values = reference_estimates[measure]
        rescale = float if measure == "risk_difference" else math.log
        assert row.n_resamples == 200
        assert rescale(row.estimate) == approx(values[0])
        assert row.std_error == approx(values[1:].std(), rel=0.2)
        expected_ci = np.quantile(values[1:], [0.025, 0.975])
        assert [rescale(row.ci_low), rescale(row.ci_high)] == approx(
            expected_ci, abs=0.7 * row.std_error
        )


def test_e_values_of_known_risk_ratios(spark):
    ratios = [
        (3.9, 1.8, 8.7),
        (1 / 3.9, 1 / 8.7, 1 / 1.8),
        (1.0, 0.8, 1.2),
        (None, None, None),
    ]
    results = with_e_values(
        create_local_df(spark, ratios, "estimate double, ci_low double, ci_high double")
    ).collect()
    assert [row[3:] for row in results] == [approx((7.263034, 3.0))] * 2 + [
        (1.0, 1.0),
        (None, None),
    ]


def test_rubins_rules_on_known_estimates():
    odds_ratio, std_error, ci_low, _, _, missing_info = resampling.pool_estimates(
        [Estimate(value, 0.2) for value in (0.4, 0.5, 0.6)], 0.05
    )
    assert (odds_ratio, std_error, missing_info) == approx(
        (math.exp(0.5), math.sqrt(0.04 + 0.04 / 3), 0.25)
    )
    assert ci_low == approx(math.exp(0.5 - 2.036933 * std_error))
    assert set(resampling.pool_estimates([Estimate(0.4, 0.2), None], 0.05)) == {None}


@pytest.fixture(scope="module")
def starters():
    """Simulate treatment initiators whose dropout after a poor interim reading on Drug A inflates its effect."""
    rng = np.random.default_rng(11)
    cohort = brute_force.make_synthetic_cohort(n=8000, seed=2)
    exposed = cohort.treatment == "Drug A"
    early_gain = (
        0.04 * exposed + 0.1 * cohort.baseline_logmar + rng.normal(0, 0.1, len(cohort))
    )
    followup = (
        np.round(
            (cohort.baseline_logmar - early_gain + rng.normal(0, 0.05, len(cohort)))
            / 0.05
        )
        * 0.05
    )
    return cohort.assign(
        interim_logmar=cohort.baseline_logmar - early_gain,
        followup_logmar=followup,
        improved_12mo=(cohort.baseline_logmar - followup >= 0.1).astype(int),
        lost=rng.random(len(cohort))
        < np.where(exposed & (early_gain < 0.08), 0.7, 0.1),
    )


def run_multiple_imputation(spark, cohort, lost_to_followup, partitions=2):
    df = spark.createDataFrame(cohort).repartition(partitions)
    masked_df = df.withColumns(
        {
            name: when(~lost_to_followup, col(name))
            for name in ("followup_logmar", "improved_12mo")
        }
    )
    return collect_by_key(
        resampling.multiple_imputation_effect(masked_df, Study()), "model"
    )


def test_imputation_recovers_true_effect_under_selective_dropout(
    spark, starters, small_blocks
):
    full_data_fit = brute_force.fit_logistic(
        brute_force.terms(starters), starters.improved_12mo
    )
    complete_cases = starters[~starters.lost]
    complete_case_log_or = brute_force.fit_logistic(
        brute_force.terms(complete_cases), complete_cases.improved_12mo
    )[0][1]
    results = run_multiple_imputation(spark, starters, col("lost"))
    adjusted = results["adjusted"]

    assert complete_case_log_or - full_data_fit[0][1] > 0.5
    assert math.log(adjusted.odds_ratio) == approx(full_data_fit[0][1], abs=0.08)
    assert adjusted.ci_low < math.exp(full_data_fit[0][1]) < adjusted.ci_high
    assert (
        adjusted.std_error > full_data_fit[1][1]
        and 0 < adjusted.missing_information < 0.5
    )
    assert (adjusted.n, adjusted.n_imputed) == (8000, starters.lost.sum())
    assert_same_rows(
        run_multiple_imputation(
            spark, starters[::-1], col("lost"), partitions=3
        ).values(),
        results.values(),
    )


def test_imputation_matches_logistic_fit_when_no_outcomes_are_missing(spark, starters):
    cohort = starters[:500]
    beta, std_errors = brute_force.fit_logistic(
        brute_force.terms(cohort), cohort.improved_12mo
    )
    adjusted = run_multiple_imputation(spark, cohort, lit(False))["adjusted"]
    assert (
        adjusted.odds_ratio,
        adjusted.std_error,
        adjusted.missing_information,
    ) == approx((math.exp(beta[1]), std_errors[1], 0))


def test_imputation_returns_nulls_when_all_outcomes_are_missing(spark, starters):
    assert {
        row[1:]
        for row in run_multiple_imputation(spark, starters[:50], lit(True)).values()
    } == {(50, 50, 40, *[None] * 6)}
