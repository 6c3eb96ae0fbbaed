"""Test models on high-cardinality categorical covariates.

Each distinct free-text note in a coded column becomes its own level. All notes here are synthetic.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from cohortmill import AnalysisPlan
from cohortmill.models import newton
from cohortmill.operators import effects, resampling, survival, weighting
from tests import brute_force
from tests.support import collect_by_key
from tests.test_effects import COHORT, make_analysis, wald_summary


def add_note_levels(cohort, n_levels):
    """Assign levels round-robin so each has both arms, both outcomes and an event, keeping its coefficient finite."""
    sorted_cohort = cohort.sort_values(["treatment", "improved_12mo"])
    return sorted_cohort.assign(
        race=[f"note {i % n_levels}" for i in range(len(cohort))]
    ).sort_index()


def filter_informative_levels(cohort, outcome):
    """Return rows from levels where the outcome varies. The other levels are perfectly predicted in the limit."""
    return cohort[outcome.groupby(cohort.race).transform("nunique") > 1]


COHORT_WITH_NOTES = add_note_levels(
    brute_force.make_synthetic_cohort(n=6000, seed=1), 600
)
TERMS = brute_force.terms(COHORT_WITH_NOTES)


@pytest.fixture(scope="module")
def analysis(spark):
    return make_analysis(spark, COHORT_WITH_NOTES)


def test_outcome_and_propensity_models(analysis):
    beta, std_errors = brute_force.fit_logistic(TERMS, COHORT_WITH_NOTES.improved_12mo)
    assert effects.adjusted_odds_ratio(analysis).first()[1:] == approx(
        wald_summary(beta[1], std_errors[1])
    )
    assert analysis.outcome_model.fit.coefficients == approx(beta)
    assert np.sqrt(analysis.outcome_model.fit.variances) == approx(std_errors)

    weighted_df = weighting.with_capped_weights(analysis)
    assert weighted_df.toPandas().sort_values(
        "patient_id"
    ).raw_score.to_numpy() == approx(brute_force.propensity_scores(COHORT_WITH_NOTES))
    assert (
        weighting.balance_table(analysis, weighted_df).count() == len(TERMS.columns) - 1
    )

    slopes, std_errors = brute_force.fit_least_squares(
        TERMS, COHORT_WITH_NOTES.logmar_change
    )
    actual = effects.continuous_change_model(analysis).toPandas()
    assert (actual.coefficient.to_numpy(), actual.std_error.to_numpy()) == (
        approx(slopes),
        approx(std_errors),
    )


def test_reduced_cox_model_skips_levels_of_unused_covariates(spark, monkeypatch):
    analysis = make_analysis(spark, COHORT_WITH_NOTES.head(1500))
    get_levels = analysis.design.levels
    requested_columns = []
    monkeypatch.setattr(
        analysis.design,
        "levels",
        lambda name: requested_columns.append(name) or get_levels(name),
    )
    x = brute_force.terms(
        COHORT_WITH_NOTES.head(1500), AnalysisPlan().hazard_covariates
    )
    beta, covariance, _ = brute_force.fit_cox(
        x,
        COHORT_WITH_NOTES.time_to_event_days[:1500],
        COHORT_WITH_NOTES.event_observed[:1500],
    )
    assert survival.hazard_ratio(analysis).first()[2:4] == approx(
        (math.exp(beta[0]), math.sqrt(covariance[0, 0]))
    )
    assert requested_columns == ["sex"]


def test_full_cox_model_maximizes_partial_likelihood(analysis):
    actual = survival.hazard_ratio_table(analysis).toPandas()
    x = TERMS.to_numpy()
    time = COHORT_WITH_NOTES.time_to_event_days.to_numpy()
    event = COHORT_WITH_NOTES.event_observed.to_numpy() == 1
    hazard = np.exp(x @ np.log(actual.hazard_ratio))
    normalized_weights = []
    for day in np.unique(time[event]):
        tied = event & (time == day)
        risk_set_weights = (
            hazard
            * (time >= day)
            * (1 - np.outer(np.arange(tied.sum()) / tied.sum(), tied))
        )
        normalized_weights.append(
            risk_set_weights / risk_set_weights.sum(axis=1, keepdims=True)
        )
    means = np.vstack(normalized_weights) @ x
    expected_events = np.vstack(normalized_weights).sum(axis=0)
    covariance = np.linalg.inv(x.T @ (x * expected_events[:, None]) - means.T @ means)

    assert list(actual.term) == list(TERMS)
    assert covariance @ x.T @ (event - expected_events) == approx(
        np.zeros(len(actual)), abs=1e-8
    )
    assert actual.std_error.to_numpy() == approx(np.sqrt(np.diag(covariance)))
    assert (
        0
        < collect_by_key(survival.proportional_hazards_test(analysis), "covariate")[
            "race"
        ].p
        <= 1
    )
    event_patient_id = COHORT_WITH_NOTES.patient_id[event].iloc[0]
    assert survival.schoenfeld_residuals(analysis).where(
        col("patient_id") == event_patient_id
    ).dropna().count() == len(actual)


def test_effect_matches_reduced_model_with_many_rare_levels(spark):
    cohort = brute_force.make_synthetic_cohort(n=30_000, seed=2)
    cohort.loc[5000:, "race"] = [
        f"note {i // 2 if i < 400 else i}" for i in range(25_000)
    ]
    informative_rows = filter_informative_levels(cohort, cohort.improved_12mo)
    beta, std_errors = brute_force.fit_logistic(
        brute_force.terms(informative_rows), informative_rows.improved_12mo
    )
    sparse_analysis = make_analysis(spark, cohort)
    assert effects.adjusted_odds_ratio(sparse_analysis).first()[1:] == approx(
        wald_summary(beta[1], std_errors[1])
    )
    assert sparse_analysis.outcome_model.fit.estimable.sum() == len(beta)


def test_bootstrap_fits_resamples_with_missing_levels(spark):
    cohort = COHORT.assign(
        race=COHORT.race.where(COHORT.index >= 80, COHORT.patient_id)
    )
    intervals = resampling.bootstrap_intervals(
        make_analysis(spark, cohort), n_resamples=20
    ).collect()
    assert all(
        row.n_resamples == 20 and row.ci_low < row.estimate < row.ci_high
        for row in intervals
    )


def test_unconverged_fit_warns_and_returns_nulls(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    unconverged = make_analysis(spark, COHORT)
    with pytest.warns(newton.ConvergenceWarning):
        weighted_df = weighting.with_capped_weights(unconverged)
    assert not unconverged.propensity_model.fit.converged
    assert set(weighted_df.select("raw_score", "weight").collect()) == {(None, None)}
    with pytest.warns(newton.ConvergenceWarning):
        assert survival.hazard_ratio(unconverged).first().hazard_ratio is None
