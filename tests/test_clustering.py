"""Test the random-effect model against a reference likelihood implementation and known parameters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pytest import approx

from cohortmill import AnalysisPlan
from cohortmill.operators.clustering import random_effect_model
from tests import brute_force
from tests.support import collect_by_key


def make_synthetic_eyes(n_patients, n_sites, patient_sd, site_sd, paired_share, seed=4):
    """Simulate eye-level data with log odds of -0.5 + 0.8 for Drug A + baseline acuity + patient and site intercepts."""
    rng = np.random.default_rng(seed)
    site_ids = rng.integers(0, n_sites, n_patients)
    intercepts = (
        rng.normal(0, patient_sd, n_patients)
        + rng.normal(0, site_sd, n_sites)[site_ids]
    )
    patient_ids = np.concatenate(
        [np.arange(n_patients), np.arange(int(paired_share * n_patients))]
    )
    exposed = rng.random(len(patient_ids)) < 0.5
    baseline = rng.uniform(0, 1.3, len(patient_ids))
    probabilities = brute_force.sigmoid(
        -0.5 + 0.8 * exposed + baseline + intercepts[patient_ids]
    )
    return pd.DataFrame(
        {
            "patient_id": patient_ids.astype(str),
            "eye": np.where(np.arange(len(patient_ids)) < n_patients, "OS", "OD"),
            "site_id": site_ids[patient_ids].astype(str),
            "treatment": np.where(exposed, "Drug A", "Drug B"),
            "baseline_logmar": baseline,
            "improved_12mo": (rng.random(len(patient_ids)) < probabilities).astype(int),
        }
    )


def fit(spark, eyes):
    return collect_by_key(
        random_effect_model(spark.createDataFrame(eyes), AnalysisPlan()), "term"
    )


def test_single_site_fit_maximises_marginal_likelihood(spark, small_blocks):
    eyes = make_synthetic_eyes(1500, 1, patient_sd=1.3, site_sd=0, paired_share=0.6)
    x = brute_force.add_intercept(brute_force.terms(eyes, ["baseline_logmar"]))
    nodes, weights = np.polynomial.hermite_e.hermegauss(60)
    sign = 2 * eyes.improved_12mo.to_numpy()[:, None] - 1

    def log_likelihood(params):
        probabilities = brute_force.sigmoid(
            sign * ((x @ params[:-1])[:, None] + params[-1] * nodes)
        )
        return np.log(
            pd.DataFrame(probabilities).groupby(eyes.patient_id).prod().to_numpy()
            @ weights
        ).sum()

    results = fit(spark, eyes)
    params = np.array(
        [
            results[term].estimate
            for term in ("intercept", "exposed", "baseline_logmar", "patient")
        ]
    )
    gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-4
        for step in 1e-4 * np.eye(4)
    ]
    assert gradient == approx(np.zeros(4), abs=1e-3)
    assert results["site"].estimate == 0
    assert results["exposed"][-4:] == (2400, 1500, 1, True)


def test_known_parameters_are_recovered(spark):
    eyes = make_synthetic_eyes(
        12_000, 120, patient_sd=1.5, site_sd=0.6, paired_share=0.7
    )
    results = fit(spark, eyes)
    pooled_log_odds_ratio = brute_force.fit_logistic(
        brute_force.terms(eyes, ["baseline_logmar"]), eyes.improved_12mo
    )[0][1]
    assert results["exposed"].population_odds_ratio == approx(
        np.exp(pooled_log_odds_ratio), rel=0.05
    )
    assert results["exposed"].converged
    assert results["exposed"].estimate == approx(
        0.8, abs=3 * results["exposed"].std_error
    )
    assert results["exposed"].std_error < 0.05
    assert (results["patient"].estimate, results["site"].estimate) == approx(
        (1.5, 0.6), abs=0.12
    )


def test_converges_with_only_twelve_eye_pairs(spark):
    results = fit(
        spark,
        make_synthetic_eyes(
            600, 20, patient_sd=3, site_sd=0.7, paired_share=0.02, seed=13
        ),
    )
    assert results["exposed"].converged


def test_reduces_to_logistic_regression_without_clustering(spark):
    eyes = make_synthetic_eyes(500, 1, patient_sd=0, site_sd=0, paired_share=0)
    beta, std_errors = brute_force.fit_logistic(
        brute_force.terms(eyes, ["baseline_logmar"]), eyes.improved_12mo
    )
    results = fit(spark, eyes)
    assert (results["exposed"].estimate, results["exposed"].std_error) == approx(
        (beta[1], std_errors[1]), rel=1e-5
    )
    assert results["patient"].estimate is None


def test_single_arm_has_no_effect_estimate_and_empty_input_returns_no_rows(spark):
    eyes = make_synthetic_eyes(
        300, 3, patient_sd=1, site_sd=0.5, paired_share=0.5
    ).assign(treatment="Drug A")
    results = fit(spark, eyes)
    assert (
        results["exposed"].odds_ratio is None
        and results["baseline_logmar"].odds_ratio > 1
    )
    assert (
        random_effect_model(
            spark.createDataFrame(eyes).limit(0), AnalysisPlan()
        ).count()
        == 0
    )


def test_diverging_variance_is_flagged(spark):
    eyes = make_synthetic_eyes(400, 1, patient_sd=1, site_sd=0, paired_share=1)
    results = fit(
        spark,
        eyes.assign(
            improved_12mo=eyes.groupby("patient_id").improved_12mo.transform("first")
        ),
    )
    assert results["patient"].variance_at_bound and not results["patient"].converged


def test_supports_high_cardinality_covariate(spark):
    eyes = make_synthetic_eyes(4000, 1, patient_sd=0, site_sd=0, paired_share=0)
    eyes["race"] = [f"made-up note {i % 150}" for i in range(len(eyes))]
    beta, std_errors = brute_force.fit_logistic(
        brute_force.terms(eyes, ["race", "baseline_logmar"]), eyes.improved_12mo
    )
    results = fit(spark, eyes)
    assert (results["exposed"].estimate, results["exposed"].std_error) == approx(
        (beta[1], std_errors[1]), rel=1e-5
    )
