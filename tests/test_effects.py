"""Test outcome models and weighting against row-level NumPy reference implementations."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cohortmill import AnalysisPlan, CohortDefinition
from cohortmill.models import passes
from cohortmill.models.analysis import CohortAnalysis, analysis_set
from cohortmill.models.logistic import Logistic
from cohortmill.operators import effects, weighting
from cohortmill.runtime import create_local_df
from tests import brute_force
from tests.brute_force import Z
from tests.support import assert_same_rows, collect_by_key

PLAN = AnalysisPlan()
COHORT = brute_force.make_synthetic_cohort()
TERMS = brute_force.terms(COHORT)


def make_analysis(spark, cohort, partitions=2, plan=PLAN):
    return CohortAnalysis(spark.createDataFrame(cohort).repartition(partitions), plan)


def wald_summary(coef, std_error):
    p = math.erfc(abs(coef / std_error) / math.sqrt(2))
    return (
        math.exp(coef),
        std_error,
        math.exp(coef - Z * std_error),
        math.exp(coef + Z * std_error),
        p,
    )


@pytest.fixture(scope="module")
def analysis(spark):
    return make_analysis(spark, COHORT)


@pytest.fixture(scope="module")
def weighted(analysis):
    return weighting.with_capped_weights(analysis)


def test_crude_odds_ratio_of_known_contingency_table(spark):
    rows = (
        [("Drug A", 1)] * 30
        + [("Drug A", 0)] * 10
        + [("Drug B", 1)] * 20
        + [("Drug B", 0)] * 20
    )
    cohort = create_local_df(
        spark,
        [*rows, (None, 1), ("Drug A", None)],
        "treatment string, improved_12mo int",
    )
    n, odds_ratio, _, ci_low, ci_high, p = effects.crude_odds_ratio(
        analysis_set(cohort, PLAN), PLAN
    ).first()
    assert (n, odds_ratio, ci_low, ci_high, p) == approx(
        (80, 3.0, 1.163997, 7.731979, 0.022945), abs=1e-6
    )

    narrower = effects.crude_odds_ratio(
        analysis_set(cohort, PLAN), AnalysisPlan(alpha=0.2)
    ).first()
    assert ci_low < narrower.ci_low < narrower.ci_high < ci_high

    zero_cell_df = analysis_set(
        cohort.where("treatment = 'Drug B' OR improved_12mo = 1"), PLAN
    )
    assert tuple(effects.crude_odds_ratio(zero_cell_df, PLAN).first()) == (
        70,
        *[None] * 5,
    )


def test_adjusted_odds_ratio(analysis):
    beta, std_errors = brute_force.fit_logistic(TERMS, COHORT.improved_12mo)
    assert tuple(effects.adjusted_odds_ratio(analysis).first()) == approx(
        (600, *wald_summary(beta[1], std_errors[1])), rel=1e-7
    )
    expected = [
        (name, 600, *wald_summary(coef, std_error))
        for name, coef, std_error in zip(TERMS, beta[1:], std_errors[1:])
    ]
    assert_same_rows(effects.odds_ratio_table(analysis).collect(), expected, rel=1e-7)


def test_adjustment_removes_confounding(spark):
    # Drug A triples the odds in both strata, but is mostly given in the stratum with higher baseline odds of improvement.
    cell_counts = {
        (1.0, "Drug A"): (90, 10),
        (1.0, "Drug B"): (15, 5),
        (0.2, "Drug A"): (10, 10),
        (0.2, "Drug B"): (25, 75),
    }
    rows = [
        (*key, 1 - i)
        for key, counts in cell_counts.items()
        for i, count in enumerate(counts)
        for _ in range(count)
    ]
    cohort = create_local_df(
        spark, rows, "baseline_logmar double, treatment string, improved_12mo int"
    ).coalesce(1)
    stratified = CohortAnalysis(cohort, PLAN)
    assert effects.crude_odds_ratio(stratified.rows, PLAN).first().odds_ratio == approx(
        10
    )
    assert effects.adjusted_odds_ratio(stratified).first().odds_ratio == approx(3)
    marginal = effects.g_computation(stratified).first()
    assert (marginal.risk_treated, marginal.risk_untreated) == approx((0.7, 0.5))
    iptw_estimate = weighting.naive_odds_ratio(
        weighting.with_uncapped_weights(stratified), PLAN
    ).first()
    assert iptw_estimate.odds_ratio == approx(marginal.marginal_or)


def test_estimate_is_invariant_to_row_order_and_tree_aggregation(
    spark, analysis, small_blocks, monkeypatch
):
    expected = effects.adjusted_odds_ratio(analysis).first()
    monkeypatch.setattr(passes, "FAN_IN", 2)
    shuffled = make_analysis(spark, COHORT.sample(frac=1, random_state=1), partitions=5)
    assert shuffled.rows.rdd.getNumPartitions() == 5
    assert tuple(effects.adjusted_odds_ratio(shuffled).first()) == approx(
        tuple(expected), rel=1e-10
    )


def test_fit_tolerates_cache_eviction_between_passes(spark, analysis):
    class CacheEvictingLogistic(Logistic):
        def absorb(self, total):
            cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
            assert cached_rdds or self.points.any()
            for rdd in cached_rdds:
                rdd.unpersist(True)
            super().absorb(total)

    model = CacheEvictingLogistic(analysis.terms, "improved_12mo")
    analysis.fit(model)
    assert model.fit.coefficients == approx(
        brute_force.fit_logistic(TERMS, COHORT.improved_12mo)[0]
    )


def test_g_computation(analysis):
    risk1, risk0 = brute_force.standardized_risks(TERMS, COHORT.improved_12mo)
    expected = (
        600,
        risk1,
        risk0,
        risk1 - risk0,
        risk1 / risk0,
        (risk1 / (1 - risk1)) / (risk0 / (1 - risk0)),
    )
    assert tuple(effects.g_computation(analysis).first()) == approx(expected, rel=1e-8)


def test_direct_effect_and_mediator_paths(analysis):
    beta, std_errors = brute_force.fit_logistic(
        TERMS.assign(count=COHORT.injection_count_yr1), COHORT.improved_12mo
    )
    slopes, slope_std_errors = brute_force.fit_least_squares(
        TERMS, COHORT.injection_count_yr1
    )
    paths = collect_by_key(effects.mediator_paths(analysis), "path")
    assert paths["treatment_to_mediator"][1:] == approx(
        (600, slopes[1], slope_std_errors[1]), rel=1e-8
    )
    assert paths["mediator_to_outcome"][1:] == approx(
        (600, beta[-1], std_errors[-1]), rel=1e-7
    )
    assert effects.direct_effect(analysis).first()[1:] == approx(
        wald_summary(beta[1], std_errors[1]), rel=1e-7
    )


def test_continuous_change_model(analysis):
    actual = collect_by_key(effects.continuous_change_model(analysis), "term")
    assert list(actual) == ["intercept", *TERMS]
    for row, coef, std_error in zip(
        actual.values(), *brute_force.fit_least_squares(TERMS, COHORT.logmar_change)
    ):
        assert row[1:] == approx(
            (coef, std_error, coef - Z * std_error, coef + Z * std_error), rel=1e-8
        )


def test_effect_matches_reduced_model_with_collinear_confounder_and_separated_level(
    spark,
):
    cohort = COHORT.assign(
        site_volume_tertile=COHORT.sex.map({"F": "low", "M": "high"})
    )
    cohort.loc[cohort.race == "", "improved_12mo"] = 1
    informative_rows = cohort[cohort.race != ""]
    beta, std_errors = brute_force.fit_logistic(
        brute_force.terms(
            informative_rows, ["age_at_index", "sex", "race", "baseline_logmar"]
        ),
        informative_rows.improved_12mo,
    )
    degenerate = make_analysis(spark, cohort, partitions=1)
    assert effects.adjusted_odds_ratio(degenerate).first()[1:] == approx(
        wald_summary(beta[1], std_errors[1]), rel=1e-7
    )
    assert {
        row[1:] for row in effects.continuous_change_model(degenerate).collect()
    } == {(None,) * 4}


def test_effect_matches_reduced_model_when_coefficients_diverge_at_different_rates(
    spark,
):
    cohort = brute_force.make_synthetic_cohort(n=30, seed=78)
    sparse_analysis = make_analysis(spark, cohort, partitions=1)
    actual = effects.adjusted_odds_ratio(sparse_analysis).first()

    # Under separation, perfectly predicted patients drop out of the fit, along with the terms that only they identify.
    x = brute_force.terms(cohort)
    y = cohort.improved_12mo
    is_informative = (
        abs(
            y
            - brute_force.sigmoid(
                brute_force.add_intercept(x)
                @ sparse_analysis.outcome_model.fit.coefficients
            )
        )
        > 1e-8
    )
    is_independent = (
        np.abs(np.diag(np.linalg.qr(brute_force.add_intercept(x[is_informative])).R))[
            1:
        ]
        > 1e-9
    )
    beta, std_errors = brute_force.fit_logistic(
        x.loc[is_informative, is_independent], y[is_informative]
    )
    assert (~is_independent).sum() == 2
    assert actual[1:] == approx(wald_summary(beta[1], std_errors[1]))


@pytest.mark.parametrize(
    "cohort",
    [
        pytest.param(COHORT.assign(sex=COHORT.treatment), id="arm is a confounder"),
        pytest.param(
            COHORT.query("treatment == 'Drug B' or improved_12mo == 1"),
            id="one arm always improves",
        ),
    ],
)
def test_non_estimable_effect_is_null(spark, cohort):
    degenerate = make_analysis(spark, cohort, partitions=1)
    assert tuple(effects.adjusted_odds_ratio(degenerate).first()) == (
        len(cohort),
        *[None] * 5,
    )
    assert tuple(effects.g_computation(degenerate).first()) == (
        len(cohort),
        *[None] * 5,
    )


def test_propensity_scores_and_capped_weights(weighted):
    actual = weighted.toPandas().sort_values("patient_id")
    expected_scores = brute_force.propensity_scores(COHORT)
    assert actual.raw_score.to_numpy() == approx(expected_scores, rel=1e-8)
    assert actual.weight.to_numpy() == approx(
        brute_force.capped_weights(COHORT), rel=1e-8
    )
    assert (actual.weight < actual.raw_weight).sum() == 6


def test_propensity_scores_are_clipped_for_single_arm_level(spark):
    cohort = COHORT.assign(
        treatment=COHORT.treatment.where(COHORT.race != "Asian", "Drug A")
    )
    scored_rows = (
        weighting.with_scores(make_analysis(spark, cohort, partitions=1))
        .where("race = 'Asian'")
        .collect()
    )
    assert all(
        row.raw_score > 1 - 1e-6 and row.propensity_score == 0.98 for row in scored_rows
    )


def test_weighted_odds_ratios(analysis, weighted):
    weights = brute_force.capped_weights(COHORT)
    x = brute_force.add_intercept(TERMS.exposed)
    y = COHORT.improved_12mo
    beta, std_errors = brute_force.fit_logistic(TERMS.exposed, y, weights)
    naive = weighting.naive_odds_ratio(weighted, PLAN).first()
    assert (
        naive[1:5] == approx(wald_summary(beta[1], std_errors[1])[:4], rel=1e-8)
        and naive.interval_kind == "naive"
    )

    fitted = brute_force.sigmoid(x @ beta)
    bread = np.linalg.inv(x.T @ (x * (weights * fitted * (1 - fitted))[:, None]))
    scores = x * (weights * (y.to_numpy() - fitted))[:, None]
    robust_std_error = math.sqrt((bread @ scores.T @ scores @ bread)[1, 1])
    assert weighting.robust_odds_ratio(weighted, PLAN).first()[1:] == approx(
        wald_summary(beta[1], robust_std_error)[:4], rel=1e-8
    )

    uncapped_weights = brute_force.stabilized_weights(
        COHORT, brute_force.propensity_scores(COHORT)
    )
    beta, std_errors = brute_force.fit_logistic(TERMS.exposed, y, uncapped_weights)
    fitted = brute_force.sigmoid(x @ beta)
    pearson_dispersion = (
        uncapped_weights * (y - fitted) ** 2 / (fitted * (1 - fitted))
    ).sum() / 598
    quasi = weighting.quasibinomial_odds_ratio(
        weighting.with_uncapped_weights(analysis), PLAN
    ).first()
    *interval, normal_p = wald_summary(
        beta[1], std_errors[1] * math.sqrt(pearson_dispersion)
    )
    assert (*quasi[1:5], quasi.dispersion) == approx(
        (*interval, pearson_dispersion), rel=1e-8
    )
    assert normal_p < quasi.p < 2 * normal_p


def test_balance_table(analysis, weighted):
    def compute_smd(x, weights):
        arms = [TERMS.exposed == arm for arm in (1, 0)]
        means = [np.average(x[arm], weights=weights[arm]) for arm in arms]
        variances = [
            np.average((x[arm] - mean) ** 2, weights=weights[arm])
            for arm, mean in zip(arms, means)
        ]
        return abs(means[0] - means[1]) / math.sqrt(np.mean(variances))

    actual = collect_by_key(weighting.balance_table(analysis, weighted), "covariate")
    assert set(actual) == set(TERMS) - {"exposed"}
    for name, row in actual.items():
        assert row.smd_unweighted == approx(compute_smd(TERMS[name], np.ones(600)))
        assert row.smd_weighted == approx(
            compute_smd(TERMS[name], brute_force.capped_weights(COHORT))
        )
        assert row.balanced == (row.smd_weighted < 0.1)
    assert (
        actual["baseline_logmar"].smd_weighted
        < actual["baseline_logmar"].smd_unweighted / 5
    )


def test_approx_weight_quantiles_are_within_rank_tolerance(weighted):
    raw_weights = brute_force.stabilized_weights(
        COHORT, brute_force.propensity_scores(COHORT).clip(0.02, 0.98)
    )
    rows = weighting.approx_weight_quantiles(weighted).collect()
    assert len(rows) == 21
    for row in rows:
        weights = (
            raw_weights
            if row.arm == "all"
            else raw_weights[COHORT.treatment == row.arm]
        )
        assert row.n == len(weights)
        assert (weights <= row.approx_weight * (1 + 1e-9)).sum() == approx(
            row.pct / 100 * row.n, abs=1
        )


def test_negative_controls_count_each_patient_once_within_follow_up(spark, weighted):
    is_case = COHORT.index % 5 == 0
    rows = [
        (patient_id, "I10", date(2024, 1, day))
        for patient_id in COHORT.patient_id[is_case]
        for day in (2, 9)
    ]
    rows += [
        (patient_id, "I10", day)
        for patient_id in COHORT.patient_id
        for day in (date(2024, 1, 1), date(2025, 1, 1))
    ]
    rows += [
        ("P00000", "H35.81", date(2024, 6, 1)),
        ("P00000", "N18.3", date(2024, 12, 31)),
        ("X", "Z00", date(2024, 6, 1)),
    ]
    diagnoses_df = create_local_df(
        spark, rows, "patient_id string, diagnosis_code string, diagnosis_date date"
    )
    actual = collect_by_key(
        weighting.negative_control_outcomes(weighted, diagnoses_df, CohortDefinition()),
        "diagnosis_code",
    )

    assert set(actual) == {"I10", "N18.3"}
    assert (actual["N18.3"].crude_or, actual["N18.3"].iptw_or) == (None, None)
    assert actual["I10"].cases_a + actual["I10"].cases_b == 120
    for column, weights in (
        ("crude_or", 1.0),
        ("iptw_or", brute_force.capped_weights(COHORT)),
    ):
        assert actual["I10"][column] == approx(
            math.exp(brute_force.fit_logistic(TERMS.exposed, is_case, weights)[0][1])
        )
