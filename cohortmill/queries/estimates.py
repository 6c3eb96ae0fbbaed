"""Descriptive cohort statistics and treatment effect estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.models.analysis import analysis_set
from cohortmill.operators import (
    clustering,
    cohort,
    describe,
    effects,
    intervals,
    resampling,
    sensitivity,
    survival,
    weighting,
)
from cohortmill.queries.inputs import (
    STUDY,
    load_cohort_inputs,
    build_study_analysis,
    build_study_cohort,
)
from cohortmill.runtime import materialize


def table_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise baseline characteristics and outcomes by treatment arm."""
    return describe.table_one(build_study_cohort(spark, data_dir))


def table_one_smd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each characteristic between the two arms, with its standardised mean difference (SMD)."""
    return describe.arm_comparison(
        cohort.with_strata(materialize(build_study_cohort(spark, data_dir))),
        STUDY.analysis,
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode exposure and confounders as the design matrix shared by all models."""
    return describe.design_matrix(build_study_analysis(spark, data_dir))


def crude_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unadjusted odds ratio of improvement, which is confounded by treatment selection."""
    return effects.crude_odds_ratio(
        analysis_set(build_study_cohort(spark, data_dir), STUDY.analysis),
        STUDY.analysis,
    )


def adjusted_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total effect as an odds ratio conditional on the confounders."""
    return effects.adjusted_odds_ratio(build_study_analysis(spark, data_dir))


def outcome_term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ratio of improvement for each patient and treatment term in the adjusted model."""
    return effects.odds_ratio_table(build_study_analysis(spark, data_dir))


def g_computation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counterfactual risk of improvement under each treatment, and the contrasts between them."""
    return effects.g_computation(build_study_analysis(spark, data_dir))


def direct_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect that is not mediated by injection count."""
    return effects.direct_effect(build_study_analysis(spark, data_dir))


def continuous_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the secondary endpoint, logMAR change at twelve months, on treatment and confounders."""
    return effects.continuous_change_model(build_study_analysis(spark, data_dir))


def mediator_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate both mediation paths: treatment to injection count, and injection count to improvement."""
    return effects.mediator_paths(build_study_analysis(spark, data_dir))


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for the standardised effects by fully refitting on resampled patients."""
    return resampling.bootstrap_intervals(build_study_analysis(spark, data_dir))


def profile_likelihood_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crude, adjusted and weighted odds ratios with profile likelihood intervals, valid on sparse data."""
    return intervals.profile_likelihood_intervals(build_study_analysis(spark, data_dir))


def e_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strength of unmeasured confounding needed to explain away the standardised risk ratio."""
    risk_ratio_df = bootstrap_intervals(spark, data_dir).filter(
        "measure = 'risk_ratio'"
    )
    return sensitivity.with_e_values(
        risk_ratio_df.select("measure", "estimate", "ci_low", "ci_high")
    )


def multiple_imputation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect among all eligible initiators, using multiple imputation for missing follow-up acuity."""
    eligible_df = cohort.eligible_initiators(
        load_cohort_inputs(spark, data_dir), STUDY.cohort
    )
    checkpointed_df = materialize(
        eligible_df.select(*cohort.COHORT_COLUMNS, "interim_logmar")
    )
    return resampling.multiple_imputation_effect(
        cohort.with_strata(checkpointed_df), STUDY
    )


def random_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect per treated eye, with random intercepts for patient and site."""
    eye_cohort_df = cohort.eye_level_cohort(
        load_cohort_inputs(spark, data_dir), STUDY.cohort
    )
    return clustering.random_effect_model(eye_cohort_df, STUDY.analysis)


def propensity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each patient's probability of exposure given the confounders."""
    scored_df = weighting.with_scores(build_study_analysis(spark, data_dir))
    return scored_df.select("patient_id", "exposed", "raw_score", "propensity_score")


def stabilized_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's stabilised inverse-probability weight, before and after capping."""
    return _load_weighted_cohort(spark, data_dir).select(
        "patient_id", "exposed", "raw_weight", "weight_cap", "weight"
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the uncapped weights. Extreme values indicate poor overlap between arms."""
    return weighting.approx_weight_quantiles(
        weighting.with_raw_weights(build_study_analysis(spark, data_dir))
    )


def balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report covariate balance between the arms, before and after weighting."""
    analysis = build_study_analysis(spark, data_dir)
    return weighting.balance_table(analysis, weighting.with_capped_weights(analysis))


def iptw_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal odds ratio using capped weights, with a naive confidence interval."""
    return weighting.naive_odds_ratio(
        _load_weighted_cohort(spark, data_dir), STUDY.analysis
    )


def iptw_robust_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal odds ratio using capped weights, with the robust interval needed for valid inference."""
    return weighting.robust_odds_ratio(
        _load_weighted_cohort(spark, data_dir), STUDY.analysis
    )


def iptw_quasibinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal odds ratio using unclipped, uncapped weights and an estimated dispersion."""
    weighted_df = weighting.with_uncapped_weights(build_study_analysis(spark, data_dir))
    return weighting.quasibinomial_odds_ratio(weighted_df, STUDY.analysis)


def negative_control_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate apparent treatment effects on unrelated diagnoses to detect residual confounding."""
    diagnoses_df = load_cohort_inputs(spark, data_dir, "diagnoses")["diagnoses"]
    controls_df = weighting.negative_control_outcomes(
        _load_weighted_cohort(spark, data_dir), diagnoses_df, STUDY.cohort
    )
    return controls_df.select(
        "diagnosis_code", "cases_a", "cases_b", "crude_or", "iptw_or"
    )


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's Kaplan-Meier curve for the probability of remaining unimproved."""
    return survival.kaplan_meier(build_study_cohort(spark, data_dir))


def cumulative_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative incidence of improvement by arm and day, with confidence bands."""
    return survival.cumulative_incidence(
        kaplan_meier(spark, data_dir), STUDY.analysis.z
    )


def risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number-at-risk table for a survival plot."""
    return survival.risk_table(
        build_study_cohort(spark, data_dir), STUDY.analysis.risk_table_days
    )


def cox_hazard_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hazard ratio of first improvement, adjusted for age, baseline acuity and sex."""
    return survival.hazard_ratio(build_study_analysis(spark, data_dir))


def cox_term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hazard ratio for each term in the fully adjusted Cox model."""
    return survival.hazard_ratio_table(build_study_analysis(spark, data_dir))


def proportional_hazards_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the fully adjusted Cox model for time-varying effects."""
    return survival.proportional_hazards_test(build_study_analysis(spark, data_dir))


def schoenfeld_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Schoenfeld residuals showing how each effect in the fully adjusted Cox model varies over time."""
    return survival.schoenfeld_residuals(build_study_analysis(spark, data_dir))


def _load_weighted_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighting.with_capped_weights(build_study_analysis(spark, data_dir))
