"""Estimators that refit a model many times: the bootstrap and multiple imputation.

Resampled and imputed tables are never materialized. Each task derives all replicates of its rows from a hash of the
patient id, and all replicates are fitted in the same passes, so 200 fits scan the cohort about as often as one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, shiftrightunsigned

from cohortmill.functions import draws
from cohortmill.functions.acuity import LOGMAR_PER_LETTER
from cohortmill.models import kernels
from cohortmill.models.analysis import (
    EXPOSED,
    OUTCOME,
    CohortAnalysis,
    wald_ratio_summary,
    with_exposure,
)
from cohortmill.models.design import Design, Input, Term
from cohortmill.models.distributions import student_critical_value, student_two_sided
from cohortmill.models.fit import Estimate
from cohortmill.models.kernels import Kernel
from cohortmill.models.linear import LeastSquares
from cohortmill.models.logistic import Logistic
from cohortmill.models.passes import (
    cached_blocks,
    fit_models,
    coalesce_small_partitions,
)
from cohortmill.operators.effects import marginal_contrasts, standardized_risks
from cohortmill.runtime import materialize, create_local_df
from cohortmill.study import Study

N_RESAMPLES = 200
N_IMPUTATIONS = 40

# Variation between replicates is far larger than this tolerance, so tighter convergence is unnecessary.
_REPLICATE_TOLERANCE = 1e-6
# Approximates infinite degrees of freedom, e.g. when no values are missing.
_MAX_DF = 1e7


def bootstrap_intervals(
    analysis: CohortAnalysis, n_resamples: int = N_RESAMPLES
) -> DataFrame:
    """Compute bootstrap percentile intervals for the g-computation effects.

    Standard errors of the two ratios are on the log scale. Each patient gets a Poisson weight in each resample
    (Poisson bootstrap), so resamples match the cohort size on average.
    """
    plan = analysis.plan
    weights = partial(kernels.resample_weights, replicates=n_resamples)
    extra_inputs = {"identity": _patient_random_key(plan.seed, "bootstrap")}
    bootstrap_model = Logistic(
        analysis.terms,
        OUTCOME,
        weights,
        n_resamples,
        extra_inputs,
        _REPLICATE_TOLERANCE,
    )
    replicate_contrasts = []
    if analysis.exposed_share is not None:
        with cached_blocks(analysis.rows, [bootstrap_model]) as blocks:
            blocks.fit([analysis.outcome_model, bootstrap_model])
            risk_kernel = partial(
                kernels.counterfactual_risks,
                columns=bootstrap_model.coding.columns,
                exposure=EXPOSED,
                points=bootstrap_model.points,
                weights=weights,
            )
            (risk_sums,) = blocks.totals([risk_kernel])
        replicate_contrasts = [
            marginal_contrasts(treated / size, untreated / size)
            for fit, (size, treated, untreated) in zip(bootstrap_model.fits, risk_sums)
            if fit.estimate(EXPOSED)
        ]

    risks, rows = standardized_risks(analysis), []
    for measure in ("risk_difference", "risk_ratio", "marginal_or"):
        values = np.array([contrasts[measure] for contrasts in replicate_contrasts])
        se_and_ci = (None, None, None)
        if risks and len(values) > 1:
            std_error = np.std(
                values if measure == "risk_difference" else np.log(values), ddof=1
            )
            se_and_ci = (
                float(std_error),
                *np.quantile(values, [plan.alpha / 2, 1 - plan.alpha / 2]).tolist(),
            )
        rows.append(
            (
                measure,
                marginal_contrasts(*risks)[measure] if risks else None,
                *se_and_ci,
                len(values),
            )
        )
    schema = "measure string, estimate double, std_error double, ci_low double, ci_high double, n_resamples int"
    return create_local_df(analysis.spark, rows, schema)


def multiple_imputation_effect(
    eligible: DataFrame, study: Study, n_imputations: int = N_IMPUTATIONS
) -> DataFrame:
    """Estimate crude and adjusted odds ratios over all eligible initiators, including those lost to follow-up.

    Missing follow-up acuities are assumed to be missing at random given arm, confounders, mediators and the last
    interim acuity. They are imputed by predictive mean matching (Little 1988), so each is a value observed in a
    similar patient, and the fits are pooled by Rubin's rules (Rubin 1987). `missing_information` is the fraction of
    the variance attributable to the missing values.
    """
    plan = study.analysis
    interim_gain = col("baseline_logmar") - col("interim_logmar")
    auxiliary_cols = {
        "interim_gain": coalesce(interim_gain, lit(0.0)),
        "has_interim": interim_gain.isNotNull(),
    }
    covariates = [
        name
        for name in (*plan.confounders, *plan.mediators)
        if name in eligible.columns
    ]
    df = materialize(
        with_exposure(eligible.dropna(subset=covariates), plan).withColumns(
            auxiliary_cols
        )
    )
    predictors = [EXPOSED, *covariates, *auxiliary_cols]
    design = Design(df, predictors)
    imputation_model = LeastSquares(design.terms(predictors), Term("followup_logmar"))

    df = coalesce_small_partitions(df, design.n)
    fit_models(df, [imputation_model])
    donors = _donor_counts(df, imputation_model)
    model_specs = {"crude": [EXPOSED], "adjusted": [EXPOSED, *plan.confounders]}
    pooled = dict.fromkeys(model_specs, (None,) * 6)
    if imputation_model.residual_df > 0:
        outcome = _build_imputer(imputation_model, donors, study, n_imputations)
        inputs = imputation_model.inputs | {
            "plain_baseline": Input(col("baseline_logmar")),
            "identity": _patient_random_key(plan.seed, "imputation"),
        }
        models = {
            name: Logistic(
                design.terms(model_cols),
                outcome,
                None,
                n_imputations,
                inputs,
                _REPLICATE_TOLERANCE,
            )
            for name, model_cols in model_specs.items()
        }
        fit_models(df, list(models.values()))
        pooled = {
            name: pool_estimates([fit.estimate(EXPOSED) for fit in m.fits], plan.alpha)
            for name, m in models.items()
        }

    n_imputed = design.n - int(donors[:, 2].sum())
    return create_local_df(
        df.sparkSession,
        [
            (name, design.n, n_imputed, n_imputations, *values)
            for name, values in pooled.items()
        ],
        "model string, n bigint, n_imputed bigint, n_imputations int, odds_ratio double, std_error double, "
        "ci_low double, ci_high double, p double, missing_information double",
    )


def pool_estimates(
    estimates: Sequence[Estimate | None], alpha: float
) -> tuple[float | None, ...]:
    """Pool log-ratio estimates using Rubin's rules.

    Return the ratio, standard error, confidence limits, p-value and between-imputation fraction of the variance.
    All are None if any imputation has no estimate, since pooling only the others would be biased.
    """
    if None in estimates:
        return (None,) * 6
    values, std_errors = np.array(estimates).T
    between_variance = (1 + 1 / len(values)) * float(values.var(ddof=1))
    total_variance = float(np.mean(std_errors**2)) + between_variance
    missing_information = between_variance / total_variance
    dof = 1 / max(missing_information**2 / (len(values) - 1), 1 / _MAX_DF)
    pooled = Estimate(float(values.mean()), math.sqrt(total_variance))
    ratio_summary = wald_ratio_summary(pooled, student_critical_value(alpha, dof))[:-1]
    return (
        *ratio_summary,
        student_two_sided(pooled.value / pooled.std_error, dof),
        missing_information,
    )


def _patient_random_key(seed: int, purpose: str) -> Input:
    """Return a per-patient random integer that is exactly representable as a double."""
    return Input(shiftrightunsigned(draws.random_bits(seed, purpose, "patient_id"), 11))


def _donor_counts(df: DataFrame, imputation_model: LeastSquares) -> np.ndarray:
    """Return sorted rows of (donor pool, observed acuity, patient count).

    A donor pool holds the measured patients whose predicted acuity falls on the same letter. Observed acuities are
    not binned: the number of distinct values is bounded by the lines on the eye charts in use, not by cohort size.
    """
    observed = imputation_model.fit.with_linear_predictor(
        df.filter(col("followup_logmar").isNotNull())
    )
    counts = observed.groupBy(
        floor(col("linear_predictor") / LOGMAR_PER_LETTER), "followup_logmar"
    ).count()
    return np.array(sorted(counts.collect()), dtype=float).reshape(-1, 3)


def _build_imputer(
    imputation_model: LeastSquares, donors: np.ndarray, study: Study, n_imputations: int
) -> Kernel:
    """Build the kernel that imputes the outcome by predictive mean matching.

    Each imputation draws its own coefficients and donor probabilities, so the variance reflects uncertainty in both.
    """
    rng = np.random.default_rng(study.analysis.seed)
    coefficient_draws = imputation_model.plausible_points(rng, n_imputations)
    pools, pool_starts, pool_indices = np.unique(
        donors[:, 0], return_index=True, return_inverse=True
    )
    donor_weights = rng.gamma(donors[:, 2], size=(n_imputations, len(donors)))
    donor_probs = (
        donor_weights
        / np.add.reduceat(donor_weights, pool_starts, axis=1)[:, pool_indices]
    )
    return partial(
        kernels.imputed_improvement,
        columns=imputation_model.coding.columns,
        points=coefficient_draws,
        pool_edges=(pools[:-1] + pools[1:] + 1) / 2 * LOGMAR_PER_LETTER,
        readings=donors[:, 1],
        cumulative_shares=donor_probs.cumsum(axis=1),
        min_gain=study.cohort.min_logmar_gain,
    )
