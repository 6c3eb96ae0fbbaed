"""Estimate the eye-level treatment effect, accounting for within-patient and within-site correlation."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct

from cohortmill.models.analysis import (
    EXPOSED,
    OUTCOME,
    analysis_set,
    wald_ratio_summary,
)
from cohortmill.models.design import Design
from cohortmill.models.mixed import MixedLogistic
from cohortmill.models.passes import fit_models, coalesce_small_partitions
from cohortmill.runtime import materialize, create_local_df
from cohortmill.study import AnalysisPlan

_SCHEMA = (
    "term string, kind string, estimate double, odds_ratio double, std_error double, ci_low double, ci_high double, "
    "p double, population_odds_ratio double, variance_at_bound boolean, "
    "n_eyes bigint, n_patients bigint, n_sites bigint, converged boolean"
)

# Marginalising over a normal intercept of variance v attenuates the log odds by about sqrt(1 + v * _ATTENUATION)
# (Zeger, Liang and Albert 1988).
_ATTENUATION = (16 * math.sqrt(3) / (15 * math.pi)) ** 2


def random_effect_model(eyes: DataFrame, plan: AnalysisPlan) -> DataFrame:
    """Fit a mixed logistic model of improvement on an eye-level cohort, with patient and home site random intercepts.

    Rows of kind `fixed` hold a term's coefficient as `estimate`, and its odds ratio and confidence interval conditional
    on patient and site. `population_odds_ratio` is the marginal odds ratio; use it to compare with other models. The
    two rows of kind `random` hold the standard deviations of the patient and site intercepts in log odds; the first is
    null if no patient had both eyes treated. The site intercept replaces the site's volume tertile.

    `variance_at_bound` indicates that a variance diverged and was capped, in which case `converged` is false.
    """
    spark = eyes.sparkSession
    analysis_df = materialize(analysis_set(eyes.drop("site_volume_tertile"), plan))
    covariates = [
        name for name in (EXPOSED, *plan.confounders) if name in analysis_df.columns
    ]
    design = Design(analysis_df, covariates)
    terms = design.terms(covariates)
    if design.n == 0:
        return create_local_df(spark, [], _SCHEMA)

    patients_df = materialize(
        analysis_df.withColumn("values", struct(*covariates, OUTCOME))
        .groupBy("patient_id", "site_id")
        .agg(
            count("*").alias("n_eyes"),
            min_by("values", "eye").alias("first_eye"),
            max_by("values", "eye").alias("last_eye"),
        )
    )
    cluster_design = Design(patients_df, ["n_eyes", "site_id"])
    sites = cluster_design.levels("site_id")
    max_eyes = cluster_design.numbers["n_eyes"].high
    if max_eyes > 2:
        raise ValueError("an eye-level cohort has at most two rows per patient")
    model = MixedLogistic(terms, OUTCOME, sites, any_pairs=max_eyes == 2)
    fit_models(coalesce_small_partitions(patients_df, cluster_design.n), [model])

    summary = (
        model.at_bound,
        design.n,
        cluster_design.n,
        len(sites),
        model.converged and not model.at_bound,
    )
    return create_local_df(
        spark,
        [(*row, *summary) for row in _build_result_rows(model, max_eyes == 2, plan)],
        _SCHEMA,
    )


def _build_result_rows(
    model: MixedLogistic, any_pairs: bool, plan: AnalysisPlan
) -> Iterator[tuple]:
    attenuation_factor = math.sqrt(
        1 + _ATTENUATION * (model.patient_variance + model.site_variance)
    )
    for name in model.fit.names:
        if estimate := model.fit.estimate(name):
            marginal_odds_ratio = wald_ratio_summary(
                estimate._replace(value=estimate.value / attenuation_factor), plan.z
            )[0]
            yield name, "fixed", estimate.value, *wald_ratio_summary(
                estimate, plan.z
            ), marginal_odds_ratio
        else:
            yield name, "fixed", *(None,) * 7
    yield "patient", "random", (
        math.sqrt(model.patient_variance) if any_pairs else None
    ), *(None,) * 6
    yield "site", "random", math.sqrt(model.site_variance), *(None,) * 6
