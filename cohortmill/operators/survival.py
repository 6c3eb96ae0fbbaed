"""Time to first improvement: Kaplan-Meier curves, Cox models and their diagnostics.

Curves are built from counts per arm and day, so window size is bounded by the follow-up horizon, not by cohort size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    inline,
    lit,
    product,
    sqrt,
    try_divide,
    when,
)

from cohortmill.models import kernels
from cohortmill.models.analysis import (
    EVENT,
    EXPOSED,
    TIME,
    CohortAnalysis,
    wald_ratio_summary,
)
from cohortmill.models.cox import Cox, ProportionalHazardsTest
from cohortmill.models.distributions import chi_square_upper
from cohortmill.runtime import create_local_df, string_array_literal


def survival_set(cohort: DataFrame) -> DataFrame:
    """Return the rows with at least one day of follow-up."""
    return cohort.filter(col(TIME) > 0)


def kaplan_meier(cohort: DataFrame) -> DataFrame:
    """Estimate each arm's survival (the proportion not yet improved) at every event or censoring time.

    Patients censored on a given day still count as at risk on that day.
    """
    at_risk = F.sum(col("n_events") + col("n_censored")).over(
        _curve_window().orderBy(desc("days"))
    )
    counts = _event_and_censor_counts(cohort).select(
        "treatment", "days", at_risk.alias("n_at_risk"), "n_events", "n_censored"
    )
    return counts.withColumn(
        "survival",
        product(1 - col("n_events") / col("n_at_risk")).over(_curve_window()),
    )


def cumulative_incidence(curves: DataFrame, z: float) -> DataFrame:
    """Compute 1 - survival from `kaplan_meier` curves, with log-scale Greenwood confidence intervals.

    The interval is null once survival reaches zero.
    """
    survival = col("survival")
    at_risk = col("n_at_risk").cast("double")
    events = col("n_events")
    half_width = z * sqrt(
        F.sum(try_divide(events, at_risk * (at_risk - events))).over(_curve_window())
    )
    margin = col("margin")
    return curves.withColumn("margin", half_width).select(
        "treatment",
        "days",
        (1 - survival).alias("incidence"),
        when(survival > 0, greatest(1 - survival * exp(margin), lit(0.0))).alias(
            "ci_low"
        ),
        when(survival > 0, 1 - survival * exp(-margin)).alias("ci_high"),
    )


def risk_table(cohort: DataFrame, days: Sequence[int]) -> DataFrame:
    """Return the number at risk per arm on each of `days`, with counts of earlier events and censored patients."""
    exits = (
        _event_and_censor_counts(cohort)
        .withColumnRenamed("days", "exit_day")
        .withColumn("days", explode(lit(list(days))))
    )
    has_exited = col("exit_day") < col("days")
    return exits.groupBy("treatment", "days").agg(
        F.sum(when(has_exited, 0).otherwise(col("n_events") + col("n_censored"))).alias(
            "n_at_risk"
        ),
        F.sum(when(has_exited, col("n_events")).otherwise(0)).alias("n_events_before"),
        F.sum(when(has_exited, col("n_censored")).otherwise(0)).alias(
            "n_censored_before"
        ),
    )


def hazard_ratio(analysis: CohortAnalysis) -> DataFrame:
    """Estimate the hazard ratio of exposure, adjusted for the plan's reduced set of hazard covariates."""
    model = analysis.hazard_model
    analysis.fit(model)
    return create_local_df(
        analysis.spark,
        [
            (
                model.n_patients,
                model.n_events,
                *wald_ratio_summary(model.fit.estimate(EXPOSED), analysis.plan.z),
            )
        ],
        "n_at_risk bigint, n_events bigint, hazard_ratio double, std_error double, "
        "ci_low double, ci_high double, p double",
    )


def hazard_ratio_table(analysis: CohortAnalysis) -> DataFrame:
    """Estimate the hazard ratio of every term in the fully adjusted model."""
    analysis.fit(analysis.full_hazard_model)
    fit, rows = analysis.full_hazard_model.fit, []
    for name in fit.names:
        estimate = fit.estimate(name)
        ratio, std_error, ci_low, ci_high, p = wald_ratio_summary(
            estimate, analysis.plan.z
        )
        rows.append(
            (
                name,
                ratio,
                std_error,
                estimate.value / std_error if estimate else None,
                p,
                ci_low,
                ci_high,
            )
        )
    schema = "term string, hazard_ratio double, std_error double, z double, p double, ci_low double, ci_high double"
    return create_local_df(analysis.spark, rows, schema)


def proportional_hazards_test(analysis: CohortAnalysis) -> DataFrame:
    """Test the full model's proportional hazards assumption, per covariate and jointly (`GLOBAL`).

    If an effect varies over time, its hazard ratio is an average over follow-up rather than a constant.
    """
    model = analysis.full_hazard_model
    analysis.fit(model)
    analysis.fit(ph_test := ProportionalHazardsTest(model))
    term_indices: dict[str, list[int]] = {}
    for index, term in enumerate(model.terms):
        term_indices.setdefault(term.covariate, []).append(index)
    if term_indices:
        term_indices["GLOBAL"] = list(range(len(model.terms)))
    rows = []
    for covariate, indices in term_indices.items():
        statistic = ph_test.statistic(indices)
        dof = len(indices)
        rows.append(
            (
                covariate,
                statistic,
                dof,
                None if statistic is None else chi_square_upper(statistic, dof),
            )
        )
    return create_local_df(
        analysis.spark, rows, "covariate string, chi_square double, df int, p double"
    )


def schoenfeld_residuals(analysis: CohortAnalysis) -> DataFrame:
    """Compute unscaled and scaled Schoenfeld residuals for each event and term of the full model.

    A residual is the patient's value minus the risk set's mean. Plotted against time, scaled residuals scatter
    around the time-varying coefficient.
    """
    model = analysis.full_hazard_model
    analysis.fit(model)
    events = (
        survival_set(analysis.rows)
        .filter(col(EVENT) == 1)
        .withColumn("days", col(TIME).cast("int"))
    )
    residual_cols = ("residual", "scaled_residual")
    if model.terms and model.fit.estimable.all():
        events = _residual_arrays(events, model)
    else:
        events = events.withColumns(
            dict.fromkeys(residual_cols, array().cast("array<double>"))
        )
    by_term = inline(
        arrays_zip(string_array_literal(model.fit.names).alias("term"), *residual_cols)
    )
    return events.select("patient_id", "days", by_term).select(
        "patient_id", "term", "days", *residual_cols
    )


def _residual_arrays(events: DataFrame, model: Cox) -> DataFrame:
    """Compute each event's residuals as arrays with one element per term.

    Tasks receive the covariance matrix and the daily term means, whose sizes do not depend on cohort size.
    """
    inputs = model.coding.inputs
    scales = np.array([term.scale for term in model.terms])
    daily_means = np.zeros((model.last_day + 1, len(scales)))
    daily_means[model.event_days.days] = model.event_days.mean_terms
    compute_residuals = partial(
        kernels.residual_rows,
        levels={name: source.levels for name, source in inputs.items()},
        columns=model.coding.columns,
        positions=model.coding.positions,
        daily_means=daily_means,
        scales=scales,
        coefficients=model.fit.coefficients,
        spread=model.n_events * model.search.peak.covariance / np.outer(scales, scales),
    )
    event_inputs = events.select(
        "patient_id",
        "days",
        *[source.column.alias(name) for name, source in inputs.items()],
    )
    schema = "patient_id string, days int, residual array<double>, scaled_residual array<double>"
    return event_inputs.mapInArrow(compute_residuals, schema)


def _event_and_censor_counts(cohort: DataFrame) -> DataFrame:
    return (
        survival_set(cohort)
        .groupBy("treatment", col(TIME).alias("days"))
        .agg(
            count_if(col(EVENT) == 1).alias("n_events"),
            count_if(col(EVENT) == 0).alias("n_censored"),
        )
    )


def _curve_window() -> WindowSpec:
    return Window.partitionBy("treatment").orderBy("days")
