"""Sensitivity analyses for design parameters, loss to follow-up and unmeasured confounding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cohortmill.extract import Extract
from cohortmill.functions.acuity import LOGMAR_PER_LETTER
from cohortmill.functions.ratios import e_value, odds_ratio
from cohortmill.operators import cohort
from cohortmill.operators.relational import union_all, with_exclusive_running_total
from cohortmill.runtime import create_local_df
from cohortmill.study import Study

# For each scenario, the value imputed for missing outcomes in the (exposed, comparator) arms.
# None excludes those patients.
MISSING_OUTCOME_SCENARIOS = {
    "complete_case": (None, None),
    "none_improved": (0, 0),
    "all_improved": (1, 1),
    "favours_a": (1, 0),
    "favours_b": (0, 1),
}


@dataclass(frozen=True)
class DesignGrid:
    """Grid of alternative cohort design parameters. Every combination is evaluated."""

    washout_days: Sequence[int] = (180, 365)
    baseline_days: Sequence[int] = (14, 30)
    tolerance_days: Sequence[int] = (60, 90)
    gain_letters: Sequence[int] = (5, 15)


def design_sensitivity(
    curated: Extract, study: Study, grid: DesignGrid = DesignGrid()
) -> DataFrame:
    """Compute arm sizes, improved counts and the crude odds ratio for each parameter combination in the grid.

    The cohort is built once, with the most lenient parameters. The nearest measurement in a wide window is also the
    nearest in any narrower window that contains it, so each combination is only a filter on that cohort.
    """
    lenient_definition = replace(
        study.cohort,
        washout_days=min(grid.washout_days),
        baseline_days=max(grid.baseline_days),
        tolerance_days=max(grid.tolerance_days),
    )
    params = {name: list(values) for name, values in asdict(grid).items()}
    variants = cohort.completers(curated, lenient_definition)
    for name, values in params.items():
        variants = variants.withColumn(name, explode(lit(values)))
    members = variants.filter(
        coalesce(col("last_prior_day") < -col("washout_days"), lit(True))
        & (datediff("index_date", "baseline_date") <= col("baseline_days"))
        & (
            F.abs(
                datediff("followup_date", "index_date")
                - lenient_definition.followup_days
            )
            <= col("tolerance_days")
        )
    ).select(
        *params,
        (col("treatment") != study.analysis.comparator).alias("exposed"),
        (col("logmar_change") >= LOGMAR_PER_LETTER * col("gain_letters")).alias(
            "improved"
        ),
    )
    combinations = create_local_df(
        curated.spark, product(*params.values()), ", ".join(f"{c} int" for c in params)
    )
    exposed = col("exposed")
    improved = col("improved")
    counts = (
        union_all([members, combinations])
        .groupBy(*params)
        .agg(
            count_if(exposed).alias("n_a"),
            count_if(~exposed).alias("n_b"),
            count_if(exposed & improved).alias("improved_a"),
            count_if(~exposed & improved).alias("improved_b"),
        )
    )
    a, c = col("improved_a"), col("improved_b")
    return counts.withColumn(
        "crude_or", odds_ratio(a, col("n_a") - a, c, col("n_b") - c)
    )


def retention_by_severity(eligible: DataFrame) -> DataFrame:
    """Compute the percentage of eligible initiators with a follow-up measurement, by baseline acuity quartile and arm.

    Tied acuities fall in the same quartile, so the ranking runs over distinct acuity values rather than patients.
    """
    acuity_counts = eligible.groupBy("baseline_logmar", "treatment").agg(
        count("*").alias("n_eligible"), count("followup_logmar").alias("n_retained")
    )
    ranked, n_total = with_exclusive_running_total(
        acuity_counts, "n_better", col("n_eligible"), ["baseline_logmar"]
    )
    return (
        ranked.groupBy(
            expr(f"int(1 + (4 * n_better) div {n_total})").alias("baseline_quartile"),
            "treatment",
        )
        .agg(
            F.sum("n_eligible").alias("n_eligible"),
            F.sum("n_retained").alias("n_retained"),
        )
        .withColumn("retained_pct", 100.0 * col("n_retained") / col("n_eligible"))
    )


def missing_outcome_bounds(eligible: DataFrame, comparator: str) -> DataFrame:
    """Compute the proportion improved in each arm under each assumed outcome for patients lost to follow-up."""
    arms = {"a": col("treatment") != comparator, "b": col("treatment") == comparator}
    scenarios = []
    for scenario, fill_values in MISSING_OUTCOME_SCENARIOS.items():
        outcomes = {
            arm: when(in_arm, coalesce("improved_12mo", lit(fill_value)))
            for (arm, in_arm), fill_value in zip(arms.items(), fill_values)
        }
        arm_sizes = [
            count(outcome).alias(f"n_{arm}") for arm, outcome in outcomes.items()
        ]
        risks = [avg(outcome).alias(f"risk_{arm}") for arm, outcome in outcomes.items()]
        scenarios.append(struct(lit(scenario).alias("scenario"), *arm_sizes, *risks))
    scenario_risks = eligible.agg(array(*scenarios).alias("scenarios")).select(
        inline("scenarios")
    )
    return scenario_risks.withColumn("risk_difference", col("risk_a") - col("risk_b"))


def with_e_values(risk_ratios: DataFrame) -> DataFrame:
    """Add E-values: the confounding needed to move `estimate` to 1, and to make [`ci_low`, `ci_high`] include 1."""
    ci_low = col("ci_low")
    ci_high = col("ci_high")
    nearest_to_one = (
        when(ci_low > 1, ci_low)
        .when(ci_high < 1, ci_high)
        .when(ci_low.isNotNull(), 1.0)
    )
    return risk_ratios.withColumns(
        {
            "e_value": e_value(col("estimate")),
            "e_value_interval": e_value(nearest_to_one),
        }
    )
