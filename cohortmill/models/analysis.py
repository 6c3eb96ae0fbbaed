"""Build a cohort's analysis set and the models specified by its analysis plan."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortmill.models.cox import Cox
from cohortmill.models.design import Design, Term
from cohortmill.models.distributions import normal_two_sided
from cohortmill.models.fit import Estimate
from cohortmill.models.linear import LeastSquares
from cohortmill.models.logistic import Logistic
from cohortmill.models.passes import Model, fit_models, coalesce_small_partitions
from cohortmill.runtime import materialize
from cohortmill.study import AnalysisPlan

EXPOSED = "exposed"
OUTCOME = "improved_12mo"
CHANGE = "logmar_change"
TIME = "time_to_event_days"
EVENT = "event_observed"


def with_exposure(df: DataFrame, plan: AnalysisPlan) -> DataFrame:
    """Add the `exposed` indicator column: 1 for every treatment arm other than the comparator."""
    return df.withColumn(EXPOSED, (col("treatment") != plan.comparator).cast("int"))


def analysis_set(cohort: DataFrame, plan: AnalysisPlan) -> DataFrame:
    """Return the complete cases used by all models: rows with a treatment, an outcome and every available covariate."""
    required = {
        "treatment",
        "baseline_logmar",
        OUTCOME,
        *plan.confounders,
        *plan.mediators,
    }
    return with_exposure(
        cohort.dropna(subset=[name for name in cohort.columns if name in required]),
        plan,
    )


class CohortAnalysis:
    """Materialises the analysis set and lazily creates the plan's models without fitting them.

    Each estimator calls `fit` for the model it needs. Calling it with several models up front lets them share
    passes over the data.
    """

    def __init__(self, cohort: DataFrame, plan: AnalysisPlan) -> None:
        self.plan = plan
        self.spark = cohort.sparkSession
        self._rows = materialize(analysis_set(cohort, plan))
        design_columns = (
            EXPOSED,
            *plan.confounders,
            *plan.hazard_covariates,
            *plan.mediators,
            CHANGE,
            TIME,
        )
        self.design = Design(self._rows, design_columns)

    @property
    def n(self) -> int:
        return self.design.n

    @cached_property
    def rows(self) -> DataFrame:
        return coalesce_small_partitions(self._rows, self.n)

    @cached_property
    def terms(self) -> list[Term]:
        """Model terms for the exposure and confounders."""
        return self.design.terms([EXPOSED, *self.plan.confounders])

    @cached_property
    def confounder_terms(self) -> list[Term]:
        return self.design.terms(self.plan.confounders)

    @cached_property
    def mediator_terms(self) -> list[Term]:
        return self.design.terms(self.plan.mediators)

    @cached_property
    def outcome_model(self) -> Logistic:
        return Logistic(self.terms, OUTCOME)

    @cached_property
    def direct_model(self) -> Logistic:
        return Logistic([*self.terms, *self.mediator_terms], OUTCOME)

    @cached_property
    def propensity_model(self) -> Logistic:
        return Logistic(self.confounder_terms, EXPOSED)

    @cached_property
    def hazard_model(self) -> Cox:
        return self._cox(self.design.terms([EXPOSED, *self.plan.hazard_covariates]))

    @cached_property
    def full_hazard_model(self) -> Cox:
        return self._cox(self.terms)

    @property
    def exposed_share(self) -> float | None:
        """The proportion of exposed patients, or None if either arm is empty."""
        stats = self.design.numbers.get(EXPOSED)
        return stats.mean if stats and stats.low < stats.high else None

    def linear_model(self, response: str) -> LeastSquares:
        """Build a least-squares regression of the numeric `response` column on the exposure and confounders."""
        return LeastSquares(
            self.terms, next(iter(self.design.terms([response])), Term(response))
        )

    def fit(self, *models: Model) -> None:
        """Fit `models`, skipping any that are already fitted."""
        if pending := [model for model in models if not model.done]:
            fit_models(self.rows, pending)

    def formula(self, *covariates: str) -> str:
        """Return the Patsy-style formula of the outcome model with `covariates`; `C()` marks categorical variables."""
        dtypes = dict(self._rows.dtypes)
        terms = [
            f"C({name})" if dtypes[name] == "string" else name
            for name in covariates
            if name in dtypes
        ]
        return f"{OUTCOME} ~ {' + '.join([EXPOSED, *terms])}"

    def _cox(self, terms: list[Term]) -> Cox:
        time_stats = self.design.numbers.get(TIME)
        return Cox(
            terms, TIME, EVENT, max(int(time_stats.high), 0) if time_stats else 0
        )


def wald_ratio_summary(
    log_ratio: Estimate | None, z: float
) -> tuple[float | None, ...]:
    """Return the ratio, log-scale standard error, CI bounds and two-sided p-value, or all None without an estimate."""
    if log_ratio is None:
        return (None,) * 5
    coef, se = log_ratio
    return (
        _safe_exp(coef),
        se,
        _safe_exp(coef - z * se),
        _safe_exp(coef + z * se),
        normal_two_sided(coef / se),
    )


def _safe_exp(value: float) -> float:
    try:
        return math.exp(value)
    except OverflowError:
        return math.inf
