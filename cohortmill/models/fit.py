"""Fitted model results: coefficients on the original scale, and predictions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

from cohortmill.models.design import Coding, Term
from cohortmill.models.newton import Quadratic
from cohortmill.operators.relational import skew_aware_join
from cohortmill.runtime import create_local_df

INTERCEPT = "intercept"

# A coefficient is not estimable if a unit vector in the null space changes it by more than this.
_NULL_SPACE_TOLERANCE = 1e-5
# Spark scans literal maps linearly, so covariates with more levels than this get their coefficients from a join.
_MAX_LITERAL_LEVELS = 64


class Estimate(NamedTuple):
    """A coefficient and its standard error."""

    value: float
    std_error: float | None


@dataclass(frozen=True)
class Fit:
    """Fitted coefficients, with the intercept (if any) first. No coefficient is estimable unless `converged`."""

    terms: Sequence[Term]
    coefficients: np.ndarray
    variances: np.ndarray
    estimable: np.ndarray
    converged: bool = True

    @classmethod
    def given_up(cls, terms: Sequence[Term], size: int) -> Fit:
        return cls(
            terms,
            np.full(size, math.nan),
            np.full(size, math.nan),
            np.zeros(size, bool),
            converged=False,
        )

    @classmethod
    def of_dense(
        cls,
        terms: Sequence[Term],
        point: np.ndarray,
        covariance: np.ndarray,
        null_space: np.ndarray,
    ) -> Fit:
        """Build a fit from a solution with one coefficient per standardised term."""
        unscale = np.diag([1 / term.scale for term in terms])
        if len(point) > len(terms):
            unscale = np.diag([1.0, *np.diag(unscale)])
            unscale[0, 1:] = [-term.centre / term.scale for term in terms]
        overlap = np.linalg.norm(
            unscale @ np.linalg.qr(null_space).Q, axis=1
        ) / np.linalg.norm(unscale, axis=1)
        return cls(
            terms,
            unscale @ point,
            (unscale @ covariance * unscale).sum(axis=1),
            overlap < _NULL_SPACE_TOLERANCE,
        )

    @classmethod
    def of_strata(
        cls,
        coding: Coding,
        point: np.ndarray,
        optimum: Quadratic,
        dispersion: float = 1.0,
    ) -> Fit:
        """Build a fit from a solution with one intercept per stratum, contrasting each level with the first."""
        intercepts, slopes = np.split(point, [coding.columns.n_strata])
        scales = np.array([term.scale for term in coding.dense_terms])
        shifts = np.array([term.centre for term in coding.dense_terms]) / scales
        intercept_var = optimum.intercept_variances
        is_active = optimum.live_strata
        values = np.concatenate(
            [[intercepts[0] - shifts @ slopes], intercepts[1:] - intercepts[0], slopes]
        )

        # Each parameter's loadings on the dense coefficients, and its variance conditional on them.
        loadings = np.vstack(
            [
                optimum.means[0] + shifts,
                optimum.means[1:] - optimum.means[0],
                np.eye(len(slopes)),
            ]
        )
        cond_var = np.concatenate(
            [
                intercept_var[:1],
                intercept_var[1:] + intercept_var[0],
                np.zeros(len(slopes)),
            ]
        )
        variances = dispersion * (
            cond_var + ((loadings @ optimum.root) ** 2).sum(axis=1)
        )
        estimable = (
            np.linalg.norm(loadings @ np.linalg.qr(optimum.flat).Q, axis=1)
            < _NULL_SPACE_TOLERANCE
        )
        estimable[: len(is_active)] &= is_active & is_active[0]

        all_scales = np.concatenate([np.ones(len(is_active)), scales])
        order = [0, *coding.positions]
        return cls(
            coding.terms,
            (values / all_scales)[order],
            (variances / all_scales**2)[order],
            estimable[order],
        )

    @cached_property
    def names(self) -> dict[str, int]:
        """A mapping from coefficient name to index."""
        intercept = [INTERCEPT] * (len(self.coefficients) - len(self.terms))
        return {
            name: idx
            for idx, name in enumerate(
                [*intercept, *(term.name for term in self.terms)]
            )
        }

    def estimate(self, name: str) -> Estimate | None:
        """Return the estimate of the named coefficient, or None if it has no unique finite value."""
        if name not in self.names or not self.estimable[idx := self.names[name]]:
            return None
        variance = self.variances[idx]
        return Estimate(
            float(self.coefficients[idx]),
            math.sqrt(variance) if variance >= 0 else None,
        )

    def with_linear_predictor(self, df: DataFrame) -> DataFrame:
        """Add each patient's `linear_predictor`, which is null if the fit did not converge."""
        if not self.converged:
            return df.withColumn("linear_predictor", lit(None).cast("double"))
        coefficients = dict(zip(self.names, self.coefficients.tolist()))
        effects = {}
        joined = df
        predictor = lit(coefficients.get(INTERCEPT, 0.0))
        for term in self.terms:
            if term.level is None:
                predictor += (
                    col(term.covariate).cast("double") * coefficients[term.name]
                )
            else:
                effects.setdefault(term.covariate, []).append(
                    (term.level, coefficients[term.name])
                )
        for name, level_effects in effects.items():
            if len(level_effects) <= _MAX_LITERAL_LEVELS:
                effect = try_element_at(
                    create_map(*map(lit, chain(*level_effects))), col(name)
                )
            else:
                lookup = create_local_df(
                    df.sparkSession,
                    level_effects,
                    f"{name} string, _{name}_effect double",
                )
                joined = skew_aware_join(joined, lookup, [name], row_id="patient_id")
                effect = col(f"_{name}_effect")
            predictor += coalesce(effect, lit(0.0))
        return joined.select(*df.columns, predictor.alias("linear_predictor"))
