"""Unpenalised logistic regression and profile likelihood confidence limits for a single coefficient."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp

from cohortmill.models import kernels, newton
from cohortmill.models.design import Coding, Input, Term
from cohortmill.models.fit import Fit
from cohortmill.models.kernels import Kernel
from cohortmill.models.newton import (
    STEP_TOLERANCE,
    Newton,
    Quadratic,
    trust_region_scale,
    warn_unconverged,
)


class Logistic:
    """A logistic model, or several replicates with different weights or outcomes that share each pass over the data.

    `outcome` is either the name of a 0/1 column or, like `weights`, a function that maps a block to one column per
    replicate. These functions may read `extra_inputs`.
    """

    def __init__(
        self,
        terms: Sequence[Term],
        outcome: str | Kernel,
        weights: Kernel | None = None,
        replicates: int = 1,
        extra_inputs: Mapping[str, Input] | None = None,
        tolerance: float = STEP_TOLERANCE,
    ) -> None:
        self.coding = Coding(terms)
        self.inputs = self.coding.inputs | dict(extra_inputs or {})
        if isinstance(outcome, str):
            self.inputs[f"outcome {outcome}"] = Input(col(outcome))
            outcome = partial(kernels.observed, name=f"outcome {outcome}")
        self.sums_at = partial(
            kernels.logistic_sums,
            columns=self.coding.columns,
            outcome=outcome,
            weights=weights,
        )
        self.searches = [Newton(len(terms) + 1, tolerance) for _ in range(replicates)]

    @property
    def done(self) -> bool:
        return all(solver.done for solver in self.searches)

    @property
    def points(self) -> np.ndarray:
        """The parameter vectors in the layout `DesignColumns.predict` expects, one row per replicate."""
        return np.array([solver.point for solver in self.searches])

    @property
    def fits(self) -> list[Fit]:
        unconverged_fit = Fit.given_up(self.coding.terms, self.coding.columns.size)
        return [
            Fit.of_strata(self.coding, s.point, s.peak) if s.peak else unconverged_fit
            for s in self.searches
        ]

    @property
    def fit(self) -> Fit:
        return self.fits[0]

    def kernel(self) -> Kernel:
        return partial(self.sums_at, points=self.points)

    def absorb(self, total: np.ndarray) -> None:
        for solver, sums in zip(self.searches, total):
            if not solver.done:
                solver.advance(sums[-1, -1], sums[:-1])


class ProfileLimits:
    """Confidence limits for a numeric term's coefficient, where the profile log-likelihood is `drop` below its maximum.

    `model` must be fitted and have an estimate for the term. The lower and upper searches share each pass, and every
    step moves the nuisance parameters towards their optimum and this coefficient towards its limit (Venzon and
    Moolgavkar 1988), so finding both limits takes about as many passes as one fit.
    """

    def __init__(self, model: Logistic, name: str, drop: float) -> None:
        (solver,), idx = model.searches, [
            term.name for term in model.coding.terms
        ].index(name)
        self.inputs = model.inputs
        self.limits: tuple[float, float] | None = None
        self._sums_at = model.sums_at
        self._peak = solver.peak
        self._target = solver.best_value - drop
        self._position = model.coding.positions[idx]
        self._scale = model.coding.terms[idx].scale
        self._points = np.array([solver.point, solver.point])
        self._passes = 0

    @property
    def done(self) -> bool:
        return self.limits is not None or self._passes >= newton.MAX_PASSES

    def kernel(self) -> Kernel:
        return partial(self._sums_at, points=self._points)

    def absorb(self, total: np.ndarray) -> None:
        steps = np.array([self._step(sums, sign) for sums, sign in zip(total, (-1, 1))])
        self._points = self._points + steps
        self._passes += 1
        if np.abs(steps).max() < 100 * STEP_TOLERANCE:
            self.limits = tuple(
                (self._points[:, self._position] / self._scale).tolist()
            )
        elif self.done:
            warn_unconverged("a profile likelihood")

    def _step(self, sums: np.ndarray, sign: int) -> np.ndarray:
        quadratic = Quadratic(sums[:-1], self._peak)
        newton_step = quadratic.solve(quadratic.gradient)
        profile_direction = quadratic.solve(
            np.eye(1, len(newton_step), self._position)[0]
        )
        loglik_gap = max(
            sums[-1, -1] + quadratic.gradient @ newton_step / 2 - self._target, 0.0
        )
        step = (
            newton_step
            + sign
            * math.sqrt(2 * loglik_gap / profile_direction[self._position])
            * profile_direction
        )
        return step * trust_region_scale(step, np.zeros(0))


def probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
