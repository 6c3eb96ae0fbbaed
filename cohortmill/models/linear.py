"""Ordinary least squares, fitted from cross products aggregated in a single pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np

from cohortmill.models import kernels
from cohortmill.models.design import Coding, Term
from cohortmill.models.fit import Fit
from cohortmill.models.kernels import Kernel
from cohortmill.models.newton import Quadratic


class LeastSquares:
    """Regress `response` on an intercept and `terms`, skipping rows with a missing response.

    Standard errors are classical (non-robust), or None if there are no residual degrees of freedom. A stratum with no
    observed response has no estimate; its predictions use the average intercept.
    """

    residual_df: int
    fit: Fit

    def __init__(self, terms: Sequence[Term], response: Term) -> None:
        self.coding = Coding(terms)
        self.inputs = self.coding.inputs | Coding([response]).inputs
        self.done = False
        self._response = response

    def kernel(self) -> Kernel:
        return partial(
            kernels.least_squares_sums,
            columns=self.coding.columns,
            response=self._response.name,
        )

    def absorb(self, total: np.ndarray) -> None:
        quadratic = self._peak = Quadratic(total[:-1])
        solution = quadratic.solve(quadratic.gradient)
        stratum_counts = quadratic.weights
        self.residual_df = int(stratum_counts.sum()) - quadratic.rank
        rss = (
            max(total[-1, -1] - solution @ quadratic.gradient, 0.0)
            * self._response.scale**2
        )
        self._variance = rss / self.residual_df if self.residual_df > 0 else math.nan

        self._point = solution * self._response.scale
        intercepts = self._point[: len(stratum_counts)]
        intercepts[stratum_counts == 0] = (
            intercepts @ stratum_counts / max(stratum_counts.sum(), 1)
        )
        intercepts += self._response.centre
        self.fit = Fit.of_strata(self.coding, self._point, quadratic, self._variance)
        self.done = True

    def plausible_points(self, rng: np.random.Generator, n_draws: int) -> np.ndarray:
        """Sample parameter vectors from the posterior under a flat prior, as rows for `DesignColumns.predict`."""
        optimum = self._peak
        slope_noise = rng.standard_normal(
            (n_draws, len(optimum.root))
        ) @ _symmetric_root(optimum.covariance)
        intercept_noise = rng.standard_normal(
            (n_draws, len(optimum.weights))
        ) * np.sqrt(optimum.intercept_variances)
        sigma = np.sqrt(
            self._variance
            * self.residual_df
            / rng.chisquare(self.residual_df, (n_draws, 1))
        )
        return self._point + sigma * np.hstack(
            [intercept_noise - slope_noise @ optimum.means.T, slope_noise]
        )


def _symmetric_root(covariance: np.ndarray) -> np.ndarray:
    """Return the symmetric matrix square root, which does not depend on the solver's choice of eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return (eigenvectors * np.sqrt(eigenvalues.clip(0))) @ eigenvectors.T
