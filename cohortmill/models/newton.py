"""Newton's method for likelihoods that may have no unique finite maximum.

Registry cohorts often have collinear terms or separation (a rare level in which every patient improved). Both appear
as flat directions of the information matrix: collinearity from the start, separation as the coefficient diverges.
The optimisation stops once all other directions have converged to their limiting values, and a coefficient is
reported only if no flat direction involves it.
"""

from __future__ import annotations

import math
import warnings

import numpy as np

# A fit that has not converged after this many steps stops with a warning and produces no estimates.
MAX_PASSES = 120
STEP_TOLERANCE = 1e-9
# A direction is flat when its information is below this fraction of its initial (or pre-cancellation) value.
SINGULARITY_TOLERANCE = 1e-10
_DAMPING = 1e-13


class ConvergenceWarning(UserWarning):
    """A fit's estimates are null because it failed to converge, not because they are unidentifiable."""


def warn_unconverged(model_name: str) -> None:
    warnings.warn(
        f"{model_name} did not converge in {MAX_PASSES} steps and gives no estimates",
        ConvergenceWarning,
        stacklevel=2,
    )


class Curvature:
    """Inverts information matrices, detecting flat directions relative to the initial matrix."""

    def __init__(
        self, initial_information: np.ndarray, magnitude: np.ndarray | None = None
    ) -> None:
        """`magnitude` is the size of each diagonal entry before cancellation; it defaults to the diagonal itself."""
        magnitude = np.diag(initial_information) if magnitude is None else magnitude
        scale = np.sqrt(np.where(magnitude > 0, magnitude, 1.0))
        eigenvalues, eigenvectors = np.linalg.eigh(
            initial_information / np.outer(scale, scale)
        )
        directions = eigenvectors / scale[:, None]
        is_identifiable = eigenvalues > SINGULARITY_TOLERANCE
        self._whitening = directions[:, is_identifiable] / np.sqrt(
            eigenvalues[is_identifiable]
        )
        self._redundant = directions[:, ~is_identifiable]

    def invert(self, information: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a generalised inverse of `information` and its flat directions as columns."""
        inverse_root, flat_directions = self.split(*self.decompose(information))
        return inverse_root @ inverse_root.T, flat_directions

    def decompose(self, information: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the eigenvalues of `information` relative to the initial matrix, and their directions as columns."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._whitening.T @ information @ self._whitening
        )
        return eigenvalues, self._whitening @ eigenvectors

    def split(
        self, eigenvalues: np.ndarray, directions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the result of `decompose` into a square root of the generalised inverse and the flat directions."""
        is_identifiable = eigenvalues > SINGULARITY_TOLERANCE
        return directions[:, is_identifiable] / np.sqrt(
            eigenvalues[is_identifiable]
        ), np.hstack([self._redundant, directions[:, ~is_identifiable]])


class Quadratic:
    """Quadratic approximation of a log-likelihood, built from its `Columns.sums` at one point.

    The stratum intercepts are eliminated first, leaving the information matrix of the dense terms centred on their
    within-stratum `means`. Only that small matrix is inverted, giving `covariance`.
    """

    def __init__(
        self,
        sums: np.ndarray,
        initial: Quadratic | None = None,
        magnitude: np.ndarray | None = None,
    ) -> None:
        """`initial` is the approximation at the starting point. See `Curvature` for `magnitude`."""
        strata_sums, dense_sums = np.split(sums, [len(sums) - (sums.shape[1] - 2)])
        self.gradient = sums[:, -1]
        self.weights = strata_sums[:, -2]
        self.means = _safe_divide(strata_sums[:, :-2], self.weights[:, None])
        within_information = dense_sums[:, :-2] - self.means.T @ strata_sums[:, :-2]

        self._first_weights = initial._first_weights if initial else self.weights
        magnitude = np.diag(dense_sums[:, :-2]) if magnitude is None else magnitude
        self._curvature = (
            initial._curvature if initial else Curvature(within_information, magnitude)
        )
        self._values, self._directions = self._curvature.decompose(within_information)
        self.live_strata = self.weights > SINGULARITY_TOLERANCE * self._first_weights
        self.root, self.flat = self._curvature.split(self._values, self._directions)
        self.covariance = self.root @ self.root.T

    @property
    def rank(self) -> int:
        return int(self.live_strata.sum()) + self.root.shape[1]

    @property
    def intercept_variances(self) -> np.ndarray:
        """The variance of each identifiable stratum intercept, conditional on the dense coefficients."""
        return _safe_divide(self.live_strata, self.weights)

    def solve(self, vector: np.ndarray) -> np.ndarray:
        """Multiply `vector` by the generalised inverse of the information. For the gradient, this is the Newton step."""
        strata_rhs, dense_rhs = np.split(vector, [len(self.weights)])
        dense_solution = self.covariance @ (dense_rhs - self.means.T @ strata_rhs)
        return np.concatenate(
            [
                strata_rhs * self.intercept_variances - self.means @ dense_solution,
                dense_solution,
            ]
        )

    def damped_step(self) -> np.ndarray:
        """Return a damped Newton step that still moves along nearly flat directions.

        When several coefficients diverge at different rates, freezing the fastest would stall the others.
        """
        strata_gradient, dense_gradient = np.split(self.gradient, [len(self.weights)])
        projected_gradient = self._directions.T @ (
            dense_gradient - self.means.T @ strata_gradient
        )
        dense_step = self._directions @ (
            projected_gradient / (self._values.clip(0) + _DAMPING)
        )
        return np.concatenate(
            [
                _safe_divide(
                    strata_gradient, self.weights + _DAMPING * self._first_weights
                )
                - self.means @ dense_step,
                dense_step,
            ]
        )


class Newton:
    """Newton maximiser that starts from zero. Evaluate the likelihood at `point` and call `advance` until `done`."""

    def __init__(self, size: int, tolerance: float = STEP_TOLERANCE) -> None:
        self.point = np.zeros(size)
        self.best_value = -math.inf
        # Quadratic approximation at the maximum, set on convergence.
        self.peak: Quadratic | None = None
        self._tolerance = tolerance
        self._passes = 0
        self._best_point = self.point
        self._first: Quadratic | None = None

    @property
    def done(self) -> bool:
        return self.peak is not None or self._passes >= MAX_PASSES

    def overshot(self, value: float) -> bool:
        """Return whether the likelihood at `point` is non-finite or worse than the best so far."""
        return not math.isfinite(value) or value < self.best_value - 1e-10 * (
            1 + abs(self.best_value)
        )

    def retreat(self) -> None:
        """Backtrack by halving the last step."""
        self._move_to((self.point + self._best_point) / 2)

    def advance(
        self, value: float, sums: np.ndarray, magnitude: np.ndarray | None = None
    ) -> None:
        if self.overshot(value) or not np.isfinite(sums).all():
            self.retreat()
            return
        self.best_value, self._best_point = value, self.point
        quadratic = Quadratic(sums, self._first, magnitude)
        self._first = self._first or quadratic
        step = quadratic.solve(quadratic.gradient)
        if np.abs(step).max(initial=0) < self._tolerance:
            self.peak = quadratic
        else:
            step = quadratic.damped_step()
        self._move_to(self.point + step * trust_region_scale(step, self.point))

    def _move_to(self, point: np.ndarray) -> None:
        self.point = point
        self._passes += 1
        if self.done and self.peak is None:
            warn_unconverged(f"a model of {len(point)} parameters")


def trust_region_scale(step: np.ndarray, point: np.ndarray) -> float:
    """Return the factor that keeps `step` in the trust region. A full step for a rare level can look like divergence."""
    radius = 2 + np.abs(point).max(initial=0) / 2
    return radius / max(np.abs(step).max(initial=0), radius)


def _safe_divide(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Divide by `weights`, returning zero where the weight is negligible, e.g. in a stratum left empty by resampling."""
    return values / np.where(weights > 1e-200, weights, np.inf)
