"""Logistic regression with normal random intercepts for patients nested within sites.

A patient has at most two eyes, too few for the Laplace approximation, so the patient effect is integrated out by
quadrature on the executors. A site has many patients, so the approximation is accurate at that level: site effects are
penalised coefficients, and each pass re-estimates their variance from a quadratic approximation of the log-likelihood.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql.functions import col

from cohortmill.models import kernels, newton
from cohortmill.models.design import Coding, Input, Term
from cohortmill.models.fit import Fit
from cohortmill.models.kernels import Kernel
from cohortmill.models.newton import Curvature, trust_region_scale, warn_unconverged

# On the log-odds scale, a larger variance implies that outcomes never differ within a patient or a site.
MAX_VARIANCE = 36.0

_STEP_TOLERANCE = 1e-5
_EYE_COLUMNS = ("first_eye", "last_eye")


class MixedLogistic:
    """Mixed-effects logistic model, fitted on one row per patient.

    The input columns are `site_id` (one of `sites`), `n_eyes`, `first_eye` and `last_eye`. Each eye is a struct of its
    covariates and its `outcome`. If `any_pairs` is false, between-patient variation cannot be separated from
    between-eye variation, so the patient variance is fixed at 0.
    """

    fit: Fit

    def __init__(
        self, terms: Sequence[Term], outcome: str, sites: Sequence[str], any_pairs: bool
    ) -> None:
        self.terms = terms
        eye_codings = [
            Coding(terms, stratified=False, prefix=f"{eye}.") for eye in _EYE_COLUMNS
        ]
        outcome_inputs = {
            f"{eye}.{outcome}": Input(col(eye)[outcome]) for eye in _EYE_COLUMNS
        }
        cluster_inputs = {
            "site": Input(col("site_id"), sites[1:]),
            "n_eyes": Input(col("n_eyes")),
        }
        self.inputs = (
            cluster_inputs
            | eye_codings[0].inputs
            | eye_codings[1].inputs
            | outcome_inputs
        )
        self._sums = partial(
            kernels.paired_logistic_sums,
            eyes=[coding.columns for coding in eye_codings],
            outcomes=list(outcome_inputs),
        )
        self.site_effects = np.zeros(len(sites))
        self.site_variance = 0.0
        self.converged = False
        self._max_patient_variance = MAX_VARIANCE if any_pairs else 0.0
        self._point = np.zeros(len(terms) + 2)
        self._passes = 0
        self._curvature: Curvature | None = None
        self._last_step: np.ndarray | None = None
        self._last_share = 1.0

    @property
    def done(self) -> bool:
        return self.converged or self._passes >= newton.MAX_PASSES

    @property
    def patient_variance(self) -> float:
        return float(self._point[-1])

    @property
    def at_bound(self) -> bool:
        """Whether a variance was capped at `MAX_VARIANCE`, in which case it and the coefficients are underestimated."""
        return (
            max(self.patient_variance, self.site_variance)
            > MAX_VARIANCE - 10 * _STEP_TOLERANCE
        )

    def kernel(self) -> Kernel:
        return partial(self._sums, point=self._point, site_effects=self.site_effects)

    def absorb(self, total: np.ndarray) -> None:
        """Take one Fisher scoring step, clipping the patient variance to its bounds."""
        self._passes += 1
        n_params = len(self._point)
        self._curvature = self._curvature or Curvature(total[:n_params, :-1])
        quadratic = _QuadraticApproximation(
            total[:n_params], total[n_params:], self.site_effects, self._curvature
        )
        site_variance = quadratic.best_site_variance()
        proposed_variance = (
            self.patient_variance + quadratic.solve(site_variance)[0][-1]
        )
        if not 0 < proposed_variance < self._max_patient_variance:
            quadratic.fix_last_step(
                np.clip(proposed_variance, 0, self._max_patient_variance)
                - self.patient_variance
            )
            site_variance = quadratic.best_site_variance()
        step, scaled_effects, covariance, flat_directions = quadratic.solve(
            site_variance
        )

        site_step = site_variance * scaled_effects - self.site_effects
        full_step = np.concatenate([step, site_step])
        step_size = self._share_of(full_step)
        self._point = self._point + step_size * step
        self._point[-1] = np.clip(self._point[-1], 0, self._max_patient_variance)
        self.site_effects = self.site_effects + step_size * site_step
        self.site_variance = site_variance
        self.converged = bool(np.abs(full_step).max() < _STEP_TOLERANCE)
        if self.converged:
            self.fit = Fit.of_dense(
                self.terms,
                self._point[:-1],
                covariance[:-1, :-1],
                _project_onto_coefficients(flat_directions),
            )
        elif self.done:
            self.fit = Fit.given_up(self.terms, len(self.terms) + 1)
            warn_unconverged("the random-effect model")

    def _share_of(self, step: np.ndarray) -> float:
        """Compute the step size for a scoring step using Aitken acceleration.

        With few pairs of eyes the expected information is inaccurate, so full steps converge slowly or oscillate.
        The correction factor is estimated from the projection of this step onto the previous one.
        """
        step_size = 1.0
        if self._last_step is not None:
            progress = 1 - step @ self._last_step / (self._last_step @ self._last_step)
            step_size = min(self._last_share / progress, 2.0) if progress > 0 else 1.0
        self._last_step, self._last_share = step, step_size * trust_region_scale(
            step_size * step, self._point
        )
        return self._last_share


def _project_onto_coefficients(flat_directions: np.ndarray) -> np.ndarray:
    """Project flat directions onto all but the last parameter, dropping any that involve only that parameter."""
    projection_svd = np.linalg.svd(
        np.linalg.qr(flat_directions).Q[:-1], full_matrices=False
    )
    return projection_svd.U[:, projection_svd.S > 1e-3]


class _QuadraticApproximation:
    """Quadratic approximation of the log-likelihood around the current point.

    Site effects do not interact with each other, so they are eliminated first, at a cost linear in the number of sites.
    """

    def __init__(
        self,
        overall: np.ndarray,
        by_site: np.ndarray,
        site_effects: np.ndarray,
        curvature: Curvature,
    ) -> None:
        self._information = overall[:, :-1].copy()
        self._cross = by_site[:, :-1].copy()
        self._site_information = by_site[:, 0]
        self._slope = overall[:, -1] + self._cross.T @ site_effects
        self._site_slope = by_site[:, -1] + self._site_information * site_effects
        self._curvature = curvature
        self._fixed_step = np.zeros(len(overall))

    def fix_last_step(self, step: float) -> None:
        """Fix the step of the last parameter so that later calls optimise only the other parameters."""
        self._fixed_step[-1] = step
        self._slope -= self._information[:, -1] * step
        self._site_slope -= self._cross[:, -1] * step
        self._information[-1] = self._information[:, -1] = self._cross[:, -1] = (
            self._slope[-1]
        ) = 0

    def solve(
        self, site_variance: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the optimal step, new site effects divided by their variance, covariance and flat directions."""
        damping = 1 + site_variance * self._site_information
        weighted_cross = self._cross.T * (site_variance / damping)
        covariance, flat_directions = self._curvature.invert(
            self._information - weighted_cross @ self._cross
        )
        step = covariance @ (self._slope - weighted_cross @ self._site_slope)
        if not self._information[-1].any():
            step[-1] = 0
        return (
            step + self._fixed_step,
            (self._site_slope - self._cross @ step) / damping,
            covariance,
            flat_directions,
        )

    def best_site_variance(self) -> float:
        """Find by bisection the site variance that maximises the likelihood with the site effects integrated out.

        The coefficients are eliminated once up front, so each iteration solves a system whose size is the number of
        sites or terms, whichever is smaller.
        """
        covariance_root, _ = self._curvature.split(
            *self._curvature.decompose(self._information)
        )
        residual_score = self._site_slope - self._cross @ covariance_root @ (
            covariance_root.T @ self._slope
        )
        cross_factor = np.linalg.qr((self._cross @ covariance_root).T).R.T
        low, high = 0.0, MAX_VARIANCE
        for _ in range(45):
            mid = (low + high) / 2
            damping = 1 + mid * self._site_information
            weighted_factor = cross_factor.T * (mid / damping)
            correction = np.linalg.solve(
                np.eye(len(weighted_factor)) - weighted_factor @ cross_factor,
                weighted_factor @ residual_score,
            )
            scaled_effects = (residual_score + cross_factor @ correction) / damping
            is_increasing = (
                scaled_effects @ scaled_effects
                > (self._site_information / damping).sum()
            )
            low, high = (mid, high) if is_increasing else (low, mid)
        return low
