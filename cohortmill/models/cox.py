"""The Cox proportional-hazards model with Efron's method for ties (Cox 1972; Efron 1977).

Times are whole days within the follow-up horizon. Executors aggregate patients by exit day, and all risk sets are
derived from those sums, so patients are never sorted or shuffled. Only first moments are needed per day. The second
moments of all risk sets reduce to a single sum over patients, weighted by cumulative hazard, so each iteration takes
two passes and no task result grows as days times terms squared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql.functions import col

from cohortmill.models import kernels
from cohortmill.models.design import Coding, Input, Term
from cohortmill.models.fit import Fit
from cohortmill.models.kernels import Kernel
from cohortmill.models.newton import Curvature, Newton

_DIRECT_TERMS = 512


@dataclass(frozen=True)
class EventDays:
    """Risk set statistics of the standardised terms for each day with events.

    With d events on a day, Efron's j-th risk set contains the patients who survive the day plus j/d of each event. Its
    mean is the event mean (`own`) plus `excess / (others + j)`, where `excess` and `others` are normalised by the mean
    event hazard (`unit`). Sums over j therefore reduce to the sums of 1 / (others + j) and of its square.
    """

    days: np.ndarray
    n_events: np.ndarray
    n_at_risk: np.ndarray
    term_sums: np.ndarray
    unit: np.ndarray
    others: np.ndarray
    own: np.ndarray
    excess: np.ndarray
    inverses: np.ndarray
    inverse_squares: np.ndarray

    @property
    def mean_terms(self) -> np.ndarray:
        return self.own + (self.inverses / self.n_events)[:, None] * self.excess

    @property
    def score(self) -> np.ndarray:
        return self.term_sums - self.n_events[:, None] * self.mean_terms

    def exit_weights(self, day_weights: np.ndarray, last_day: int) -> np.ndarray:
        """Return the day-weighted cumulative hazard for each exit day, interleaved as (censored, event) pairs."""
        survivor_increments, event_increments = np.zeros((2, last_day + 1))
        survivor_increments[self.days] = day_weights * self.inverses / self.unit
        event_increments[self.days] = (
            day_weights * (1 - self.others * self.inverses / self.n_events) / self.unit
        )
        cumulative_hazard = np.cumsum(survivor_increments)
        return np.column_stack(
            [cumulative_hazard, np.append(0, cumulative_hazard[:-1]) + event_increments]
        ).ravel()

    def squared_means(self, day_weights: np.ndarray) -> np.ndarray:
        """Return the day-weighted sum of the outer product of each risk set's mean with itself."""
        cross = self.own.T * (day_weights * self.inverses) @ self.excess
        event_outer = self.own.T * (day_weights * self.n_events) @ self.own
        return (
            event_outer
            + cross
            + cross.T
            + self.excess.T * (day_weights * self.inverse_squares) @ self.excess
        )


class Cox:
    """Cox regression on the rows with a positive `time`.

    `last_day` is the maximum time. Censored patients remain at risk on the day they are censored.
    """

    event_days: EventDays

    def __init__(
        self, terms: Sequence[Term], time: str, event: str, last_day: int
    ) -> None:
        self.terms = terms
        self.coding = Coding(terms)
        self.inputs = self.coding.inputs | {
            "time": Input(col(time)),
            "event": Input(col(event)),
        }
        self.last_day = last_day
        self.search = Newton(len(terms))
        self._plain_sums: np.ndarray | None = None
        # The log-likelihood at the current point; set only while the information matrix pass is pending.
        self._value: float | None = None

    @property
    def done(self) -> bool:
        return self.search.done

    @property
    def fit(self) -> Fit:
        if not (optimum := self.search.peak):
            return Fit.given_up(self.terms, len(self.terms))
        return Fit.of_dense(
            self.terms, self.search.point, optimum.covariance, optimum.flat
        )

    @property
    def n_patients(self) -> int:
        return int(self._plain_sums[:, :, 0].sum())

    @property
    def n_events(self) -> int:
        return int(self.event_days.n_events.sum())

    def kernel(self) -> Kernel:
        if self._value is None:
            return partial(
                kernels.exit_sums,
                columns=self.coding.columns,
                point=self._point,
                last_day=self.last_day,
            )
        return self.moments_kernel([np.ones_like(self.event_days.n_events)])

    @np.errstate(all="ignore")
    def absorb(self, total: np.ndarray) -> None:
        if self._value is None:
            log_likelihood = self._absorb_exits(total)
            if self.search.overshot(log_likelihood):
                self.search.retreat()
            else:
                self._value = log_likelihood
            return
        event_days = self.event_days
        moments = self.second_moments(total[0])
        information = moments - event_days.squared_means(
            np.ones_like(event_days.n_events)
        )
        sums = np.column_stack(
            [information, np.zeros(len(self.terms)), event_days.score.sum(axis=0)]
        )
        self.search.advance(self._value, sums, magnitude=np.diag(moments))
        self._value = None

    def moments_kernel(self, day_weights: Sequence[np.ndarray]) -> Kernel:
        """Return a kernel that sums the second moments of all risk sets, once per set of event day weights."""
        weights = np.column_stack(
            [self.event_days.exit_weights(w, self.last_day) for w in day_weights]
        )
        return partial(
            kernels.hazard_weighted_sums,
            columns=self.coding.columns,
            point=self._point,
            exit_weights=weights,
        )

    def second_moments(self, sums: np.ndarray) -> np.ndarray:
        """Expand one result of `moments_kernel` into a terms-by-terms matrix."""
        strata, dense = np.split(sums, [self.coding.columns.n_strata])
        full_matrix = np.block(
            [
                [np.diag(strata[:, -2]), strata[:, :-2]],
                [strata[:, :-2].T, dense[:, :-2]],
            ]
        )
        return full_matrix[np.ix_(self.coding.positions, self.coding.positions)]

    @property
    def _point(self) -> np.ndarray:
        point = np.zeros(self.coding.columns.size)
        point[self.coding.positions] = self.search.point
        return point

    def _absorb_exits(self, total: np.ndarray) -> float:
        """Set `event_days` and return the partial log-likelihood."""
        hazard = total[:, :, : self.coding.columns.n_strata].sum(axis=2, keepdims=True)
        total = np.concatenate([hazard, total[:, :, self.coding.positions]], axis=2)
        if self._plain_sums is None:
            # The optimiser starts at zero, where every relative hazard is 1, so these are patient counts and term sums.
            self._plain_sums = total
        days = np.flatnonzero(self._plain_sums[:, 1, 0])
        n_events = self._plain_sums[days, 1, 0]
        term_sums = self._plain_sums[days, 1, 1:]
        events = total[days, 1]
        survivors = (total[:, 0] + _sum_later_days(total.sum(axis=1)))[days]
        n_exits = self._plain_sums[:, :, 0].sum(axis=1)

        scale = events[:, 0] / n_events
        means = events[:, 1:] / events[:, :1]
        weight = survivors[:, 0] / scale
        excess = (survivors[:, 1:] - survivors[:, :1] * means) / scale[:, None]
        log_sums, *inverse_sums = harmonic_sums(weight, n_events)
        n_at_risk = (n_exits + _sum_later_days(n_exits))[days]
        self.event_days = EventDays(
            days,
            n_events,
            n_at_risk,
            term_sums,
            scale,
            weight,
            means,
            excess,
            *inverse_sums,
        )
        return (
            term_sums @ self.search.point - n_events * np.log(scale) - log_sums
        ).sum()


class ProportionalHazardsTest:
    """Score tests for time-varying effects in a fitted Cox model (Grambsch and Therneau 1994), using one extra pass.

    Time is transformed to one minus the pooled Kaplan-Meier survival just before each event day.
    """

    def __init__(self, model: Cox) -> None:
        event_days = model.event_days
        self.inputs = model.inputs
        self.done = not (model.terms and model.fit.estimable.all())
        self._model = model
        self._clock = 1 - np.concatenate(
            [[1.0], np.cumprod(1 - event_days.n_events / event_days.n_at_risk)[:-1]]
        )
        self._trend: np.ndarray | None = None

    def kernel(self) -> Kernel:
        return self._model.moments_kernel([self._clock**power for power in range(3)])

    def absorb(self, total: np.ndarray) -> None:
        model = self._model
        event_days = self._model.event_days
        # Information matrices weighted by transformed time to the powers 0, 1 and 2.
        i0, i1, i2 = (
            model.second_moments(total[n]) - event_days.squared_means(self._clock**n)
            for n in range(3)
        )
        projection = i1 @ model.search.peak.covariance
        self._magnitude, self._variance = np.diag(i0), i2 - projection @ i1
        self._trend = (
            self._clock @ event_days.score - projection @ event_days.score.sum(axis=0)
        )
        self.done = True

    def statistic(self, positions: Sequence[int]) -> float | None:
        """Return the test statistic for the terms at `positions`.

        Return None if any model coefficient is not estimable or the time trend of these terms is not identifiable.
        """
        if self._trend is None:
            return None
        variance = self._variance[np.ix_(positions, positions)]
        trend = self._trend[positions]
        inverse, null_space = Curvature(variance, self._magnitude[positions]).invert(
            variance
        )
        return None if null_space.size else float(trend @ inverse @ trend)


def harmonic_sums(
    start: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum log(x), 1/x and 1/x^2 over x = start + 1, ..., start + count, in time independent of `count`.

    The leading terms are summed directly and the tail is approximated with the Euler-Maclaurin formula, whose error
    is below 1e-12 at that point. A day with a hundred million events costs no more than one with a thousand.
    """
    steps = np.arange(1, _DIRECT_TERMS + 1)
    x = start[:, None] + steps
    mask = steps <= count[:, None]
    n_tail = np.maximum(count - _DIRECT_TERMS, 0)
    low = start + _DIRECT_TERMS + 0.5
    high = low + n_tail
    log_ratio = np.log1p(n_tail / low)
    return (
        np.log(x).sum(axis=1, where=mask)
        + n_tail * (np.log(high) - 1)
        + low * log_ratio
        + (1 / low - 1 / high) / 24,
        (1 / x).sum(axis=1, where=mask) + log_ratio + (high**-2 - low**-2) / 24,
        (x**-2).sum(axis=1, where=mask)
        + n_tail / (low * high)
        + (high**-3 - low**-3) / 12,
    )


def _sum_later_days(daily: np.ndarray) -> np.ndarray:
    """Return the exclusive reverse cumulative sum: for each day, the sum over all later days."""
    return np.concatenate(
        [np.cumsum(daily[:0:-1], axis=0)[::-1], np.zeros_like(daily[:1])]
    )
