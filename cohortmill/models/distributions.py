"""Tail probabilities for the test statistics used in reports, accurate down to the smallest double."""

from __future__ import annotations

import math


def normal_two_sided(z: float) -> float:
    """Return P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_upper(statistic: float, df: int) -> float:
    """Return P(X >= statistic), using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (df / 2 - step for step in range(1, df // 2 + 1))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(series + (math.erfc(math.sqrt(half)) if df % 2 else 0.0), 1.0)


def student_two_sided(t: float, df: float) -> float:
    """Return P(|T| >= |t|), the regularised incomplete beta function I_x(df/2, 1/2) at x = df / (df + t^2)."""
    a, ratio = df / 2, t * t / df
    if ratio == 0:
        return 1.0
    x = 1 / (1 + ratio)
    one_minus_x = ratio / (1 + ratio)
    # Subtracting two large log-gammas loses precision, so use the asymptotic expansion for large samples.
    log_gamma_ratio = (
        math.lgamma(a + 0.5) - math.lgamma(a)
        if a < 1e4
        else math.log(a) / 2 - 1 / (8 * a)
    )
    prefactor = math.exp(
        log_gamma_ratio - a * math.log1p(ratio) + math.log(one_minus_x / math.pi) / 2
    )
    if one_minus_x > 1.5 / (a + 2.5):
        return prefactor * _beta_continued_fraction(a, 0.5, x) / a
    return 1 - 2 * prefactor * _beta_continued_fraction(0.5, a, one_minus_x)


def student_critical_value(alpha: float, df: float) -> float:
    """Find the t at which `student_two_sided` equals `alpha`, using bisection."""
    low, high = 0.0, 1.0
    while student_two_sided(high, df) > alpha:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if student_two_sided(middle, df) > alpha else (low, middle)
        )
    return high


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 300) -> float:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) by backward recurrence."""
    value = 1.0
    for m in range(depth, -1, -1):
        value = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / value
        if m:
            value = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / value
    return 1 / value
