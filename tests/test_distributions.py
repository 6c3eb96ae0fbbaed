from __future__ import annotations

import math

import numpy as np
import pytest
from pytest import approx

from cohortmill.models import distributions


def tail_integral(log_density, start, width):
    grid = np.linspace(start, start + width, 2_000_001)
    return np.trapezoid(np.exp(log_density(grid)), grid)


@pytest.mark.parametrize("df", [1, 2, 5, 12])
@pytest.mark.parametrize("statistic", [0.5, 11.07, 400.0])
def test_chi_square_tail_matches_numerical_integral(statistic, df):
    def log_density(x):
        return (
            (df / 2 - 1) * np.log(x)
            - x / 2
            - df / 2 * math.log(2)
            - math.lgamma(df / 2)
        )

    expected = tail_integral(log_density, statistic, 150)
    assert distributions.chi_square_upper(statistic, df) == approx(
        expected, rel=1e-7, abs=0
    )


@pytest.mark.parametrize("df", [30, 598, 50_000])
@pytest.mark.parametrize("t", [0.01, 1.7, 1.8, 6.0, 25.0])
def test_student_tail_matches_numerical_integral(t, df):
    def log_density(x):
        log_normalizer = (
            math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(df * math.pi) / 2
        )
        return log_normalizer - (df + 1) / 2 * np.log1p(x * x / df)

    assert distributions.student_two_sided(-t, df) == approx(
        2 * tail_integral(log_density, t, 40), rel=1e-7, abs=0
    )


@pytest.mark.parametrize("t", [0.0, 0.3, 1.74, 5.0])
def test_student_tail_matches_cauchy_and_normal_limits(t):
    assert distributions.student_two_sided(t, 1) == approx(
        1 - 2 * math.atan(t) / math.pi
    )
    assert distributions.student_two_sided(t, 1e9) == approx(
        distributions.normal_two_sided(t)
    )


def test_critical_values_match_published_tables():
    assert [distributions.student_critical_value(0.05, df) for df in (1, 10)] == approx(
        [12.706205, 2.228139]
    )
