"""Effect measures as column expressions, for tables with one comparison per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, sqrt, when


def two_by_two(
    exposed: Column, outcome: Column, weight: Column | None = None
) -> list[Column]:
    """Return weighted 2x2 contingency table aggregates: exposed with and without the outcome, then unexposed."""
    weight = lit(1.0) if weight is None else weight
    cells = [
        exposed & outcome,
        exposed & ~outcome,
        ~exposed & outcome,
        ~exposed & ~outcome,
    ]
    return [coalesce(F.sum(when(cell, weight)), lit(0.0)) for cell in cells]


def odds_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the odds ratio for cells in `two_by_two` order, or null if any is zero (no continuity correction)."""
    return when(least(a, b, c, d) > 0, (a.cast("double") * d) / (b.cast("double") * c))


def e_value(risk_ratio: Column) -> Column:
    """Compute the E-value of a risk ratio (VanderWeele and Ding 2017).

    This is the minimum association, on the risk ratio scale, that an unmeasured confounder would need with both
    treatment and outcome to explain away the observed effect.
    """
    magnitude = greatest(risk_ratio, 1 / risk_ratio)
    return magnitude + sqrt(magnitude * (magnitude - 1))
