"""Visual acuity scales. Charts record a Snellen fraction such as 20/40; analyses use logMAR, where lower is better."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import bround, expr, get, lit, struct

from cohortmill.functions.text import PADDING, quoted

# The letter score: 85 letters at logMAR 0, and one letter fewer for each 0.02 above it.
LETTERS_AT_ZERO = 85
LOGMAR_PER_LETTER = 0.02

# The lines of a standard 20-foot chart, from best to worst acuity, with their logMAR to three decimals.
CHART_LINES = {
    f"20/{feet}": round(math.log10(feet / 20), 3)
    for feet in (20, 25, 30, 40, 50, 60, 70, 80, 100, 125, 150, 200, 250, 400)
}

_CANONICAL_FRACTION_PATTERN = r"^[1-9]\d{0,8}/[1-9]\d{0,8}\z"
# Leading zeros are matched possessively (no backtracking), so an all-zero number does not match.
_LENIENT_FRACTION_PATTERN = (
    rf"^{PADDING}0*+(\d++){PADDING}/{PADDING}0*+(\d++){PADDING}\z"
)
_MAX_DOUBLE_DIGITS = 308


def snellen_to_logmar(column: str) -> Column:
    """Return log10(denominator / numerator), or null if the value is not a fraction of two positive integers.

    Numbers that would overflow a double are divided as mantissas, with the exponent taken from their digit counts.
    """
    col_sql = quoted(column)
    numerator, denominator = (
        f"regexp_extract({col_sql}, r'{_LENIENT_FRACTION_PATTERN}', {group})"
        for group in (1, 2)
    )
    return expr(f"""
        CASE
          WHEN {col_sql} RLIKE r'{_CANONICAL_FRACTION_PATTERN}'
            THEN log10(int(substring_index({col_sql}, '/', -1)) / int(substring_index({col_sql}, '/', 1)))
          WHEN octet_length({col_sql}) <= {_MAX_DOUBLE_DIGITS}
            THEN log10(try_cast({denominator} AS DOUBLE) / try_cast({numerator} AS DOUBLE))
          ELSE log10(try_cast('.' || {denominator} AS DOUBLE) / try_cast('.' || {numerator} AS DOUBLE))
            + (length({denominator}) - length({numerator}))
        END""")


def logmar_to_letters(logmar: Column) -> Column:
    """Convert logMAR to a letter score, rounded to one decimal and not clamped to the chart range."""
    return bround(LETTERS_AT_ZERO - logmar / LOGMAR_PER_LETTER, 1)


def nearest_chart_line(logmar: Column) -> Column:
    """Return the nearest chart line as a struct of `snellen_line` and `line_logmar`. Ties go to the better acuity."""
    midpoints = [
        (better + worse) / 2 for better, worse in pairwise(CHART_LINES.values())
    ]
    line_index = sum((logmar > midpoint).cast("int") for midpoint in midpoints)
    return struct(
        get(lit(list(CHART_LINES)), line_index).alias("snellen_line"),
        get(lit(list(CHART_LINES.values())), line_index).alias("line_logmar"),
    )
