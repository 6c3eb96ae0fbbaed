"""Strict parsing and formatting of dates in site-specific formats.

A format is three of the tokens YYYY, MM (or Mon) and DD joined by one separator, such as `DD-Mon-YYYY`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from cohortmill.functions.text import PADDING, quoted

ISO_FORMAT = "YYYY-MM-DD"
DAYS_PER_YEAR = 365.25

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_TOKEN = re.compile("YYYY|MM|Mon|DD")
_STRICT_TOKEN_REGEX = {
    "YYYY": r"(?!0000)\d{4}",
    "MM": r"(?:0\d|1[012])",
    "Mon": "[A-Z][a-z][a-z]",
    "DD": r"\d\d",
}
_LENIENT_TOKEN_REGEX = {
    "YYYY": r"(?!0000)\d{4}",
    "MM": r"(?:1[012]|0?\d)",
    "Mon": "[A-Za-z]{3}",
    "DD": r"\d\d?",
}
_PARSE_PATTERN = {"YYYY": "yyyy", "MM": "M", "Mon": "MMM", "DD": "d"}
_RENDER_PATTERN = {"YYYY": "yyyy", "MM": "MM", "Mon": "MMM", "DD": "dd"}


def parse_date(column: str, formats: Sequence[str]) -> Column:
    """Parse a date with the first format that fully matches the trimmed value, or return null. No format is inferred.

    Nearly all values are zero-padded and free of whitespace. These take a fast path of fixed-position substrings and
    a cast, which needs less than half the time of Spark's pattern parser. Only the rest fall back to that parser.
    """
    col_sql = quoted(column)
    strict_cases = " ".join(
        _strict_case_sql(col_sql, date_format) for date_format in formats
    )
    lenient_exprs = ", ".join(
        _lenient_parse_sql(col_sql, date_format) for date_format in formats
    )
    return expr(f"coalesce(try_cast(CASE {strict_cases} END AS DATE), {lenient_exprs})")


def render_date(column: Column | str, date_format: str) -> Column:
    """Format a date as a zero-padded string in `date_format`."""
    _get_separator(date_format)
    return F.date_format(column, _spell(date_format, _RENDER_PATTERN))


def age_in_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return the unrounded age in years at `as_of_date`, which is negative if `birth_date` is later."""
    return datediff(as_of_date, birth_date) / DAYS_PER_YEAR


def _get_separator(date_format: str) -> str:
    for separator in "-/.":
        if sorted(date_format.replace("Mon", "MM").split(separator)) == [
            "DD",
            "MM",
            "YYYY",
        ]:
            return separator
    raise ValueError(
        f"{date_format!r} is not YYYY, MM (or Mon) and DD joined by '-', '/' or '.'"
    )


def _spell(date_format: str, replacements: Mapping[str, str]) -> str:
    return _TOKEN.sub(lambda match: replacements[match.group()], date_format)


def _format_to_regex(date_format: str, token_patterns: Mapping[str, str]) -> str:
    return _spell(date_format.replace(".", r"\."), token_patterns)


def _strict_case_sql(col_sql: str, date_format: str) -> str:
    separator = _get_separator(date_format)
    parts = {
        m.group(): f"substring({col_sql}, {m.start() + 1}, {len(m.group())})"
        for m in _TOKEN.finditer(date_format)
    }
    month = parts.get("MM") or f"string(find_in_set({parts['Mon']}, '{_MONTHS}'))"
    iso_sql = (
        col_sql
        if date_format == ISO_FORMAT
        else f"concat({parts['YYYY']}, '-', {month}, '-', {parts['DD']})"
    )
    precheck = f"instr({col_sql}, '{separator}') = {date_format.index(separator) + 1}"
    return rf"WHEN {precheck} AND {col_sql} RLIKE r'^{_format_to_regex(date_format, _STRICT_TOKEN_REGEX)}\z' THEN {iso_sql}"


def _lenient_parse_sql(col_sql: str, date_format: str) -> str:
    regex = (
        rf"^{PADDING}({_format_to_regex(date_format, _LENIENT_TOKEN_REGEX)}){PADDING}\z"
    )
    return f"try_to_date(get(regexp_extract_all({col_sql}, r'{regex}'), 0), '{_spell(date_format, _PARSE_PATTERN)}')"
