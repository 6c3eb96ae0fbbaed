"""Normalization of coded values: diagnoses, sex and age bands."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, regexp_replace, upper, when

from cohortmill.functions.text import strip

# Placeholders that exports use for a missing diagnosis code, after upper-casing.
MISSING_CODES = ("", "NAN", "NONE")

# Accepted source values for each sex code, after trimming and upper-casing.
SEX_SPELLINGS = {"M": ("M", "MALE", "1"), "F": ("F", "FEMALE", "2")}

# Age bands for reporting. Lower bounds are inclusive and upper bounds exclusive.
AGE_EDGES = (0, 55, 65, 75, 200)
AGE_LABELS = ("<55", "55-64", "65-74", "75+")


def normalize_icd10(column: str) -> Column:
    """Return the code in upper case with a dot after its third character, or null if the code is missing."""
    raw_code = col(column)
    cleaned = regexp_replace(upper(raw_code), "[^A-Z0-9]+", "")
    is_normalized = raw_code.rlike(r"^[A-Z]\d\d(?:\.[A-Z\d]++)?\z")
    return when(is_normalized, raw_code).when(
        ~cleaned.isin(*MISSING_CODES), regexp_replace(cleaned, "^...(?=.)", "$0.")
    )


def sex(column: Column | str) -> Column:
    """Normalize sex to `M` or `F`. Unrecognized values become null."""
    cleaned = upper(strip(column))
    return coalesce(
        *[when(cleaned.isin(*aliases), code) for code, aliases in SEX_SPELLINGS.items()]
    )


def age_band(
    age: Column, edges: Sequence[float] = AGE_EDGES, labels: Sequence[str] = AGE_LABELS
) -> Column:
    """Return the label of the band containing `age`, or null if it is out of range."""
    bands = zip(pairwise(edges), labels, strict=True)
    return coalesce(
        *[when((age >= low) & (age < high), label) for (low, high), label in bands]
    )
