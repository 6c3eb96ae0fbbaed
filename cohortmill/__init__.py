"""Observational treatment studies on messy multi-site health records, built on PySpark."""

from cohortmill.extract import Extract
from cohortmill.study import (
    AnalysisPlan,
    CohortDefinition,
    CustomRule,
    Standards,
    Study,
    Threshold,
)

__version__ = "0.1.0"

__all__ = [
    "AnalysisPlan",
    "CohortDefinition",
    "CustomRule",
    "Extract",
    "Standards",
    "Study",
    "Threshold",
]
