"""Study configuration: parsing standards, quality gate thresholds, eligibility criteria and the analysis plan.

The defaults describe a new-user comparison of two injected drugs for diabetic macular edema (DME).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from statistics import NormalDist
from typing import Any


@dataclass(frozen=True)
class Standards:
    """Parsing formats and plausible ranges for raw values."""

    # Accepted date formats. The first match is used, so 03/04/2024 is parsed as 4 March.
    date_formats: tuple[str, ...] = (
        "YYYY-MM-DD",
        "MM/DD/YYYY",
        "DD-Mon-YYYY",
        "YYYY/MM/DD",
        "DD/MM/YYYY",
    )
    logmar_range: tuple[float, float] = (-0.3, 3.0)
    age_range: tuple[float, float] = (0, 120)
    data_cutoff: date = date(2025, 12, 31)


@dataclass(frozen=True)
class Threshold:
    """Fractions of flagged rows above which a rule warns or fails. None disables that level."""

    warn: float | None = None
    fail: float | None = None

    def __post_init__(self) -> None:
        if self.warn is not None and self.fail is not None and self.warn > self.fail:
            raise ValueError(
                f"the warning level {self.warn} lies above the failure level {self.fail}"
            )


# Default warn and fail thresholds for each built-in quality rule, as fractions of rows flagged.
DEFAULT_THRESHOLDS = {
    "missing_patient_id": Threshold(0.0, 0.001),
    "missing_birth_date": Threshold(0.01, 0.05),
    "missing_sex": Threshold(0.01, 0.05),
    "duplicate_records": Threshold(0.005, 0.03),
    "orphan_encounters": Threshold(0.001, 0.01),
    "unparseable_dates": Threshold(0.001, 0.01),
    "treatment_before_diagnosis": Threshold(0.01, 0.05),
    "diagnosis_before_birth": Threshold(0.0, 0.001),
    "va_out_of_range": Threshold(0.005, 0.02),
    "followup_beyond_data_cutoff": Threshold(0.0, 0.001),
    "implausible_age": Threshold(0.0, 0.001),
}


@dataclass(frozen=True)
class CustomRule:
    """A study-specific quality rule. `flags` is a Spark SQL predicate on a raw row; see `operators.rules.Rule`.

    Its thresholds are looked up by rule name in the study's `thresholds`.
    """

    name: str
    table: str
    flags: str
    tier: str = "clinical"
    facts: tuple[str, ...] = ()
    example: str = "patient_id"


@dataclass(frozen=True)
class CohortDefinition:
    """Cohort eligibility criteria and outcome definition. Day 0 is the index date; window bounds are inclusive."""

    # ICD-10 codes of diabetic macular edema, matched exactly after standardisation.
    qualifying_codes: tuple[str, ...] = (
        "E11.311",
        "E11.321",
        "E11.331",
        "E11.341",
        "E11.351",
        "H35.81",
    )
    study_drugs: tuple[str, ...] = ("Drug A", "Drug B")
    min_age: float = 18
    under_age: float = 95
    washout_days: int = 365
    baseline_days: int = 30
    followup_days: int = 365
    tolerance_days: int = 90
    min_logmar_gain: float = 0.1

    def __post_init__(self) -> None:
        if not self.qualifying_codes or not self.study_drugs:
            raise ValueError(
                "a cohort needs at least one qualifying code and one study drug"
            )
        if min(self.washout_days, self.baseline_days, self.tolerance_days) < 0:
            raise ValueError("window lengths cannot be negative")
        if self.tolerance_days >= self.followup_days:
            raise ValueError("the follow-up window must start after the index date")

    @property
    def last_day(self) -> int:
        """The last day of the follow-up measurement window."""
        return self.followup_days + self.tolerance_days


@dataclass(frozen=True)
class AnalysisPlan:
    """Model covariates and settings for weighting and confidence intervals."""

    comparator: str = "Drug B"
    confounders: tuple[str, ...] = (
        "age_at_index",
        "sex",
        "race",
        "baseline_logmar",
        "site_volume_tertile",
    )
    mediators: tuple[str, ...] = ("injection_count_yr1",)
    hazard_covariates: tuple[str, ...] = ("age_at_index", "baseline_logmar", "sex")
    alpha: float = 0.05
    score_range: tuple[float, float] = (0.02, 0.98)
    weight_cap_quantile: float = 0.99
    balance_threshold: float = 0.1
    risk_table_days: tuple[int, ...] = (0, 100, 200, 300, 400)
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(
                f"alpha must lie strictly between 0 and 1, not {self.alpha}"
            )
        if overlap := set(self.confounders) & set(self.mediators):
            raise ValueError(
                f"{sorted(overlap)} cannot be both confounder and mediator"
            )

    @property
    def z(self) -> float:
        """The critical z-value of a two-sided Wald interval, rounded to six decimals as in printed tables."""
        return round(NormalDist().inv_cdf(1 - self.alpha / 2), 6)


@dataclass(frozen=True)
class Study:
    """The full, versioned parameter set of one study."""

    study_id: str = "macular_edema_new_users"
    version: str = "v1"
    standards: Standards = Standards()
    thresholds: Mapping[str, Threshold] = field(
        default_factory=lambda: dict(DEFAULT_THRESHOLDS)
    )
    cohort: CohortDefinition = CohortDefinition()
    analysis: AnalysisPlan = AnalysisPlan()
    custom_rules: tuple[CustomRule, ...] = ()

    def __post_init__(self) -> None:
        if rules_without_thresholds := {rule.name for rule in self.custom_rules} - set(
            self.thresholds
        ):
            raise ValueError(
                f"the rules {sorted(rules_without_thresholds)} have no thresholds, so they could never fire"
            )

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Study:
        """Build a study from parsed JSON or TOML. Omitted settings keep their defaults; unknown ones raise an error."""
        remaining = dict(settings)
        standards, cohort, analysis = (
            _lists_to_tuples(remaining.pop(name, {}))
            for name in ("standards", "cohort", "analysis")
        )
        if isinstance(standards.get("data_cutoff"), str):
            standards["data_cutoff"] = date.fromisoformat(standards["data_cutoff"])
        thresholds = {
            rule: Threshold(**levels)
            for rule, levels in remaining.pop("thresholds", {}).items()
        }
        custom_rules = tuple(
            CustomRule(**_lists_to_tuples(rule))
            for rule in remaining.pop("custom_rules", [])
        )
        return cls(
            standards=Standards(**standards),
            thresholds=DEFAULT_THRESHOLDS | thresholds,
            cohort=CohortDefinition(**cohort),
            analysis=AnalysisPlan(**analysis),
            custom_rules=custom_rules,
            **remaining,
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the settings as a JSON-compatible dict that round-trips through `from_dict`."""
        return json.loads(json.dumps(asdict(self), default=date.isoformat))

    @property
    def parameter_hash(self) -> str:
        """A short hash that changes whenever any setting changes."""
        return hashlib.sha256(
            json.dumps(self.to_dict(), sort_keys=True).encode()
        ).hexdigest()[:16]


def _lists_to_tuples(section: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in section.items()
    }
