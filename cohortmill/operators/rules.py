"""Built-in data-quality rules. `quality` evaluates these and any custom rules defined the same way.

Structural rules check that the data are well formed. Clinical rules check that they are clinically plausible, which
catches errors that pass the structural tier: swapped date parts, bad joins, or an extract window other than the
documented one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, upper

from cohortmill.extract import EVENT_TABLES, TABLES
from cohortmill.functions.dates import age_in_years
from cohortmill.functions.text import is_blank, strip
from cohortmill.study import Standards, Study

STRUCTURAL, CLINICAL = "structural", "clinical"

# Patient-level attributes that a rule can request, mapped to their source tables.
FACT_SOURCES = {
    "is_registered": "patients",
    "registered_birth_date": "patients",
    "first_dme_date": "diagnoses",
}


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level data-quality check on one raw table.

    `flagged` may reference the table's own columns (empty values are ''), `parsed_date`, `logmar` in `visual_acuity`,
    and the `FACT_SOURCES` attributes listed in `facts`. A null result does not flag the row. Alternatively, a rule
    can set `unique_on`, which flags duplicates on those columns, except for the first occurrence.

    `example` is the column that supplies sample values for the finding. `column`, if set, is appended to its label.
    """

    name: str
    tier: str
    table: str
    detail: str
    flagged: Column | None = None
    unique_on: tuple[str, ...] = ()
    facts: tuple[str, ...] = ()
    example: str | None = "patient_id"
    column: str | None = None

    def __post_init__(self) -> None:
        if (self.flagged is None) == (not self.unique_on):
            raise ValueError(
                f"rule {self.name} needs exactly one of flagged and unique_on"
            )
        if self.table not in TABLES or not set(self.facts) <= set(FACT_SOURCES):
            raise ValueError(
                f"rule {self.name} needs one of the tables {[*TABLES]} and facts from {[*FACT_SOURCES]}"
            )

    @property
    def label(self) -> str:
        return f"{self.table}.{self.column}" if self.column else self.table

    @property
    def reads(self) -> set[str]:
        """The tables needed to evaluate the rule."""
        return {self.table, *(FACT_SOURCES[fact] for fact in self.facts)}


def get_study_rules(study: Study) -> list[Rule]:
    """Return the built-in row-level rules followed by the study's custom rules."""
    custom_rules = [
        Rule(
            r.name,
            r.tier,
            r.table,
            f"meet {r.flags}",
            expr(r.flags),
            facts=r.facts,
            example=r.example,
        )
        for r in study.custom_rules
    ]
    return [*_structural_rules(), *_clinical_rules(study.standards), *custom_rules]


def _structural_rules() -> list[Rule]:
    missing_id = is_blank("patient_id")
    null_date = col("parsed_date").isNull()
    is_orphan = ~col("is_registered")
    # Curation also accepts values such as "female" and "2". They are still flagged, because a site that sends them
    # is not following the agreed export format.
    invalid_sex = ~upper(strip("sex")).isin("M", "F")
    rules = [
        Rule(
            "missing_patient_id",
            STRUCTURAL,
            t,
            "have no patient id",
            missing_id,
            example=None,
        )
        for t in TABLES
    ]
    rules.append(
        Rule(
            "missing_birth_date",
            STRUCTURAL,
            "patients",
            "have no readable birth date",
            null_date,
        )
    )
    rules.append(
        Rule(
            "missing_sex",
            STRUCTURAL,
            "patients",
            "give a sex other than M or F",
            invalid_sex,
            example="sex",
        )
    )
    # The same diagnosis can legitimately be coded more than once a day, so that table is not checked for duplicates.
    for table in ("patients", "encounters", "injections", "visual_acuity"):
        keys = TABLES[table].key
        detail = f"repeat the {', '.join(keys)} of an earlier row"
        rules.append(
            Rule(
                "duplicate_records",
                STRUCTURAL,
                table,
                detail,
                unique_on=keys,
                example=keys[0],
            )
        )
    for table in EVENT_TABLES:
        detail = "name a patient who is not registered"
        rules.append(
            Rule(
                "orphan_encounters",
                STRUCTURAL,
                table,
                detail,
                is_orphan,
                facts=("is_registered",),
            )
        )
    for table, spec in TABLES.items():
        unparseable = null_date & ~is_blank(spec.date_column)
        rules.append(
            _date_rule(
                "unparseable_dates",
                STRUCTURAL,
                table,
                "hold a date in no known format",
                unparseable,
            )
        )
    return rules


def _clinical_rules(standards: Standards) -> list[Rule]:
    parsed_date = col("parsed_date")
    cutoff = lit(standards.data_cutoff)
    after_cutoff = parsed_date > cutoff
    return [
        Rule(
            "treatment_before_diagnosis",
            CLINICAL,
            "injections",
            "precede the patient's first qualifying diagnosis",
            parsed_date < col("first_dme_date"),
            facts=("first_dme_date",),
        ),
        Rule(
            "diagnosis_before_birth",
            CLINICAL,
            "diagnoses",
            "precede the patient's birth",
            parsed_date < col("registered_birth_date"),
            facts=("registered_birth_date",),
        ),
        Rule(
            "va_out_of_range",
            CLINICAL,
            "visual_acuity",
            "hold no acuity between logMAR {} and {}".format(*standards.logmar_range),
            col("logmar").isNull() | ~col("logmar").between(*standards.logmar_range),
            example="va_snellen",
        ),
        *[
            _date_rule(
                "followup_beyond_data_cutoff",
                CLINICAL,
                table,
                f"lie after {standards.data_cutoff}",
                after_cutoff,
            )
            for table in ("encounters", "injections", "visual_acuity")
        ],
        Rule(
            "implausible_age",
            CLINICAL,
            "patients",
            "give an age outside {} to {} at the data cutoff".format(
                *standards.age_range
            ),
            ~age_in_years(parsed_date, cutoff).between(*standards.age_range),
        ),
    ]


def _date_rule(name: str, tier: str, table: str, detail: str, flagged: Column) -> Rule:
    date_col = TABLES[table].date_column
    return Rule(name, tier, table, detail, flagged, example=date_col, column=date_col)
