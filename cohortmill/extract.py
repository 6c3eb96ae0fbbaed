"""Specifications of the five clinical tables, and the container used to pass them between operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortmill.operators.key_filters import KeyFilter
from cohortmill.runtime import create_local_df

# Position of a raw row in its export. Spark has no row order, so "first" always means the lowest value here.
ROW_SEQ = "row_seq"
# Optional pre-parsed date for raw tables read by several stages. Like ROW_SEQ, it is not a source column.
STAGED_DATE = "_staged_date"


@dataclass(frozen=True)
class TableSpec:
    """A table's required columns, date column and natural key."""

    required: tuple[str, ...]
    date_column: str
    key: tuple[str, ...]


# The agreed export schema of each table.
TABLES = {
    "patients": TableSpec(
        required=("patient_id", "birth_date", "sex", "race", "site_id"),
        date_column="birth_date",
        key=("patient_id",),
    ),
    "encounters": TableSpec(
        required=(
            "encounter_id",
            "patient_id",
            "encounter_date",
            "encounter_type",
            "site_id",
        ),
        date_column="encounter_date",
        key=("encounter_id",),
    ),
    "diagnoses": TableSpec(
        required=("patient_id", "diagnosis_code", "diagnosis_date", "site_id"),
        date_column="diagnosis_date",
        key=("patient_id", "diagnosis_code", "diagnosis_date"),
    ),
    "injections": TableSpec(
        required=("patient_id", "medication", "injection_date", "eye", "site_id"),
        date_column="injection_date",
        key=("patient_id", "medication", "injection_date", "eye"),
    ),
    "visual_acuity": TableSpec(
        required=("patient_id", "va_snellen", "measurement_date", "eye", "site_id"),
        date_column="measurement_date",
        key=("patient_id", "measurement_date", "eye"),
    ),
}
EVENT_TABLES = tuple(name for name in TABLES if name != "patients")
COHORT_TABLES = tuple(name for name in TABLES if name != "encounters")


@dataclass(frozen=True)
class Extract:
    """Raw or curated clinical tables, keyed by name.

    `scope` lists the columns, present in every table, that identify independent extracts. Operators add them to all
    their keys, so one Spark job can process thousands of small extracts in isolation. Since these extracts share
    one DataFrame per table, `headers` records the source columns of each.

    `unknown_ids` is set by `curate.with_unknown_ids` and holds the IDs in event tables with no matching patient.
    """

    tables: Mapping[str, DataFrame]
    scope: tuple[str, ...] = ()
    headers: DataFrame | None = None
    unknown_ids: KeyFilter | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    @property
    def patient_key(self) -> list[str]:
        return [*self.scope, "patient_id"]

    def with_tables(self, **tables: DataFrame) -> Extract:
        """Return a copy with the given tables added or replaced."""
        return replace(self, tables={**self.tables, **tables}, unknown_ids=None)

    def layout(self) -> DataFrame:
        """Return one row per extract and table, with the scope columns, `table_name` and `column_names`."""
        if self.headers is not None:
            return self.headers
        if self.scope:
            raise ValueError("an extract with a scope needs its headers")
        internal_columns = (ROW_SEQ, STAGED_DATE)
        rows = [
            (name, [c for c in df.columns if c not in internal_columns])
            for name, df in self.tables.items()
        ]
        return create_local_df(
            self.spark, rows, "table_name string, column_names array<string>"
        )

    def with_required_columns(self) -> Extract:
        """Return a copy with missing required columns as empty strings. `layout` still reports the source columns."""
        tables = dict(self.tables)
        for name, df in self.tables.items():
            if missing := [
                column for column in TABLES[name].required if column not in df.columns
            ]:
                tables[name] = df.withColumns(dict.fromkeys(missing, lit("")))
        return replace(self, tables=tables, headers=self.layout())
