"""Curation: typed, deduplicated tables that contain only the events of registered patients."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortmill.extract import COHORT_TABLES, EVENT_TABLES, ROW_SEQ, TABLES, Extract
from cohortmill.functions.text import quoted
from cohortmill.operators.key_filters import (
    build_key_filter,
    build_duplicate_key_filter,
    split,
)
from cohortmill.operators.relational import (
    first_values_per_key,
    is_small,
    deduplicate,
    skew_aware_join,
    union_all,
)
from cohortmill.operators.standardize import fill_empty_cells, standardize
from cohortmill.operators.temporal import join_by_patient
from cohortmill.runtime import map_concurrently, materialize_as_parquet
from cohortmill.study import Standards

_REGISTERED = "_is_registered"
_IMPLAUSIBLE = "_is_implausible"
_UNIQUE = "_is_surely_unique"


def registered_ids(raw: Extract) -> DataFrame:
    """Return the distinct patient ids. Ids are compared exactly, and the empty string is a valid id."""
    return fill_empty_cells(raw["patients"].select(*raw.patient_key)).distinct()


def materialize_registered_ids(raw: Extract) -> DataFrame:
    """Materialize `registered_ids` for reuse across tables."""
    return materialize_as_parquet(registered_ids(raw), "patient-ids")


def with_unknown_ids(raw: Extract, patient_ids: DataFrame | None = None) -> Extract:
    """Add the `unknown_ids` Bloom filter, shuffling only ids. Skipped for small extracts, which are faster without."""
    event_dfs = [raw[name] for name in EVENT_TABLES if name in raw.tables]
    if raw.unknown_ids or all(map(is_small, event_dfs)):
        return raw
    referenced_ids = union_all(
        fill_empty_cells(df.select(*raw.patient_key)) for df in event_dfs
    ).distinct()
    known_ids = (
        registered_ids(raw) if patient_ids is None else patient_ids
    ).withColumn(_REGISTERED, lit(True))
    # Spark may push an anti join below the `distinct`, sending all events of a skewed patient id to one task.
    unknown_ids = join_by_patient(
        referenced_ids, known_ids, raw.patient_key, "left"
    ).filter(col(_REGISTERED).isNull())
    return replace(raw, unknown_ids=build_key_filter(unknown_ids.drop(_REGISTERED)))


def flag_rows(
    raw: Extract,
    table: str,
    standards: Standards,
    patient_ids: DataFrame | None = None,
    materialize_fn: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Standardize every raw row and add the curation flags. This is an event table's only join to the patients.

    `filter_usable`, `filter_orphans` and `filter_implausible` filter the result. Tables that are curated together can
    share `patient_ids`, the result of `materialize_registered_ids`. If the result is read several times, pass
    `materialize_fn` to materialize the joined rows.

    If the extract has `unknown_ids` (see `with_unknown_ids`), only candidate orphans and duplicates are shuffled.
    """

    def standardize_rows(df: DataFrame) -> DataFrame:
        return standardize(df, table, standards, flag_implausible=_IMPLAUSIBLE)

    def join_patient_ids(df: DataFrame) -> DataFrame:
        if table == "patients":
            return df
        known_ids = (
            registered_ids(raw) if patient_ids is None else patient_ids
        ).withColumn(_REGISTERED, lit(True))
        return skew_aware_join(df, known_ids, raw.patient_key).select(
            *map(quoted, df.columns), _REGISTERED
        )

    def maybe_materialize(df: DataFrame) -> DataFrame:
        return materialize_fn(df, table) if materialize_fn else df

    df, key = fill_empty_cells(raw[table]), [*raw.scope, *TABLES[table].key]
    if not raw.unknown_ids or is_small(raw[table]):
        return maybe_materialize(standardize_rows(join_patient_ids(df)))

    # A key without the date is a plain id, so such a table is split first and each row is standardized only once.
    has_typed_key = TABLES[table].date_column in key
    df = standardize_rows(df) if has_typed_key else df
    if table == "patients":
        unique, candidates = split(df, build_duplicate_key_filter(df, key))
    else:
        unique, candidates = split(
            df, build_duplicate_key_filter(df, key), raw.unknown_ids
        )
        unique = unique.withColumn(_REGISTERED, lit(True))
        candidates = join_patient_ids(candidates)
    if not has_typed_key:
        unique = standardize_rows(unique)
        candidates = standardize_rows(candidates)
    return unique.withColumn(_UNIQUE, lit(True)).union(
        maybe_materialize(candidates).withColumn(_UNIQUE, lit(False))
    )


def filter_usable(flagged_df: DataFrame, table: str) -> DataFrame:
    """Return the usable rows, including duplicates.

    An event needs a registered patient, a date and a complete key. Patients are always usable: one without birth date
    or sex is kept here and excluded later, where attrition is counted.
    """
    if table == "patients":
        return flagged_df
    return _drop_incomplete(flagged_df.filter(_REGISTERED), table).drop(
        _REGISTERED, _IMPLAUSIBLE
    )


def filter_orphans(flagged_df: DataFrame) -> DataFrame:
    """Return the events whose patient is not registered, including duplicates and rows with unparseable dates."""
    return flagged_df.filter(col(_REGISTERED).isNull()).drop(
        _REGISTERED, _IMPLAUSIBLE, _UNIQUE
    )


def filter_implausible(flagged_df: DataFrame) -> DataFrame:
    """Return the measurements of registered patients that parsed but were set to null for being out of range."""
    return flagged_df.filter(col(_REGISTERED) & col(_IMPLAUSIBLE)).drop(
        _REGISTERED, _IMPLAUSIBLE, _UNIQUE
    )


def deduplicate_records(
    flagged_df: DataFrame, table: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the first usable row per key. A later duplicate is kept if the first has an invalid date or patient."""
    df = filter_usable(flagged_df, table)
    key = [*scope, *TABLES[table].key]
    if _UNIQUE not in df.columns:
        return deduplicate(df, key).drop(ROW_SEQ)
    return (
        df.filter(_UNIQUE)
        .union(deduplicate(df.filter(~col(_UNIQUE)), key))
        .drop(ROW_SEQ, _UNIQUE)
    )


def find_orphan_rows(raw: Extract, table: str, standards: Standards) -> DataFrame:
    """Return the rows of a raw event table whose patient is not registered. See `filter_orphans`."""
    return filter_orphans(flag_rows(raw, table, standards))


def curate_table(raw: Extract, table: str, standards: Standards) -> DataFrame:
    """Standardize, filter and deduplicate a raw table. See `deduplicate_records`."""
    return deduplicate_records(flag_rows(raw, table, standards), table, raw.scope)


def curate(raw: Extract, standards: Standards) -> Extract:
    """Curate every table of the extract."""
    patient_ids = materialize_registered_ids(raw)
    raw = with_unknown_ids(raw, patient_ids)

    def build_curated_table(name: str) -> DataFrame:
        return deduplicate_records(
            flag_rows(raw, name, standards, patient_ids), name, raw.scope
        )

    return Extract(
        map_concurrently(raw.spark, raw.tables, build_curated_table), raw.scope
    )


def curate_for_cohort(raw: Extract, standards: Standards) -> Extract:
    """Apply the minimal curation that the cohort operators need to give the same results as with `curate`.

    They eventually join everything to `patients` and use only the first diagnosis. Orphan events and duplicate
    diagnoses are therefore kept, which saves four shuffles, and unused columns are pruned.
    """

    def build_cohort_table(table: str) -> DataFrame:
        key = [*raw.scope, *TABLES[table].key]
        if table == "patients":
            patients = standardize(raw[table], table, standards)
            return first_values_per_key(
                patients, key, ["birth_date", "sex", "race", "site_id"]
            )
        events = _drop_incomplete(standardize(raw[table], table, standards), table)
        if table == "visual_acuity":
            return first_values_per_key(events, key, ["logmar"])
        return events.select(*key).distinct() if table == "injections" else events

    return Extract(
        {
            name: build_cohort_table(name)
            for name in COHORT_TABLES
            if name in raw.tables
        },
        raw.scope,
    )


def _drop_incomplete(events: DataFrame, table: str) -> DataFrame:
    return events.dropna(subset=sorted({TABLES[table].date_column, *TABLES[table].key}))
