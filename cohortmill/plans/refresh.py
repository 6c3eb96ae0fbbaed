"""Incrementally refresh a stored cohort with new and late-arriving records, avoiding a full rebuild."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when

from cohortmill.extract import COHORT_TABLES, Extract
from cohortmill.operators.cohort import COHORT_COLUMNS, new_user_cohort
from cohortmill.operators.curate import curate_for_cohort
from cohortmill.operators.relational import skew_aware_join, union_all
from cohortmill.operators.standardize import fill_empty_cells
from cohortmill.runtime import materialize_as_parquet
from cohortmill.sources.keyed import KeyedTable
from cohortmill.study import Study


@dataclass(frozen=True)
class CohortTable:
    """A cohort stored at `path`. Merges are atomic and write only the affected patients."""

    spark: SparkSession
    path: str
    study: Study

    def read(self) -> DataFrame:
        """Read the current members, skipping tombstones (rows with a null index date) for removed patients."""
        return (
            self._table.read()
            .filter(col("index_date").isNotNull())
            .select(*COHORT_COLUMNS)
        )

    def rebuild(self, raw: Extract) -> None:
        """Overwrite the table with the cohort built from a full raw extract."""
        self._table.replace(self._as_next_revision(self._cohort_of(raw)))

    def merge(self, history: Extract, batch: Extract) -> DataFrame:
        """Merge a new raw `batch`, given all earlier raw rows in `history`, and return the `compare_cohorts` diff.

        A late-arriving record can change an index date or reveal prior use, so each patient in the batch is
        recomputed from all their rows. Other patients are unchanged. The merge is idempotent, so it is safe to
        retry even if `history` already contains the batch.
        """
        before = self.read()
        batch_ids = union_all(
            fill_empty_cells(batch[name].select("patient_id")) for name in COHORT_TABLES
        )
        affected_ids = materialize_as_parquet(batch_ids.distinct(), "affected-patients")
        affected_rows = {}
        for name in COHORT_TABLES:
            prior_rows = skew_aware_join(
                fill_empty_cells(history[name]),
                affected_ids,
                ["patient_id"],
                "left_semi",
            )
            affected_rows[name] = union_all([prior_rows, batch[name]])
        updates = affected_ids.join(
            self._cohort_of(Extract(affected_rows)), "patient_id", "left"
        )
        self._table.upsert(self._as_next_revision(updates))
        return compare_cohorts(before, self.read())

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, ["patient_id"], desc("revision"))

    def _as_next_revision(self, df: DataFrame) -> DataFrame:
        return df.withColumn("revision", lit(self._table.n_writes))

    def _cohort_of(self, raw: Extract) -> DataFrame:
        return new_user_cohort(
            curate_for_cohort(raw, self.study.standards), self.study.cohort
        )


def compare_cohorts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each patient in either cohort with a `change_type` and their new values (null if deleted)."""
    values = struct(*[name for name in COHORT_COLUMNS if name != "patient_id"])
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    return (
        before.select("patient_id", values.alias("old"))
        .join(after.select("patient_id", values.alias("new")), "patient_id", "full")
        .select(
            "patient_id",
            change_type.otherwise("unchanged").alias("change_type"),
            "new.*",
        )
    )
