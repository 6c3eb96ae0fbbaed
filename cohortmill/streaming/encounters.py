"""Incrementally update the curated encounters table from a stream of raw rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortmill.extract import ROW_SEQ, TABLES, Extract
from cohortmill.operators import curate
from cohortmill.runtime import run_concurrently, materialize
from cohortmill.sources.keyed import KeyedTable
from cohortmill.streaming.feeds import start_foreach_batch
from cohortmill.study import Standards


@dataclass(frozen=True)
class EncounterCurator:
    """Upserts each micro-batch into a site-partitioned table and quarantines rows for unknown patients.

    The stored table is the only state. Deduplication keeps the lowest `row_seq` per encounter regardless of arrival
    order, so late data is always handled and the result matches a full batch curation.
    """

    spark: SparkSession
    root: str
    standards: Standards = Standards()

    @property
    def curated(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/curated", TABLES["encounters"].key, by_site=True
        )

    @property
    def quarantine(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/quarantine", [ROW_SEQ])

    def start(
        self,
        encounters: DataFrame,
        patients: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming the raw `encounters` stream. `patients` is the raw static table."""
        return start_foreach_batch(
            encounters,
            lambda batch_df, batch_id: self.merge(batch_df, batch_id, patients),
            self.root,
            trigger_interval,
        )

    def merge(self, batch_df: DataFrame, batch_id: int, patients: DataFrame) -> None:
        """Upsert one micro-batch. Idempotent: a replayed batch writes nothing."""
        raw = Extract({"patients": patients, "encounters": batch_df})
        flagged_df = materialize(curate.flag_rows(raw, "encounters", self.standards))
        run_concurrently(
            self.spark,
            lambda: self.curated.upsert(
                curate.filter_usable(flagged_df, "encounters"), batch_id
            ),
            lambda: self.quarantine.upsert(curate.filter_orphans(flagged_df), batch_id),
        )
