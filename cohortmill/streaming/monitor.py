"""Incrementally update the data quality findings of one event table from a stream of its rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from cohortmill.extract import TABLES, Extract
from cohortmill.operators import quality
from cohortmill.operators.relational import union_all
from cohortmill.operators.rules import Rule, get_study_rules
from cohortmill.operators.standardize import fill_empty_cells
from cohortmill.runtime import caching, create_local_df
from cohortmill.sources.versions import VersionedFolder
from cohortmill.streaming.feeds import start_foreach_batch, state_off_heap
from cohortmill.study import Study, Threshold

_SCHEMA = "rule string, n_flagged bigint, n_total bigint, rate double, status string"


@dataclass(frozen=True)
class QualityMonitor:
    """Adds each micro-batch's counts to the stored findings, using the same rules as the batch report.

    Only the duplicate rule is stateful: Spark's state store keeps every record key seen, with no watermark,
    because a duplicate counts no matter how late it arrives.
    """

    spark: SparkSession
    root: str
    table: str = "visual_acuity"
    study: Study = field(default_factory=Study)

    def start(
        self,
        stream_df: DataFrame,
        static_tables: Extract,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start monitoring the raw stream. `static_tables` holds the other raw tables that the rules reference."""
        filled_df = fill_empty_cells(stream_df)
        new_keys = _first_seen_keys(filled_df, TABLES[self.table].key).withColumn(
            "new_key", lit(True)
        )
        add_batch = partial(self._add_batch, static_tables)
        with state_off_heap(self.spark):
            return start_foreach_batch(
                union_all([filled_df, new_keys]),
                add_batch,
                self.root,
                trigger_interval,
                "update",
            )

    def findings(self) -> DataFrame:
        """Return one row per rule with its counts, rate and status over all rows processed so far."""
        versions = self._versions.committed()
        return (
            self.spark.read.schema(_SCHEMA).parquet(versions[-1].path)
            if versions
            else self._graded([])
        )

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/findings")

    @cached_property
    def _rules(self) -> list[Rule]:
        return [
            rule for rule in get_study_rules(self.study) if rule.table == self.table
        ]

    def _add_batch(
        self, static_tables: Extract, batch_df: DataFrame, batch_id: int
    ) -> None:
        with caching() as cache:
            # Evaluating the batch commits its keys to the state store, so this must run even for a replayed batch.
            n_rows_and_keys, n_new_keys = (
                cache(batch_df).agg(count("*"), count("new_key")).first()
            )
            if self._versions.has(batch_id):
                return
            n_rows = n_rows_and_keys - n_new_keys
            duplicate_counts = [
                (rule.name, n_rows - n_new_keys, n_rows)
                for rule in self._rules
                if rule.unique_on
            ]
            raw = static_tables.with_tables(
                **{self.table: batch_df.filter(col("new_key").isNull())}
            )
            counts = [
                self.findings(),
                quality.findings_by_group(
                    raw,
                    self.study,
                    [rule for rule in self._rules if not rule.unique_on],
                ),
                create_local_df(
                    self.spark,
                    duplicate_counts,
                    "rule string, n_flagged bigint, n_total bigint",
                ),
            ]
            with self._versions.new_version(batch_id) as folder:
                self._graded(counts).write.parquet(folder)

    def _graded(self, counts: list[DataFrame]) -> DataFrame:
        thresholds = {
            rule.name: self.study.thresholds.get(rule.name, Threshold())
            for rule in self._rules
        }
        zero_counts = create_local_df(
            self.spark,
            [
                (name, 0, 0, threshold.warn, threshold.fail)
                for name, threshold in thresholds.items()
            ],
            "rule string, n_flagged bigint, n_total bigint, threshold_warn double, threshold_fail double",
        )
        totals = (
            union_all([zero_counts, *counts])
            .groupBy("rule")
            .agg(*[F.sum(c).alias(c) for c in zero_counts.columns[1:]])
        )
        findings = quality.with_rate_and_status(totals).withColumn(
            "rate", bround("rate", quality.RATE_DECIMALS)
        )
        return findings.drop("threshold_warn", "threshold_fail")


def _first_seen_keys(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys of each micro-batch that appeared in no earlier batch. Requires update output mode.

    Streaming `dropDuplicates` shuffles all duplicates of a key to one task, whereas an aggregation combines them
    map-side first. `current_timestamp` is constant within a batch and stays the same when the batch is replayed.
    """
    timestamped_df = stream_df.select(
        *key_columns, current_timestamp().alias("batch_time")
    )
    seen_keys = timestamped_df.groupBy(*key_columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("in_one_batch")
    )
    return seen_keys.filter("in_one_batch").select(*key_columns)
