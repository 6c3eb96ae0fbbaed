"""Run practices' deliveries through preflight, quality gate, curation and cohort build as completion markers arrive.

All deliveries in a micro-batch are processed together, with `delivery_id` added to every key, so the number of Spark
jobs per batch does not depend on the number of deliveries. A bad delivery just produces a row with a failure outcome.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from cohortmill.extract import Extract
from cohortmill.functions.ratios import odds_ratio, two_by_two
from cohortmill.operators import intake, quality
from cohortmill.operators.cohort import new_user_cohort
from cohortmill.operators.curate import curate
from cohortmill.operators.relational import skew_aware_join, union_all
from cohortmill.operators.schema import FAIL, PASS
from cohortmill.plans.run import (
    ANALYSIS_FAILURE,
    QUALITY_FAILURE,
    STRUCTURAL_FAILURE,
    SUCCESS,
)
from cohortmill.runtime import map_concurrently, materialize, create_local_df
from cohortmill.sources.keyed import KeyedTable
from cohortmill.sources.versions import VersionedFolder
from cohortmill.streaming.feeds import start_foreach_batch
from cohortmill.study import Study

_Store = Callable[..., DataFrame]

_DELIVERY = "delivery_id"
# Maximum number of ids pushed down to a scan as an IN list. Larger batches use a min/max range filter instead.
_MAX_IN_LIST_IDS = 1000
_OUTCOME_SCHEMA = (
    "notice_id bigint, delivery_id bigint, outcome string, gate string, curated_rows bigint, cohort_n bigint, "
    "crude_or double"
)


@dataclass(frozen=True)
class DeliveryIntake:
    """Runs the streaming intake job and reads its stored results.

    All outputs of a batch are committed atomically as one version, so a restart neither duplicates nor loses a run.
    This also writes only a few files per batch, where a folder per delivery would create millions. When a delivery is
    reprocessed, the read methods return only the rows of its latest run.
    """

    spark: SparkSession
    root: str
    study: Study = field(default_factory=Study)

    def start(
        self,
        notices: DataFrame,
        load_files: Callable[[], DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Process a delivery once per distinct completion notice. `load_files` returns the currently stored objects."""
        markers = notices.filter(col("object_key") == intake.COMPLETION_KEY)
        return start_foreach_batch(
            markers,
            lambda batch_df, batch_id: self.process(batch_df, batch_id, load_files()),
            self.root,
            trigger_interval,
        )

    def outcomes(self) -> DataFrame:
        """Return one row per run, with nulls for the stages that the run did not reach."""
        if not self._ledger.n_writes:
            return create_local_df(self.spark, [], _OUTCOME_SCHEMA)
        return self._ledger.read().drop("batch")

    def findings(self) -> DataFrame:
        """Return each delivery's quality findings from its latest run that passed preflight."""
        return self._current("findings", reached="gate", row_id="rule")

    def curated(self, table: str) -> DataFrame:
        """Return each delivery's curated rows from its latest run that passed the quality gate."""
        return self._current(table, reached="curated_rows", row_id="patient_id")

    def cohorts(self) -> DataFrame:
        """Return each delivery's cohort from its latest run that passed the quality gate."""
        return self._current("cohort", reached="cohort_n", row_id="patient_id")

    def process(self, markers: DataFrame, batch_id: int, files: DataFrame) -> None:
        """Run the deliveries in a batch of completion notices, skipping batches and notices already processed."""
        if not self._batches.has(batch_id):
            notices = materialize(
                markers.select("notice_id", _DELIVERY, "object_key").distinct()
            )
            processed_df = self.outcomes().filter(
                _build_pushdown_filter(notices, "notice_id")
            )
            runs = materialize(notices.join(processed_df, "notice_id", "left_anti"))
            if runs.isEmpty():
                return
            self._run(
                runs, batch_id, files.filter(_build_pushdown_filter(runs, _DELIVERY))
            )
        self._ledger.upsert(
            self.spark.read.parquet(f"{self._batches.path_of(batch_id)}/outcomes"),
            batch_id,
        )

    def _run(self, runs: DataFrame, batch_id: int, files: DataFrame) -> None:
        with self._batches.new_version(batch_id) as folder:
            store = partial(self._store, folder, batch_id)
            raw = _build_validated_extracts(runs, files, store)
            findings = store("findings", quality.build_report(raw, self.study))
            gate_results = store("gates", quality.evaluate_gate(findings, [_DELIVERY]))
            curated = self._curate(
                raw, gate_results.filter(col("gate") != FAIL).select(_DELIVERY), store
            )
            cohort = store("cohort", new_user_cohort(curated, self.study.cohort))
            store("outcomes", self._outcomes(runs, gate_results, curated, cohort))

    @property
    def _batches(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/batches")

    @property
    def _ledger(self) -> KeyedTable:
        """The outcomes of all committed batches, compacted into a few files."""
        return KeyedTable(self.spark, f"{self.root}/outcomes", ["notice_id"], "batch")

    def _store(
        self, folder: str, batch_id: int, name: str, df: DataFrame, *partition_by: str
    ) -> DataFrame:
        """Write a step's output to Parquet and read it back, truncating the lineage for the next step."""
        output_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
        output_df.write.partitionBy(*partition_by).parquet(f"{folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def _stored(self, name: str) -> DataFrame:
        paths = [f"{version.path}/{name}" for version in self._batches.committed()]
        if not paths:
            raise FileNotFoundError(f"no delivery has been run under {self.root}")
        return self.spark.read.parquet(*paths)

    def _current(self, name: str, reached: str, row_id: str) -> DataFrame:
        runs = self._ledger.read().filter(col(reached).isNotNull())
        latest_batches = runs.groupBy(_DELIVERY).agg(F.max("batch").alias("batch"))
        return skew_aware_join(
            self._stored(name),
            latest_batches,
            [_DELIVERY, "batch"],
            "left_semi",
            row_id,
        ).drop("batch")

    def _curate(self, raw: Extract, passed_ids: DataFrame, store: _Store) -> Extract:
        passed_raw = raw.with_tables(
            **{
                name: skew_aware_join(raw[name], passed_ids, [_DELIVERY], "left_semi")
                for name in raw.tables
            }
        )
        curated = curate(passed_raw, self.study.standards)
        return Extract(
            map_concurrently(
                self.spark, raw.tables, lambda name: store(name, curated[name])
            ),
            raw.scope,
        )

    def _outcomes(
        self,
        runs: DataFrame,
        gate_results: DataFrame,
        curated: Extract,
        cohort: DataFrame,
    ) -> DataFrame:
        exposed = col("treatment") != self.study.analysis.comparator
        improved = col("improved_12mo") == 1
        stage_dfs = [
            df.select(_DELIVERY, lit(True).alias("curated"))
            for df in curated.tables.values()
        ]
        stage_dfs += [
            cohort.select(_DELIVERY, "treatment", "improved_12mo"),
            gate_results.select(_DELIVERY, "gate"),
        ]
        passed_gate = bool_or(col("gate") != FAIL)
        delivery_metrics = (
            union_all(stage_dfs)
            .groupBy(_DELIVERY)
            .agg(
                F.max("gate").alias("gate"),
                when(passed_gate, count("curated")).alias("curated_rows"),
                when(passed_gate, count("treatment")).alias("cohort_n"),
                odds_ratio(*two_by_two(exposed, improved)).alias("crude_or"),
            )
        )
        outcome = (
            when(col("gate").isNull(), STRUCTURAL_FAILURE)
            .when(col("gate") == FAIL, QUALITY_FAILURE)
            .when(col("cohort_n") == 0, ANALYSIS_FAILURE)
            .otherwise(SUCCESS)
        )
        return runs.join(delivery_metrics, _DELIVERY, "left").select(
            "notice_id",
            _DELIVERY,
            outcome.alias("outcome"),
            "gate",
            "curated_rows",
            "cohort_n",
            "crude_or",
        )


def _build_pushdown_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a literal predicate on the batch's ids. Unlike a join, it lets the scan skip files and row groups."""
    ids = [row[0] for row in batch_df.select(column).take(_MAX_IN_LIST_IDS + 1)]
    if len(ids) <= _MAX_IN_LIST_IDS:
        return col(column).isin(ids)
    return col(column).between(*batch_df.agg(F.min(column), F.max(column)).first())


def _build_validated_extracts(
    runs: DataFrame, files: DataFrame, store: _Store
) -> Extract:
    file_checks = store(
        "files",
        intake.preflight_files(
            intake.table_files(files).join(runs, _DELIVERY, "left_semi")
        ),
    )
    preflight_results = store("preflight", intake.preflight_triggers(runs, file_checks))
    passed_ids = preflight_results.filter(col("status") == PASS).select(_DELIVERY)
    records = store(
        "records",
        intake.scan_records(files.join(passed_ids, _DELIVERY, "left_semi")),
        "table_name",
    )
    return intake.as_extracts(
        records, file_checks.join(passed_ids, _DELIVERY, "left_semi")
    )
