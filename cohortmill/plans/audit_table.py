"""Maintain a queryable audit table of all runs, built from their manifests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, split_part, xxhash64

from cohortmill.operators import audit
from cohortmill.runtime import caching, run_concurrently
from cohortmill.sources.keyed import KeyedTable
from cohortmill.sources.lake import Lake


@dataclass(frozen=True)
class AuditTable:
    """Audit records under `path`, one per run and stage, with a quarantine table for unreadable manifests."""

    spark: SparkSession
    path: str

    @property
    def records(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/records", audit.RECORD_KEY, audit.latest_first()
        )

    @property
    def quarantine(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/quarantine", ["manifest_id"], "written_at"
        )

    def load(self, manifests: DataFrame) -> None:
        """Upsert records from `manifests`. A later job of the same run replaces only the stages that it reran.

        Loading is idempotent and order-independent.
        """
        with caching() as cache:
            parsed = cache(audit.parse_manifests(manifests))
            unreadable = parsed.filter(~col("readable")).select(*manifests.columns)
            run_concurrently(
                self.spark,
                lambda: self.records.upsert(audit.extract_stage_records(parsed)),
                lambda: self.quarantine.upsert(unreadable),
            )


def read_lake_manifests(lake: Lake) -> DataFrame:
    """Read the run manifests that this library wrote to `lake`, in the schema that `AuditTable.load` expects."""
    raw_manifests = lake.spark.read.text(
        f"{lake.root}/results/*/run_manifest.json", wholetext=True
    )
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    return raw_manifests.select(
        xxhash64(path, modified_at).alias("manifest_id"),
        split_part(path, lit("/"), lit(-2)).alias("run_id"),
        convert_timezone(None, lit("UTC"), modified_at.cast("timestamp_ntz")).alias(
            "written_at"
        ),
        col("value").alias("manifest_json"),
    )
