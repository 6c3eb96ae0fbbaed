"""Storage layers of a registry's data lake, under a single root.

raw/<version>/<table>/                      immutable site extracts, as gzipped CSV
curated/<version>/<table>/site_id=<site>/   typed and deduplicated Parquet; can be rebuilt from raw
analytics/<study>/<study version>/<version>/{parquet,csv}/   the published cohort
metadata/<run id>/                          parameters, audit records, quality reports, attrition, quarantine
results/<run id>/                           estimates, tables and the run's manifest
pseudonymized/                              the curated and downstream layers, without source identifiers
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortmill.extract import ROW_SEQ, TABLES, Extract
from cohortmill.operators.cohort import COHORT_TYPES, STRATA_TYPES
from cohortmill.runtime import run_concurrently, map_concurrently, create_local_df
from cohortmill.sources import files
from cohortmill.sources.csv_tables import (
    CSV_FILES,
    read_raw_csv,
    read_typed_csv,
    write_csv,
)
from cohortmill.sources.parquet import read_by_site, several_open_files, write_by_site
from cohortmill.sources.versions import VersionedFolder
from cohortmill.study import Study

PUBLISHED_COHORT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in (COHORT_TYPES | STRATA_TYPES).items()
)


def write_csv_extract(raw: Extract, folder: str) -> None:
    """Write each table unchanged to `<folder>/<table>/` as gzipped CSV part files."""
    map_concurrently(
        raw.spark,
        raw.tables,
        lambda name: write_csv(raw[name], f"{folder}/{name}", gzip=True),
    )


def read_csv_extract(
    spark: SparkSession, folder: str, parallel: bool = True
) -> Extract:
    """Read the five raw tables from `<folder>/<table>/*.csv[.gz]`.

    A table without files has no data columns and fails ingestion.
    """

    def read_table(name: str) -> DataFrame:
        if files.glob_paths(spark, folder, f"{name}/{CSV_FILES}"):
            return read_raw_csv(
                spark, f"{folder}/{name}", TABLES[name].required, parallel
            )
        return create_local_df(spark, [], f"{ROW_SEQ} bigint")

    return Extract(map_concurrently(spark, TABLES, read_table))


def read_cohort_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV copy of a published cohort with its declared schema."""
    return read_typed_csv(spark, path, PUBLISHED_COHORT_SCHEMA)


@dataclass(frozen=True)
class Lake:
    """Reads and writes the lake's layers. Writers return the new version's folder; readers default to the latest."""

    spark: SparkSession
    root: str

    @property
    def raw(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/raw")

    @property
    def curated(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/curated")

    @property
    def pseudonymized(self) -> Lake:
        """A separate lake for analysts, who can be granted access to this folder alone."""
        return Lake(self.spark, f"{self.root}/pseudonymized")

    def cohorts(self, study: Study) -> VersionedFolder:
        study_path = f"{files.validate_folder_name(study.study_id)}/{files.validate_folder_name(study.version)}"
        return VersionedFolder(self.spark, f"{self.root}/analytics/{study_path}")

    def metadata(self, run_id: str) -> str:
        return f"{self.root}/metadata/{files.validate_folder_name(run_id)}"

    def results(self, run_id: str) -> str:
        return f"{self.root}/results/{files.validate_folder_name(run_id)}"

    @property
    def latest_run_pointer(self) -> str:
        return f"{self.root}/results/_latest_run.txt"

    def latest_run_id(self) -> str:
        return files.read_text(self.spark, self.latest_run_pointer)

    def land(self, raw: Extract) -> str:
        """Write an extract to the raw layer without validating it."""
        with self.raw.new_version() as folder:
            write_csv_extract(raw, folder)
        return folder

    def latest_raw(self) -> str:
        """Return the path of the latest landed extract, falling back to one uploaded directly to `raw/<table>/`."""
        return self.raw.latest() if self.raw.committed() else self.raw.path

    def write_curated(
        self,
        curated: Extract,
        unshuffled: Collection[str] = (),
        order: Sequence[str] = (),
    ) -> str:
        """Atomically replace the curated layer. Readers see either all the old tables or all the new ones.

        Tables named in `unshuffled` are written without rebalancing. Each file is sorted by the columns in `order`.
        """
        return self.build_curated(curated.tables, curated.tables.get, unshuffled, order)

    def build_curated(
        self,
        tables: Iterable[str],
        build_table: Callable[[str], DataFrame],
        unshuffled: Collection[str] = (),
        order: Sequence[str] = (),
    ) -> str:
        """Like `write_curated`, for tables that need their own Spark jobs to build. Tables are built concurrently."""
        with self.curated.new_version() as folder, several_open_files(self.spark):

            def write_table(name: str) -> dict:
                write_by_site(
                    df := build_table(name),
                    f"{folder}/{name}",
                    rebalance=name not in unshuffled,
                    order=order,
                )
                return df.schema.jsonValue()

            files.write_json(
                self.spark,
                f"{folder}/_schemas.json",
                map_concurrently(self.spark, tables, write_table),
            )
        return folder

    def read_curated(
        self,
        tables: Iterable[str] = TABLES,
        folder: str | None = None,
        site: str | None = None,
    ) -> Extract:
        """Read the curated tables, optionally for a single site."""
        folder = folder or self.curated.latest()
        schemas = files.read_json(self.spark, f"{folder}/_schemas.json")

        def read_table(name: str) -> DataFrame:
            if name not in schemas:
                raise FileNotFoundError(
                    f"the curated layer at {folder} has no table {name}"
                )
            return read_by_site(
                self.spark, f"{folder}/{name}", site, StructType.fromJson(schemas[name])
            )

        return Extract(map_concurrently(self.spark, tables, read_table))

    def publish_cohort(self, cohort: DataFrame, study: Study) -> str:
        """Replace this study version's cohort, as Parquet for Spark and as CSV for statistical packages."""
        with self.cohorts(study).new_version() as folder:
            write_parquet = partial(cohort.write.parquet, f"{folder}/parquet")
            run_concurrently(
                self.spark, write_parquet, partial(write_csv, cohort, f"{folder}/csv")
            )
        return folder

    def read_cohort(self, study: Study, folder: str | None = None) -> DataFrame:
        folder = folder or self.cohorts(study).latest()
        return self.spark.read.schema(PUBLISHED_COHORT_SCHEMA).parquet(
            f"{folder}/parquet"
        )

    def cohort_csv(self, study: Study, folder: str | None = None) -> str:
        """Return the path of the cohort's CSV copy, for use with `read_cohort_csv`."""
        return f"{folder or self.cohorts(study).latest()}/csv"
