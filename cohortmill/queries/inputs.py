"""Inputs and setup helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.extract import COHORT_TABLES, Extract
from cohortmill.models.analysis import CohortAnalysis
from cohortmill.operators import cohort
from cohortmill.operators.curate import curate_for_cohort
from cohortmill.plans.run import Run
from cohortmill.runtime import materialize, new_workspace
from cohortmill.sources.lake import Lake
from cohortmill.sources.parquet import read_extract
from cohortmill.study import Study

STUDY = Study()


def load_cohort_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Extract:
    return curate_for_cohort(
        read_extract(spark, data_dir, table_names or COHORT_TABLES), STUDY.standards
    )


def build_study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.new_user_cohort(load_cohort_inputs(spark, data_dir), STUDY.cohort)


def build_study_analysis(spark: SparkSession, data_dir: str) -> CohortAnalysis:
    return CohortAnalysis(
        cohort.with_strata(materialize(build_study_cohort(spark, data_dir))),
        STUDY.analysis,
    )


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_workspace(spark, "study"))


def new_run(spark: SparkSession) -> Run:
    """Create a run in a new, isolated lake."""
    return Run(new_lake(spark), STUDY)
