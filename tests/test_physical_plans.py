"""Test the physical plan properties that jobs need to scale to a large, skewed registry."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit

from cohortmill.extract import EVENT_TABLES
from cohortmill.operators import quality as findings
from cohortmill.operators.rules import Rule
from cohortmill.plans import stages
from cohortmill.queries import cohorts, curation, deliveries, estimates, faults, quality
from cohortmill.queries.inputs import STUDY, new_run
from cohortmill.sources.parquet import read_extract


@pytest.fixture
def plan_of(spark, small_dir, without_broadcasts, configure, capsys):
    configure("spark.sql.adaptive.enabled", "false")

    def explain(query, mode="simple"):
        df = query(spark, small_dir)
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        cohorts.cohort_sensitivity_grid,
        cohorts.retention_by_severity,
        cohorts.site_practice_profile,
        cohorts.site_volume_tertile,
        deliveries.delivery_drift,
        estimates.cumulative_incidence,
        estimates.risk_table,
        quality.quality_by_site,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cross_join_python_udf_or_single_partition(plan_of, query):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        curation.standardize_dates,
        deliveries.raw_csv_scan,
        deliveries.file_preflight,
        faults.inject_duplicates,
    ],
    ids=lambda query: query.__name__,
)
def test_row_level_transformations_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [cohorts.new_user_cohort, cohorts.eye_level_cohort, cohorts.exclusion_reasons],
)
def test_cohort_query_scans_each_table_once_and_prunes_columns(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 6)
    assert "lot_number" not in plan


@pytest.mark.parametrize(
    "query",
    [
        curation.curate_encounters,
        quality.duplicate_records,
        quality.quality_by_site,
        deliveries.latest_run,
    ],
)
def test_partial_deduplication_runs_before_shuffle(plan_of, query):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        curation.curate_measurements,
        quality.quality_gate,
        quality.quality_by_site,
        faults.render_dates_by_site,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(plan_of, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    assert 0 < max(map(int, method_sizes)) < 8000


def test_examples_are_limited_before_shuffle_when_every_row_is_flagged(
    spark, small_dir, plan_of
):
    raw = read_extract(spark, small_dir, ["encounters"])
    findings_df = findings.findings(
        raw,
        STUDY,
        [Rule("all", "clinical", "encounters", "", lit(True), example="row_seq")],
    )
    expected_examples = [
        str(row.row_seq) for row in raw["encounters"].orderBy("row_seq").take(5)
    ]
    assert findings_df.select("n_flagged", "examples").collect() == [
        (raw["encounters"].count(), expected_examples)
    ]
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", plan_of(lambda *_: findings_df)
    )
    (row_level_input,) = [node for node in shuffle_inputs if "row_seq" in node]
    assert re.search("WindowGroupLimit.* 5, Partial", row_level_input)


def capture_physical_plans(spark, action):
    """Run `action` and return the physical plans of the queries it executes."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    prior_executions = status_store.executionsList()
    last_id = (
        prior_executions.last().executionId() if prior_executions.nonEmpty() else -1
    )
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    new_executions = (
        status_store.execution(n)
        for n in range(
            last_id + 1, status_store.executionsList().last().executionId() + 1
        )
    )
    return "\n".join(
        execution.get().physicalPlanDescription()
        for execution in new_executions
        if execution.isDefined()
    )


@pytest.mark.parametrize(
    "stage", [stages.validate, stages.transform], ids=lambda stage: stage.__name__
)
def test_stage_aggregates_patients_once_and_joins_each_event_table_once(
    spark, small_dir, plan_of, stage
):
    raw = read_extract(spark, small_dir)
    plans = capture_physical_plans(spark, lambda: stage(new_run(spark), raw))
    assert len(re.findall(r"Left keys \[2\]: \[patient_id#\d+, _lane", plans)) == len(
        EVENT_TABLES
    )
    assert (
        len(
            re.findall(
                r"InsertIntoHadoopFsRelationCommand\n.*\nArguments: \S*/patient-", plans
            )
        )
        == 1
    )
