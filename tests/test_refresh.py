from __future__ import annotations

import pytest

from cohortmill import Study
from cohortmill.plans.refresh import CohortTable
from tests.support import make_raw_extract


def test_merging_late_arriving_records_inserts_updates_and_deletes_patients(
    spark, tmp_path
):
    patient_ids = ["steady", "measured late", "dosed again", "prior user"]
    initial_batch = make_raw_extract(
        spark,
        patients=[(pid, "1960-01-01", "F", "", "S1") for pid in patient_ids],
        diagnoses=[(pid, "H35.81", "2023-01-01", "S1") for pid in patient_ids],
        injections=[(pid, "Drug A", "2023-02-01", "OD", "S1") for pid in patient_ids],
        visual_acuity=[(pid, "20/80", "2023-02-01", "OD", "S1") for pid in patient_ids]
        + [
            (pid, "20/40", "2024-02-01", "OD", "S1")
            for pid in patient_ids
            if pid != "measured late"
        ],
    )
    late_batch = make_raw_extract(
        spark,
        injections=[
            ("dosed again", "Drug A", "2023-03-01", "OD", "S1"),
            ("prior user", "Drug B", "2022-12-01", "OS", "S1"),
        ],
        visual_acuity=[
            (pid, "20/200", "2024-02-01", "OD", "S1")
            for pid in ("measured late", "steady")
        ],
    )
    late_batch = late_batch.with_tables(
        **{
            name: df.withColumn("row_seq", df.row_seq + 100)
            for name, df in late_batch.tables.items()
        }
    )
    cohort_table = CohortTable(spark, str(tmp_path), Study())
    cohort_table.rebuild(initial_batch)
    initial_rows = sorted(cohort_table.read().collect())

    unreadable_df = late_batch["injections"].selectExpr(
        "* EXCEPT (eye)", "string(raise_error('made-up read failure')) AS eye"
    )
    with pytest.raises(Exception, match="made-up read failure"):
        cohort_table.merge(
            initial_batch, late_batch.with_tables(injections=unreadable_df)
        )
    assert sorted(cohort_table.read().collect()) == initial_rows

    changes_df = cohort_table.merge(initial_batch, late_batch).select(
        "patient_id", "change_type", "injection_count_yr1"
    )
    assert sorted(changes_df.collect()) == [
        ("dosed again", "updated", 2),
        ("measured late", "inserted", 1),
        ("prior user", "deleted", None),
        ("steady", "unchanged", 1),
    ]
    assert [
        row.change_type
        for row in cohort_table.merge(initial_batch, late_batch).collect()
    ] == ["unchanged"] * 3
