"""Test the built-in queries against independent DuckDB SQL implementations."""

from __future__ import annotations

import random
import shutil
from importlib.resources import files

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortmill import Standards, queries
from cohortmill.extract import TABLES
from cohortmill.operators.utilisation import approx_active_patients
from cohortmill.queries import (
    cohorts,
    curation,
    deliveries,
    estimates,
    quality,
    studies,
)

QUERY_FUNCTIONS = [
    function
    for module in (curation, quality, cohorts, estimates, deliveries, studies)
    for name, function in vars(module).items()
    if (files(queries) / "sql" / f"{name}.sql").is_file()
]

EDGE_CASE_STRINGS = [
    "",
    " ",
    "007",
    "a/b=c",
    "視力 é",
    "note " * 600,
    "a\r\nb",
    'q"q,\\',
    "\x00z",
    "nan",
    "😀",
    "\uffff",
]
EDGE_CASE_DATES = [
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
    "1/1/1500",
    "29-feb-1900",
    "\u20032024-02-29\u3000",
]


@pytest.fixture(scope="module")
def awkward_dir(medium_dir, tmp_path_factory):
    """Write a shuffled copy of the sample registry with nulls, duplicates, a hot patient key and edge-case values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = random.Random(3)
    for name in ("landed_files", "run_manifests"):
        shutil.copyfile(f"{medium_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    for name in TABLES:
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        rows = table.to_pylist()
        duplicates = [dict(row) for row in rng.sample(rows, len(rows) // 8)]
        for row in duplicates[::2]:
            column = rng.choice(table.column_names[1:])
            row[column] = rng.choice(
                [
                    None,
                    *(
                        EDGE_CASE_DATES
                        if column.endswith("_date")
                        else EDGE_CASE_STRINGS
                    ),
                ]
            )
        for row in duplicates[::3]:
            row["patient_id"] = rows[100]["patient_id"]
        rows += duplicates
        for row, row_seq in zip(rows, rng.sample(range(-(2**61), 2**61), len(rows))):
            row["row_seq"] = row_seq
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_large_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def get_approx_counts(n_rows, partitions):
        exprs = (
            "string(id % 100000) AS patient_id",
            "'2024-01-05' AS encounter_date",
            "string(NULL) AS site_id",
        )
        encounters_df = spark.range(0, n_rows, numPartitions=partitions).selectExpr(
            *exprs
        )
        return {
            row.approx_patients
            for row in approx_active_patients(encounters_df, Standards()).collect()
        }

    (estimate,) = get_approx_counts(100_000, 1) | get_approx_counts(250_000, 7)
    assert estimate == pytest.approx(100_000, rel=0.03)
