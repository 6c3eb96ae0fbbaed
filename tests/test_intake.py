"""Test preflight checks against Python's csv module, using the sample deliveries plus synthetic malformed files."""

from __future__ import annotations

import csv
import hashlib
import io
from datetime import datetime

import pytest

from cohortmill.extract import TABLES
from cohortmill.queries import deliveries as queries
from cohortmill.runtime import create_local_df
from cohortmill.sources.parquet import read_table
from tests.support import assert_same_rows

HEADER = "patient_id,birth_date,sex,race,site_id"
PATIENTS = "raw/patients/patients.csv"
EDGE_CASE_FILES = [
    (PATIENTS, None),
    (PATIENTS, ""),
    (PATIENTS, HEADER),
    (PATIENTS, "\n" + HEADER + "\nP1,,,,"),
    (PATIENTS, HEADER + "\nP1,a,b,c,d" * 9 + "\n"),
    (PATIENTS, HEADER + "\r\nP1,a,b,c,d" * 9 + "\r\n\r\n"),
    (PATIENTS, HEADER + '\nP1,,,"' + "é" * 500_000 + '",S'),
    (
        PATIENTS,
        '"site_id", sex\xa0,race,birth_date,patient_id,sex,zip'
        + '\nS,F,"a,""b""\nc", nan\\,P1,M,1,2' * 10,
    ),
    (PATIENTS, HEADER.replace(",", ";") + "\nP1;a\nP2"),
    (PATIENTS, HEADER + "\nP1,1960"),
    ("raw/encounters/patients/x.CSV", HEADER),
    ("raw/patients/patients.csv\n", HEADER),
    ("raw/patients.csv", HEADER),
    ("patients", HEADER),
    ("raw/_COMPLETE", ""),
]


def parse(text):
    csv.field_size_limit(10**7)
    return list(csv.reader(io.StringIO(text or "", newline="")))


def run_preflight(file):
    """Return a file's table name, first failed check, data row count and header column names."""
    table = next((part for part in file.object_key.split("/") if part in TABLES), None)
    precheck_failures = {
        "recognised_table": table is None,
        "file_extension": not file.object_key.lower().endswith(".csv"),
        "object_readable": file.file_text is None,
        "readable_header": file.file_text == "",
    }
    if any(precheck_failures.values()):
        return (
            table,
            next(check for check, failed in precheck_failures.items() if failed),
            None,
            None,
        )
    header, *records = parse(file.file_text)
    column_names = {name.strip() for name in header}
    failed_check = None
    if set(TABLES[table].required) - column_names:
        failed_check = "required_columns"
    elif len(records) < 10 and len(file.file_text.encode()) < 1_000_000:
        failed_check = "minimum_rows"
    return table, failed_check, len(records), column_names


def hash_column_names(names):
    return hashlib.sha256("|".join(sorted(names)).encode()).hexdigest()[:12]


@pytest.fixture(scope="module")
def data_dir(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("deliveries")
    timestamp = datetime(2026, 1, 1)
    edge_case_rows = {
        "landed_files": [
            (-i, -i, -1, key, timestamp, text)
            for i, (key, text) in enumerate(EDGE_CASE_FILES, 1)
        ],
        "arrival_notices": [
            (-i, -i, key, timestamp) for i, (key, _) in enumerate(EDGE_CASE_FILES, 1)
        ]
        * 2,
    }
    for name, rows in edge_case_rows.items():
        sample_df = read_table(spark, medium_dir, name)
        sample_df.union(create_local_df(spark, rows, sample_df.schema)).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def files(spark, data_dir):
    return read_table(spark, data_dir, "landed_files").collect()


def test_file_preflight(spark, data_dir, files):
    expected = []
    for file in files:
        table, failed_check, n_rows, column_names = run_preflight(file)
        schema_summary = (None, None, None)
        if column_names is not None:
            required = set(TABLES[table].required)
            schema_summary = (
                hash_column_names(column_names),
                sorted(required - column_names),
                sorted(column_names - required),
            )
        expected.append(
            (
                file.file_id,
                table,
                "FAIL" if failed_check else "PASS",
                failed_check,
                n_rows,
                *schema_summary,
            )
        )
    assert len({row[3] for row in expected}) == 7
    assert_same_rows(queries.file_preflight(spark, data_dir).collect(), expected)


def test_batch_preflight(spark, data_dir, files):
    preflight_by_file = {
        (file.delivery_id, file.object_key): run_preflight(file) for file in files
    }
    expected = []
    notices_df = read_table(spark, data_dir, "arrival_notices")
    for delivery_id, key in set(
        notices_df.select("delivery_id", "object_key").collect()
    ):
        is_marker = key.split("/")[-1] in ("_COMPLETE", "_SUCCESS")
        keys = (
            sorted(f"raw/{table}/{table}.csv" for table in TABLES)
            if is_marker
            else [key]
        )
        results = {
            k: preflight_by_file.get((delivery_id, k), (None, "absent", None, None))
            for k in keys
        }
        failed_keys = [k for k, result in results.items() if result[1]]
        has_schema_drift = any(
            names and names - set(TABLES[table].required)
            for table, _, _, names in results.values()
        )
        expected.append(
            (
                delivery_id,
                key,
                is_marker,
                len(keys),
                failed_keys,
                "FAIL" if failed_keys else "PASS",
                ["no_unexpected_columns"] * has_schema_drift,
            )
        )
    assert_same_rows(queries.batch_preflight(spark, data_dir).collect(), expected)
