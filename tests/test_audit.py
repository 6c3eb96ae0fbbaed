"""Test the audit table with synthetic manifests, including deliberately malformed ones."""

from __future__ import annotations

import json
from datetime import datetime

from cohortmill.operators import audit
from cohortmill.plans.audit_table import AuditTable
from cohortmill.runtime import create_local_df
from tests.support import collect_by_key


def make_manifest(*stages):
    return json.dumps(
        {
            "study": {"id": "s", "version": "v1"},
            "pins": None,
            "stages": stages,
            "finished_utc": "later",
        }
    )


VALID_MANIFEST = make_manifest({"stage": "cohort", "n": 1})
MALFORMED_MANIFESTS = [
    None,
    "",
    VALID_MANIFEST[:-5],
    f"[{VALID_MANIFEST}]",
    f"{VALID_MANIFEST} x",
    f"{VALID_MANIFEST},{VALID_MANIFEST}",
    '{"stages": {}}',
    "{}",
    "{'stages': []}",
]
INGEST = {
    "stage": "ingest",
    "status": "PASS",
    "tables": {"x": 2, "y": 3},
    "fingerprints": {"y": "1", "x": "2"},
}
TRANSFORM = {"stage": "transform", "row_counts": {"x": {"in": 2, "out": 1}}}
ROWS = [
    (9, "a", 1, make_manifest(INGEST)),
    (8, "a", 1, make_manifest(TRANSFORM, {"stage": "ingest"}, {"n": 5}, None)),
    (7, "a", 1, make_manifest({"stage": "analyze", "n": 1, "cox_hr": 9.0})),
    (
        1,
        "a",
        2,
        make_manifest(
            {"stage": "analyze", "n": 2, "cox_hr": 8.0},
            {"stage": "analyze", "n": 3, "adjusted_or": 2},
        ),
    ),
    (2, "b", 2, make_manifest({"stage": "validate", "gate": "FAIL", "status": "PASS"})),
    *[
        (100 + i, "broken", 3, manifest_json)
        for i, manifest_json in enumerate(MALFORMED_MANIFESTS)
    ],
]


def test_out_of_order_and_repeated_loads_keep_latest_record_per_stage(spark, tmp_path):
    table = AuditTable(spark, str(tmp_path))
    for batch in (ROWS[3:], ROWS[:3], ROWS[1:]):
        rows = [
            (manifest_id, run_id, datetime(2026, 1, day), manifest_json)
            for manifest_id, run_id, day, manifest_json in batch
        ]
        table.load(
            create_local_df(
                spark,
                rows,
                "manifest_id bigint, run_id string, written_at timestamp_ntz, manifest_json string",
            )
        )

    records = collect_by_key(table.records.read(), "run_id", "stage")
    assert {
        key: (row.manifest_id, row.status, row.n_rows, row.fingerprints)
        for key, row in records.items()
    } == {
        ("a", "ingest"): (9, "PASS", 5, ["x=2", "y=1"]),
        ("a", "transform"): (8, None, 1, None),
        ("a", "analyze"): (1, None, 3, None),
        ("b", "validate"): (2, "FAIL", None, None),
    }
    assert [
        row.manifest_json for row in sorted(table.quarantine.read().collect())
    ] == MALFORMED_MANIFESTS
    assert audit.latest_runs(table.records.read()).collect() == [
        ("s", "v1", 2, 1, "b", "a", 3, 2.0, None)
    ]
