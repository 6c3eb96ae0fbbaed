"""End-to-end pipeline tests on the smallest sample registry: persisted outputs, halting and resuming."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pytest import approx

from cohortmill import Study, cli
from cohortmill.sources.lake import Lake, read_csv_extract, write_csv_extract
from cohortmill.sources.parquet import read_extract

STUDY = Study()


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_extract(spark, small_dir)


def read_json(path):
    return json.loads(Path(path).read_text())


def test_cli_halts_at_ingest_on_missing_column(spark, raw, tmp_path, capsys):
    write_csv_extract(
        raw.with_tables(injections=raw["injections"].drop("eye")), f"{tmp_path}/raw"
    )
    assert cli.main(["run", "--root", str(tmp_path)]) == cli.EXIT_HALTED
    summary = json.loads(capsys.readouterr().out)
    assert (summary["outcome"], summary["gate"]) == (
        "structural_failure",
        None,
    ) and summary["raw_rows"] > 0


def test_plain_csv_ingest_preserves_row_order_across_partitions(
    spark, raw, tmp_path, configure, capsys
):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    for name, df in raw.tables.items():
        (tmp_path / name).mkdir()
        df.orderBy("row_seq").drop("row_seq").toPandas().to_csv(
            tmp_path / name / f"{name}.csv", index=False
        )
    assert (
        cli.main(
            [
                "run",
                "--root",
                f"{tmp_path}/lake",
                "--csv",
                str(tmp_path),
                "--stage",
                "ingest",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["raw_rows"] == sum(
        df.count() for df in raw.tables.values()
    )

    encounters_df = read_csv_extract(spark, str(tmp_path))["encounters"]
    expected = [
        tuple(value or "" for value in row[1:])
        for row in sorted(raw["encounters"].collect())
    ]
    assert encounters_df.rdd.getNumPartitions() > 4
    assert [row[1:] for row in sorted(encounters_df.collect())] == expected
