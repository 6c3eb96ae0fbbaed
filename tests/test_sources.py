"""Storage round-trip tests. The edge-case values are synthetic."""

from __future__ import annotations

import csv
import io
import random
from functools import partial

import pytest
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id

from cohortmill.runtime import create_local_df
from cohortmill.sources import files
from cohortmill.sources.csv_tables import read_raw_csv, read_typed_csv, write_csv
from cohortmill.sources.keyed import KeyedTable
from cohortmill.sources.parquet import read_by_site, write_by_site
from cohortmill.sources.versions import VersionedFolder
from tests.support import assert_same_rows

EDGE_CASE_SITE_IDS = [
    "",
    "007",
    "7",
    "a/b=c",
    "50%",
    "%41",
    " pad ",
    "{x}*",
    "Zürich 視力",
    "note " * 1000,
    "~x",
    "__HIVE_DEFAULT_PARTITION__",
]


def test_csv_round_trip_preserves_raw_values(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        "nan",
        "NULL",
        '""',
        "#x",
        "\\",
        "\ufeff",
        "a\r\nb",
        "x" * 20_000,
    ]
    values += [
        "".join(random.Random(seed).choices('a ,"\n\r\t\\é', k=seed % 7))
        for seed in range(500)
    ]
    rows = list(zip(range(0, 10**6, 7), values, reversed(values)))
    write_csv(
        create_local_df(spark, rows, "row_seq bigint, a string, `b.c` string"),
        f"{tmp_path}/t",
    )
    assert sorted(read_raw_csv(spark, f"{tmp_path}/t").collect()) == [
        (row_seq, a or "", b or "") for row_seq, a, b in rows
    ]


@pytest.mark.parametrize("parallel", [True, False])
def test_files_without_row_seq_preserve_row_order_across_splits(
    spark, tmp_path, configure, parallel
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.files.openCostInBytes", "1")
    for name, numbers in {
        "a é 100%.csv": range(1500),
        "b.CSV": range(1500, 1510),
        "c+d.csv": range(1510, 2500),
    }.items():
        (tmp_path / name).write_bytes(
            b" n \r\n" + b"".join(b"%d\r\n" % number for number in numbers)
        )
    (tmp_path / "readme.txt").write_text("not data")
    rows = sorted(read_raw_csv(spark, str(tmp_path), parallel=parallel).collect())
    assert [int(row.n) for row in rows] == list(range(2500)) and len(
        {row.row_seq for row in rows}
    ) == 2500


@pytest.mark.parametrize(
    ("quoting", "line_end"), [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
)
def test_single_multiline_csv_is_read_in_parallel(
    spark, tmp_path, configure, quoting, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    rows = [
        [str(n), *("".join(rng.choices('aé ,"\n\r', k=rng.randrange(9))) for _ in "ab")]
        for n in range(1500)
    ]
    rows[400][1], rows[900][2] = "a note of many lines\n" * 200, '1,"2",3\n\n' * 300
    buffer = io.StringIO(newline="")
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [["n", "a", "b"], *rows]
    )
    (tmp_path / "table.csv").write_bytes(
        f'{buffer.getvalue()}{line_end}1500,5" tall,"last\nline"'.encode()
    )

    df = read_raw_csv(spark, str(tmp_path))
    assert df.select(spark_partition_id()).distinct().count() > 4
    assert [list(row[1:]) for row in sorted(df.collect())] == [
        *rows,
        ["1500", '5" tall', "last\nline"],
    ]
    assert df.select("row_seq").distinct().count() == 1501


def test_files_from_different_sites_are_unioned_by_column_name(spark, tmp_path):
    file_contents = {
        "1 [é].csv": "a,b\n1,2\n",
        "2%20.csv": '\nb, a ,lot\n"4\n",3,L\n',
        "3.csv": "a,b\n5,6\n",
        "4.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    df = read_raw_csv(spark, str(tmp_path)).orderBy("row_seq").select("a", "b", "lot")
    assert df.collect() == [("1", "2", ""), ("3", "4\n", "L"), ("5", "6", "")]
    assert read_raw_csv(spark, str(tmp_path), required=["a", "lot"]).columns == [
        "row_seq",
        "a",
        "b",
    ]


def test_part_files_with_mismatched_column_order_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("row_seq,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,row_seq\n2,1\n")
    for read in (
        partial(read_raw_csv, spark),
        partial(read_typed_csv, spark, schema="row_seq int, b int"),
    ):
        with pytest.raises(Exception, match="header does not conform"):
            read(str(tmp_path)).collect()


def test_partitioned_round_trip_preserves_edge_case_site_ids(spark, tmp_path):
    rows = [(site, i) for i, site in enumerate(EDGE_CASE_SITE_IDS)]
    write_by_site(
        create_local_df(spark, rows, "site_id string, n int"), f"{tmp_path}/t"
    )
    assert_same_rows(
        read_by_site(spark, f"{tmp_path}/t").select("site_id", "n").collect(), rows
    )
    for site, i in rows:
        site_df = read_by_site(spark, f"{tmp_path}/t", site)
        assert site_df.collect() == [(i, site)] and len(site_df.inputFiles()) == 1
    assert read_by_site(spark, f"{tmp_path}/t", "nowhere").count() == 0


def test_numeric_site_ids_remain_strings_and_schemas_merge_by_name(spark, tmp_path):
    write_by_site(
        create_local_df(spark, [("01", 1)], "site_id string, a int"), f"{tmp_path}/t"
    )
    write_by_site(
        create_local_df(spark, [("x", "2", 2)], "b string, site_id string, a int"),
        f"{tmp_path}/t",
        append=True,
        rebalance=False,
    )
    merged_df = read_by_site(spark, f"{tmp_path}/t").select("site_id", "a", "b")
    assert sorted(merged_df.collect()) == [("01", 1, None), ("2", 2, "x")]


def test_empty_table_preserves_schema_and_missing_table_raises(spark, tmp_path):
    write_by_site(create_local_df(spark, [], "a date, site_id string"), f"{tmp_path}/t")
    assert read_by_site(spark, f"{tmp_path}/t").dtypes == [
        ("a", "date"),
        ("site_id", "string"),
    ]
    with pytest.raises(FileNotFoundError):
        read_by_site(spark, f"{tmp_path}/absent")


def test_latest_ignores_uncommitted_versions(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.latest()
    with versions.new_version() as committed_dir:
        files.write_text(spark, f"{committed_dir}/data", "whole")
    with pytest.raises(OSError), versions.new_version() as uncommitted_dir:
        files.write_text(spark, f"{uncommitted_dir}/data", "half")
        raise OSError("the job is stopped here")
    assert (
        versions.latest() == committed_dir and versions.has(1) and not versions.has(2)
    )


def test_compaction_preserves_upsert_results(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], by_site=True, max_parts=2)
    for batch in (
        [(5, "a", "S1")],
        [(9, "b", "S1")],
        [(2, "a", "S2")],
        [(5, "a", "S1"), (8, "b", "")],
    ):
        table.upsert(
            create_local_df(spark, batch, "row_seq int, k string, site_id string")
        )
    assert sorted(table.read().collect()) == [(2, "a", "S2"), (8, "b", "")]
    table.compact()
    assert sorted(table.read().collect()) == [(2, "a", "S2"), (8, "b", "")]
    assert len(table.read().inputFiles()) == 2


def test_small_batches_neither_rewrite_nor_shuffle_a_large_table(
    spark, tmp_path, configure
):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_parts=3)
    table.upsert(
        spark.range(50_000).selectExpr("id AS row_seq", "md5(string(id)) AS k"),
        batch_id=0,
    )
    base_files = set(table.read().inputFiles())
    for batch_id in (1, 2, 3, 3, 4, 5, 5):
        table.upsert(
            spark.range(batch_id, batch_id + 1).selectExpr(
                "-id AS row_seq", "md5(string(id)) AS k"
            ),
            batch_id,
        )

    assert base_files < set(table.read().inputFiles())
    assert spark.read.parquet(f"{tmp_path}/*batch*").count() == 50_005
    assert tuple(
        table.read().agg(count("*"), count_if(col("row_seq") < 0)).first()
    ) == (50_000, 5)
    configure("spark.sql.adaptive.enabled", "false")
    assert (
        "SortMergeJoin"
        not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_arrays_are_written_to_csv_as_json(spark, tmp_path):
    write_csv(
        spark.range(1).select(lit(["a", 'b"']).alias("examples")), f"{tmp_path}/t"
    )
    assert (
        read_typed_csv(spark, f"{tmp_path}/t", "examples string").first()[0]
        == '["a","b\\""]'
    )


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_unsafe_folder_names_are_rejected(name):
    with pytest.raises(ValueError):
        files.validate_folder_name(name)
