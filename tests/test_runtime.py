from __future__ import annotations

import threading
from types import SimpleNamespace

import pytest

from cohortmill.runtime import (
    caching,
    run_concurrently,
    materialize,
    new_workspace,
    get_shared_dir,
    materialize_as_parquet,
    storing,
)
from cohortmill.sources import files


def make_stub_session(master, conf):
    """Return a SparkSession stub, since tests cannot start a cluster."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_workspace_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert new_workspace(cluster_session, "study").startswith("hdfs:///scratch/study-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_materialized_dataframe_is_readable_after_source_is_deleted(spark, tmp_path):
    source_path = tmp_path / "lines.txt"
    source_path.write_text("a\nb\n")
    df = materialize(spark.read.text(str(source_path)))
    source_path.unlink()
    assert df.count() == 2


def test_storing_context_deletes_only_its_own_tables_on_exit(spark):
    retained_df = materialize_as_parquet(spark.range(3), "kept")
    with storing() as store_temp_table:
        temp_df = store_temp_table(spark.range(5), "passing")
        assert temp_df.count() == 5
    assert not files.exists(spark, temp_df.inputFiles()[0]) and retained_df.count() == 3


def test_cached_dataframes_are_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), caching() as cache:
        assert cache(df).storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        run_concurrently(
            spark,
            fail,
            lambda: results.append(failure_event.wait() and spark.range(3).count()),
        )
    assert results == [3]
