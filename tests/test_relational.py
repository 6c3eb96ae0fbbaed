"""Test that the skew-aware operators return exactly the same results as their standard Spark equivalents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    lag,
    lit,
    rank,
    spark_partition_id,
    xxhash64,
)
from cohortmill.operators.relational import (
    first_values_per_key,
    deduplicate,
    skew_aware_join,
    with_lag,
    with_exclusive_running_total,
)
from cohortmill.runtime import create_local_df
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a sixth have key 1."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE id % 5000 END AS key"
    )
    return spark.range(0, 1_200_000, numPartitions=4).selectExpr(
        "id AS row_seq", key_expr
    )


@pytest.fixture(scope="module")
def facts(spark):
    return spark.range(0, 5000, 2).selectExpr("id AS key", "id * 7 AS fact")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(crowded, facts, without_broadcasts, how):
    def compute_digest(df):
        return df.columns, df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()

    assert compute_digest(
        skew_aware_join(crowded, facts, ["key"], how)
    ) == compute_digest(crowded.join(facts, "key", how))


def test_skew_aware_join_spreads_hot_keys_across_partitions(
    crowded, facts, without_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    partition_sizes_df = (
        skew_aware_join(crowded, facts, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1_200_000 / 10


def test_underestimated_lookup_size_does_not_cause_skewed_shuffle(
    spark, crowded, configure, tmp_path
):
    spark.range(50_000).selectExpr(
        "id AS key", "repeat('x', 200) AS fact"
    ).write.parquet(f"{tmp_path}/facts")
    configure("spark.sql.autoBroadcastJoinThreshold", "2MB")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = skew_aware_join(
        crowded, spark.read.parquet(f"{tmp_path}/facts").distinct(), ["key"]
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count("fact").alias("n")
    )
    assert partition_sizes_df.agg(F.max("n")).first()[0] < 1_200_000 / 3


def test_deduplication_keeps_entire_first_or_last_row_including_nulls(spark):
    df = create_local_df(
        spark,
        [(2, "a", "x", None), (1, "a", None, 5), (3, "", "y", 6)],
        "row_seq int, k string, `v.1` string, w int",
    )
    assert_same_rows(
        deduplicate(df, ["k"]).collect(), [(1, "a", None, 5), (3, "", "y", 6)]
    )
    assert_same_rows(
        deduplicate(df, ["k"], desc("row_seq")).collect(),
        [(2, "a", "x", None), (3, "", "y", 6)],
    )
    assert_same_rows(
        first_values_per_key(df, ["k"], ["w"]).collect(), [("a", 5), ("", 6)]
    )


@pytest.mark.parametrize("n_ranges", ["1", "8", "40"])
def test_with_lag_matches_window_lag(spark, configure, n_ranges):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", n_ranges)
    df = spark.range(60).selectExpr("id", "pmod(hash(id), 3) AS key")
    actual_df = with_lag(df, "previous", col("id"), ["key"], ["id"])
    expected_df = df.withColumn(
        "previous", lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_exclusive_running_total_matches_window_rank_across_range_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(500).selectExpr("id", "pmod(hash(id), 40) AS size")
    actual_df, total = with_exclusive_running_total(df, "before", lit(2), ["size"])
    assert total == 1000
    assert_same_rows(
        actual_df.collect(),
        df.select("*", 2 * (rank().over(Window.orderBy("size")) - 1)).collect(),
    )
