"""General-purpose DataFrame operators that are robust to key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cohortmill.extract import ROW_SEQ
from cohortmill.functions import draws
from cohortmill.runtime import get_broadcast_threshold, estimated_bytes, materialize

# Size estimates come from compressed files, so they are scaled by this factor before the broadcast threshold check.
COMPRESSION_MARGIN = 4
# Target number of rows per salt bucket of a skewed join key. Row counts per key are estimated from a sample.
ROWS_PER_SALT_BUCKET = 20_000
SKEW_SAMPLE_FRACTION = 0.005
MAX_SALT_BUCKETS = 8192
# Only the N most frequent keys are salted, which bounds the size of the broadcast key list. Any other key holds less
# than 1/N of the table and is joined without salting.
MAX_SALTED_KEYS = 20_000
# A shuffle hash join takes half the time of a sort-merge join but cannot spill, so it is only used up to this many
# bytes of lookup data per task.
MAX_HASHED_BYTES = 16 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `value` once per row no matter how many filters reference the column.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot do that with the
    output of a generator, while predicate pushdown still works for all other columns.
    """
    return rows.withColumn(name, explode(array(value)))


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold, so that a shuffle is cheap."""
    return estimated_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def repartition_if_small(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition a small input across all cores. A few MB of compressed text is one split but seconds of parsing."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, row_id)
        if is_small(rows)
        else rows
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key sorted by `order_by`, with a 1-based row number in `rank_col`.

    Spark applies the rank limit both before and after the shuffle (WindowGroupLimit), so each task shuffles at most
    `n` rows per key, however many duplicates it read. Partitioning by the key's hash first lets the sorts compare a
    single number; otherwise ids with the same eight-character prefix would have to be compared in full.
    """
    key_window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(order_by)
    return rows.withColumn(rank_col, row_number().over(key_window)).filter(
        col(rank_col) <= n
    )


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str = ROW_SEQ
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row when sorted by `order_by`."""
    return top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def first_values_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the row with the lowest `row_seq` for each key.

    Unlike `deduplicate`, this leaves the result partitioned by `keys`, ready for a join on them, and needs no sort
    if the columns are numeric.
    """
    return rows.groupBy(*keys).agg(
        *[min_by(name, ROW_SEQ).alias(name) for name in columns]
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: str = ROW_SEQ,
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to `lookup`, which has one row per key.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. If `lookup` is small enough, it is broadcast and `rows` is
    not shuffled. Otherwise, each skewed key is salted by `row_id` and its lookup row is replicated to every salt
    bucket. The estimated key frequencies only affect partitioning; they cannot change the result.
    """
    spark = rows.sparkSession
    keys = list(keys)
    lookup_bytes = estimated_bytes(lookup)
    if lookup_bytes * COMPRESSION_MARGIN <= get_broadcast_threshold(spark):
        # Without the hint, adaptive query execution may fall back to an unsalted shuffle join.
        return rows.join(broadcast(lookup), keys, how)
    skewed_keys = broadcast(_find_skewed_keys(rows, keys, row_id))
    n_buckets = coalesce("_lanes", lit(1))
    salted = rows.join(skewed_keys, keys, "left").withColumn(
        "_lane", pmod(F.hash(row_id), n_buckets)
    )
    replicated = lookup.join(skewed_keys, keys, "left").withColumn(
        "_lane", explode(sequence(lit(0), n_buckets - 1))
    )
    if lookup_bytes <= MAX_HASHED_BYTES * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        replicated = replicated.hint("shuffle_hash")
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def _find_skewed_keys(rows: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """Return the skewed keys and the number of salt buckets for each.

    Both sides of the join must see the same list, so sampling is deterministic and ties are broken by key.
    """
    n_buckets = least(
        ceil(count("*") / (SKEW_SAMPLE_FRACTION * ROWS_PER_SALT_BUCKET)),
        lit(MAX_SALT_BUCKETS),
    ).cast("int")
    return (
        rows.filter(draws.uniform(0, "key sizes", row_id) < SKEW_SAMPLE_FRACTION)
        .groupBy(*keys)
        .agg(n_buckets.alias("_lanes"))
        .filter(col("_lanes") > 1)
        .orderBy(desc("_lanes"), *keys)
        .limit(MAX_SALTED_KEYS)
    )


def with_lag(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a column holding `value` from the previous row with the same key. `value` must never be null.

    A plain `lag` would send all rows of a key to one task. Here most rows get their lag within a range partition,
    and only the first and last rows of each range are then windowed by key alone.
    """
    range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    lagged = _with_range_partition_id(rows, [*keys, *order_by]).withColumns(
        {
            name: lag(value).over(range_window),
            "_followed": lead(lit(True)).over(range_window),
        }
    )
    is_interior = col(name).isNotNull() & col("_followed").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_range"))
    ).orderBy(*order_by)
    return lagged.withColumn(
        name, coalesce(name, lag(value).over(boundary_window))
    ).drop("_range", "_followed")


def with_exclusive_running_total(
    rows: DataFrame, name: str, weight: Column, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add the sum of `weight` over rows that sort strictly earlier by `order_by`, and also return the grand total.

    An unpartitioned window would run in a single task. Instead, each range partition computes its own running total,
    offset by the totals of the preceding partitions.
    """
    partitioned = _with_range_partition_id(rows, order_by)
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = np.cumsum(
        [
            0,
            *(
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
        ]
    )
    running_total = F.sum(weight).over(Window.partitionBy("_range").orderBy(*order_by))
    tied_total = F.sum(weight).over(Window.partitionBy("_range", *order_by))
    exclusive_total = get(lit(offsets), "_range") + running_total - tied_total
    return partitioned.withColumn(name, exclusive_total).drop("_range"), sum(
        totals.values()
    )


def _with_range_partition_id(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` into roughly equal partitions and add the partition id as `_range`.

    Spark scans the rows an extra time to sample the boundaries, which may change on recomputation, so the result is
    checkpointed.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
