"""Track the status of each delivery from "object created" notices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    greatest,
    size,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cohortmill.operators.intake import COMPLETION_KEY, TABLE_KEYS
from cohortmill.runtime import materialize
from cohortmill.sources.keyed import KeyedTable
from cohortmill.streaming.feeds import start_foreach_batch, state_off_heap


def delivery_status(notices: DataFrame) -> DataFrame:
    """Aggregate a static or streaming DataFrame of notices into one status row per delivery.

    A delivery is `waiting` until its completion marker arrives, `incomplete` while any table has no notice,
    `marked_early` if a table's first notice was sent after the marker, and otherwise `complete`. Notices are ordered
    only by `sent_at`, so late arrival and duplicates do not affect the result. Streaming state holds two counts and six
    timestamps per delivery and, since a duplicate may arrive at any time, at least two entries per notice ever seen.
    """
    object_key = col("object_key")
    first_sent_aggs = [
        F.min(when(object_key == path, col("sent_at"))).alias(table)
        for table, path in TABLE_KEYS.items()
    ]
    # Streams deduplicate only after the shuffle. Deduplicate per source partition first to limit skew from hot keys.
    partition_deduped_df = notices.withColumn(
        "source", spark_partition_id()
    ).dropDuplicates(["notice_id", "source"])
    deliveries = (
        partition_deduped_df.dropDuplicates(["notice_id"])
        .groupBy("delivery_id")
        .agg(
            count("*").alias("n_notices"),
            count_if(object_key == COMPLETION_KEY).alias("n_markers"),
            F.min(when(object_key == COMPLETION_KEY, col("sent_at"))).alias(
                "marked_at"
            ),
            *first_sent_aggs,
        )
    )
    missing_tables = array_compact(
        array(*[when(col(table).isNull(), table) for table in sorted(TABLE_KEYS)])
    )
    status = (
        when(col("n_markers") == 0, "waiting")
        .when(size(missing_tables) > 0, "incomplete")
        .when(greatest(*TABLE_KEYS) > col("marked_at"), "marked_early")
        .otherwise("complete")
    )
    return deliveries.select(
        "delivery_id",
        "n_notices",
        "n_markers",
        missing_tables.alias("missing_tables"),
        status.alias("status"),
    )


@dataclass(frozen=True)
class DeliveryTracker:
    """Maintains `delivery_status` in a stored table, upserting only the deliveries that changed in each micro-batch."""

    spark: SparkSession
    root: str

    @property
    def statuses(self) -> KeyedTable:
        """The status table. Every update increases a delivery's `n_notices`, so the highest count is the latest row."""
        return KeyedTable(
            self.spark, f"{self.root}/statuses", ["delivery_id"], desc("n_notices")
        )

    def start(
        self, notices: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with state_off_heap(self.spark):
            return start_foreach_batch(
                delivery_status(notices),
                self._store,
                self.root,
                trigger_interval,
                "update",
            )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert changed statuses. A replayed batch is not rewritten, but must be evaluated to update the state."""
        self.statuses.upsert(materialize(updates_df), batch_id)
