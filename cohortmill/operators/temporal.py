"""Range and as-of joins between anchors, such as treatment starts, and dated events.

`join_events_in_window` builds a timeline of each anchor's events with a `day` offset, and `aggregate_timeline`
reduces it to one row per anchor using any number of the aggregates below. A baseline, a follow-up and a first
threshold crossing therefore share one join, and since every step is keyed by patient, only the events are shuffled.

Events should be deduplicated per day upstream. A timeline's size is then bounded by the number of calendar days,
regardless of duplicate rows or how many patients a site recorded under one placeholder id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, struct, when

DayRange = tuple[int, int]


def join_by_patient(
    left: DataFrame, right: DataFrame, on: Sequence[str] | Sequence[Column], how: str
) -> DataFrame:
    """Sort-merge join two tables keyed by patient, leaving the result partitioned and sorted for the next step."""
    return left.join(right.hint("merge"), list(on), how)


def join_events_in_window(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_date_col: str,
    days: DayRange | None = None,
    anchor_date_col: str = "index_date",
    how: str = "left",
    unit: Sequence[str] = (),
) -> DataFrame:
    """Join each anchor to its events in the range `days`, and add `day`, the event's offset from the anchor.

    `unit` lists the columns that distinguish the few anchors sharing a key, such as a patient's two eyes. Events of
    another unit get a null `day`, so every aggregate ignores them; adding `unit` to the join keys would shuffle both
    sides again.
    """
    event_aliases = {name: f"_event_{name}" for name in (*keys, *unit)}
    matches = {name: col(name) == col(alias) for name, alias in event_aliases.items()}
    day_offset = datediff(event_date_col, anchor_date_col)
    join_conditions = [matches[name] for name in keys]
    if days is not None:
        join_conditions.append(day_offset.between(*days))
    for name in unit:
        day_offset = when(matches[name], day_offset)
    joined = join_by_patient(
        anchors, events.withColumnsRenamed(event_aliases), join_conditions, how
    )
    return joined.withColumn("day", day_offset).drop(*event_aliases.values())


def aggregate_timeline(
    timeline: DataFrame,
    keys: Sequence[str],
    passthrough_cols: Sequence[str],
    **aggs: Column,
) -> DataFrame:
    """Return one row per key with the named aggregates, plus `passthrough_cols`, which must be constant per key."""
    passthrough_aggs = [
        expr(f"any_value({name}) AS {name}")
        for name in passthrough_cols
        if name not in keys
    ]
    return timeline.groupBy(*keys).agg(
        *passthrough_aggs, *[agg.alias(name) for name, agg in aggs.items()]
    )


def in_day_range(days: DayRange) -> Column:
    """Return whether the event's `day` falls within the inclusive range."""
    return col("day").between(*days)


def nearest_event(target_day: int, days: DayRange, *columns: str) -> Column:
    """Aggregate function: return a struct of `day` and `columns` for the in-range event nearest to `target_day`.

    Ties are broken by the earlier day, then by `columns` in ascending order, so the result is independent of row order.
    """
    distance = F.abs(col("day") - target_day).alias("distance")
    return F.min(when(in_day_range(days), struct(distance, "day", *columns)))


def first_day(condition: Column) -> Column:
    """Aggregate function: return the first day on which `condition` is true."""
    return F.min(when(condition, col("day")))


def last_day(condition: Column) -> Column:
    """Aggregate function: return the last day on which `condition` is true."""
    return F.max(when(condition, col("day")))
