"""Mask source identifiers and true dates for analysts without changing any result.

All dates of a patient are shifted back by the same number of days, which preserves ages and intervals. Free text, such
as a note pasted into a coded field, is not altered and needs its own review before the data leave the registry.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    count,
    date_sub,
    datediff,
    least,
    lit,
    sha2,
    substring,
    xxhash64,
)

from cohortmill.extract import EVENT_TABLES, TABLES, Extract
from cohortmill.functions.text import quoted
from cohortmill.operators.relational import union_all
from cohortmill.runtime import map_concurrently

MAX_SHIFT_DAYS = 365
# Identifiers that are traceable to a source system and that no analysis needs.
DROPPED_COLUMNS = ("encounter_id", "lot_number")
# Number of pseudonymized rows that a task can sort in memory.
ROWS_PER_TASK = 1_000_000


def repartition_by_patient(curated: Extract, secret: str) -> Extract:
    """Range-partition each table by site, then patient, while the rows still have their short source ids.

    A pseudonym is 64 random hex digits and compresses only where it repeats, in both files and shuffles. Patients are
    partitioned by a keyed hash, so the file layout does not follow the source ids. A skewed patient's rows are split
    by date and record key.
    """
    patient_hash = xxhash64(sha2(lit(f"{secret}|place"), 256), "patient_id")

    def repartition_table(name: str) -> DataFrame:
        df, spec = curated[name], TABLES[name]
        n_partitions = max(
            df.count() // ROWS_PER_TASK + 1,
            curated.spark.sparkContext.defaultParallelism,
        )
        return df.repartitionByRange(
            n_partitions, "site_id", patient_hash, spec.date_column, F.hash(*spec.key)
        )

    return curated.with_tables(
        **map_concurrently(curated.spark, curated.tables, repartition_table)
    )


def pseudonymize(curated: Extract, secret: str) -> Extract:
    """Replace each patient id with a keyed digest, shift that patient's dates, and drop the other identifiers.

    The pseudonym and shift depend only on the id and the secret, so they are consistent across tables and runs without
    a join, and there is no mapping table to protect. The secret is part of the query plan: keep Spark's event logs
    private.
    """
    if not secret:
        raise ValueError("without a secret, anybody could compute the pseudonyms")

    def keyed_digest(label: str) -> Column:
        return sha2(concat(lit(f"{secret}|{label}|"), "patient_id"), 256)

    shift = (
        1
        + conv(substring(keyed_digest("shift"), 1, 8), 16, 10).cast("bigint")
        % MAX_SHIFT_DAYS
    ).cast("int")
    min_date = lit(date.min.isoformat()).cast("date")

    def pseudonymize_table(df: DataFrame) -> DataFrame:
        date_cols = {
            name: F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "date"
        }
        shifted = {
            name: date_sub(col, least(shift, datediff(col, min_date)))
            for name, col in date_cols.items()
        }
        return df.withColumns({"patient_id": keyed_digest("id"), **shifted}).drop(
            *DROPPED_COLUMNS
        )

    return curated.with_tables(
        **{name: pseudonymize_table(df) for name, df in curated.tables.items()}
    )


def patient_activity(curated: Extract) -> DataFrame:
    """Return every patient with `n_events` across all event tables and `last_event_date` (null if there are none)."""
    dfs = (
        curated[name].select("patient_id", F.col(TABLES[name].date_column).alias("day"))
        for name in EVENT_TABLES
    )
    agg_exprs = count("*").alias("n_events"), F.max("day").alias("last_event_date")
    activity_df = union_all(dfs).groupBy("patient_id").agg(*agg_exprs)
    return (
        curated["patients"]
        .join(activity_df, "patient_id", "left")
        .fillna(0, "n_events")
    )
