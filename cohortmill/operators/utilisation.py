"""Healthcare utilisation: visit and treatment frequency by patient and site.

Encounters are heavily skewed towards placeholder patient ids. Every operator here therefore pre-aggregates by patient
and day, which each task does map-side, before grouping or joining by patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    explode,
    lag,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_divide,
    when,
)

from cohortmill.operators import temporal
from cohortmill.operators.standardize import standardize
from cohortmill.study import CohortDefinition, Standards

# A theta sketch retains 2^14 hashes. It is exact up to that many patients and has a standard error of 0.8% above that.
_SKETCH_LOG_SIZE = 14


def site_practice_profile(encounters: DataFrame) -> DataFrame:
    """Compute each site's encounter volume and the mean and exact median days between a patient's consecutive visits.

    The median is computed from a histogram of gap lengths, whose size is bounded by the number of calendar days.
    """
    patient_window = Window.partitionBy("site_id", "patient_id").orderBy(
        "encounter_date"
    )
    visits = _visit_days(encounters, "site_id", "patient_id").withColumns(
        {
            "gap": datediff(
                "encounter_date", lag("encounter_date").over(patient_window)
            ),
            "rows_so_far": F.sum("n_rows").over(patient_window),
        }
    )
    histogram = visits.groupBy("site_id", "gap").agg(
        count_if(col("gap").isNull()).alias("n_first_visits"),
        count("gap").alias("n_gaps"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_inpatient").alias("n_inpatient"),
        F.max("rows_so_far").alias("max_per_patient"),
    )
    gap_window = Window.partitionBy("site_id").orderBy("gap")
    site_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumn(
        "lead", 2 * F.sum("n_gaps").over(gap_window) - F.sum("n_gaps").over(site_window)
    )
    lower_median = F.min(when(col("lead") >= 0, col("gap")))
    upper_median = F.min(when(col("lead") > 0, col("gap")))
    return ranked.groupBy("site_id").agg(
        F.sum("n_rows").alias("n_encounters"),
        F.sum("n_first_visits").alias("n_patients"),
        F.sum("n_inpatient").alias("n_inpatient"),
        F.max("max_per_patient").alias("max_per_patient"),
        F.sum("n_gaps").alias("n_gaps"),
        try_divide(F.sum(col("gap") * col("n_gaps")), F.sum("n_gaps")).alias(
            "mean_gap_days"
        ),
        ((lower_median + upper_median) / 2).alias("median_gap_days"),
    )


def visits_around_index(
    initiators: DataFrame, encounters: DataFrame, definition: CohortDefinition
) -> DataFrame:
    """Return each initiator's encounter counts in the washout period and first year, and first and last visit days."""

    def sum_in_range(count_col: str, days: temporal.DayRange) -> Column:
        return F.sum(when(temporal.in_day_range(days), col(count_col)).otherwise(0))

    anchors = initiators.select("patient_id", "index_date")
    timeline = temporal.join_events_in_window(
        anchors, _visit_days(encounters, "patient_id"), ["patient_id"], "encounter_date"
    )
    return temporal.aggregate_timeline(
        timeline,
        ["patient_id"],
        anchors.columns,
        visits_before=sum_in_range("n_rows", (-definition.washout_days, -1)),
        visits_yr1=sum_in_range("n_rows", (0, definition.followup_days)),
        inpatient_yr1=sum_in_range("n_inpatient", (0, definition.followup_days)),
        first_visit_day=F.min("day"),
        last_visit_day=F.max("day"),
    )


def approx_active_patients(
    raw_encounters: DataFrame, standards: Standards
) -> DataFrame:
    """Estimate distinct patient counts per site and month, and per site over all time (`period` is 'all').

    The table is scanned once: the all-time estimate merges the monthly sketches. A theta sketch depends only on the
    set of ids, so neither duplicates nor partitioning affect the estimate.
    """
    encounters = standardize(raw_encounters, "encounters", standards)
    monthly_sketches = (
        encounters.filter(col("encounter_date").isNotNull() & (col("patient_id") != ""))
        .groupBy("site_id", trunc("encounter_date", "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("patient_id", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("site_id", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LOG_SIZE)).alias(
                "approx_patients"
            ),
        )
    )


def injections_by_site(injections: DataFrame) -> DataFrame:
    """Return each site's injection count, distinct patient count, date range and number of rows with a lot number."""
    has_lot = (
        col("lot_number") != "" if "lot_number" in injections.columns else lit(False)
    )
    return injections.groupBy("site_id").agg(
        count("*").alias("n_rows"),
        count_distinct("patient_id").alias("n_patients"),
        F.min("injection_date").alias("first_date"),
        F.max("injection_date").alias("last_date"),
        count_if(has_lot).alias("n_with_lot"),
    )


def _visit_days(encounters: DataFrame, *keys: str) -> DataFrame:
    return encounters.groupBy(*keys, "encounter_date").agg(
        count("*").alias("n_rows"),
        count_if(col("encounter_type") == "inpatient").alias("n_inpatient"),
    )
