"""Build the new-user, active-comparator cohort.

Follow-up starts at the index date: the first study-drug injection on or after the first qualifying diagnosis. Each
curated table is read once and shuffled by patient once; all later joins, windows and aggregates reuse that
partitioning. Passing `unit=("eye",)` changes a step's unit of analysis from the patient to the treated eye.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from cohortmill.extract import Extract
from cohortmill.functions.codes import age_band
from cohortmill.functions.dates import age_in_years
from cohortmill.operators import temporal
from cohortmill.operators.relational import (
    skew_aware_join,
    with_exclusive_running_total,
)
from cohortmill.operators.temporal import in_day_range
from cohortmill.study import CohortDefinition

COHORT_TYPES = {
    "patient_id": "string",
    "site_id": "string",
    "index_date": "date",
    "treatment": "string",
    "age_at_index": "double",
    "sex": "string",
    "race": "string",
    "has_prior_use": "int",
    "baseline_logmar": "double",
    "followup_logmar": "double",
    "logmar_change": "double",
    "improved_12mo": "int",
    "injection_count_yr1": "bigint",
    "days_to_improve": "int",
    "time_to_event_days": "int",
    "event_observed": "int",
}
COHORT_COLUMNS = tuple(COHORT_TYPES)
STRATA_TYPES = {"site_volume_tertile": "string", "age_group": "string"}

# Laterality codes for the right and left eye. Other values cannot be assigned to a single eye.
EYES = ("OD", "OS")

MAX_BROADCAST_SITES = 10_000


def first_diagnoses(curated: Extract, definition: CohortDefinition) -> DataFrame:
    """Return `first_dme_date`, the earliest qualifying diagnosis date, for each patient ID that has one."""
    return (
        curated["diagnoses"]
        .filter(col("diagnosis_code").isin(*definition.qualifying_codes))
        .groupBy(*curated.patient_key)
        .agg(F.min("diagnosis_date").alias("first_dme_date"))
    )


def with_demographics(
    df: DataFrame, curated: Extract, all_patients: bool = False
) -> DataFrame:
    """Add birth date, sex, race and home site, dropping unknown patients. `all_patients` includes those not in `df`.

    This join is applied last to keep the upstream timelines narrow.
    """
    demographics_df = curated["patients"].select(
        *curated.patient_key, "birth_date", "sex", "race", "site_id"
    )
    return temporal.join_by_patient(
        demographics_df, df, curated.patient_key, "left" if all_patients else "inner"
    )


def exposure_events(curated: Extract, definition: CohortDefinition) -> DataFrame:
    """Return the study-drug injections."""
    is_study_drug = col("medication").isin(*definition.study_drugs)
    return (
        curated["injections"]
        .filter(is_study_drug)
        .select(*curated.patient_key, "medication", "injection_date", "eye")
    )


def treatment_history(
    curated: Extract,
    definition: CohortDefinition,
    unit: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Compute the index date, treatment arm and study-drug use for each diagnosed patient ever given a study drug.

    The arm is the drug given on the index date, with ties broken by name; later switches do not change it.
    `index_date` is null if all injections precede the diagnosis. `how="left"` also keeps untreated patients.
    """
    key = [*curated.patient_key, *unit]
    diagnosed_df = first_diagnoses(curated, definition)
    dose = struct(
        col("injection_date").alias("index_date"), col("medication").alias("treatment")
    )
    index_dose = F.min(when(col("injection_date") >= col("first_dme_date"), dose)).over(
        Window.partitionBy(*key)
    )
    timeline_df = (
        temporal.join_by_patient(
            diagnosed_df, exposure_events(curated, definition), curated.patient_key, how
        )
        .withColumn("start", index_dose)
        .select(
            "*", "start.*", datediff("injection_date", "start.index_date").alias("day")
        )
    )
    in_followup = in_day_range((1, definition.followup_days))
    is_other_drug = col("medication") != col("treatment")
    history_df = temporal.aggregate_timeline(
        timeline_df,
        key,
        ["first_dme_date", "index_date", "treatment"],
        ever_treated=count("injection_date") > 0,
        last_prior_day=temporal.last_day(col("day") < 0),
        injection_count_yr1=count_if(in_day_range((0, definition.followup_days))),
        n_same_drug=count_if(in_followup & ~is_other_drug),
        n_other_drug=count_if(in_followup & is_other_drug),
        days_to_switch=temporal.first_day(in_followup & is_other_drug),
    )
    in_washout = col("last_prior_day") >= -definition.washout_days
    return history_df.withColumn("has_prior_use", when(in_washout, 1).otherwise(0))


def treatment_initiators(curated: Extract, definition: CohortDefinition) -> DataFrame:
    """Return all patients with an index date, before exclusions are applied."""
    initiators_df = treatment_history(curated, definition).filter(
        col("index_date").isNotNull()
    )
    return _with_age(with_demographics(initiators_df, curated))


def with_outcomes(
    patients_df: DataFrame,
    curated: Extract,
    definition: CohortDefinition,
    unit: Sequence[str] = (),
) -> DataFrame:
    """Add baseline and follow-up acuity, their difference and time to first improvement; each is null if unmeasured.

    Patients who never improve are censored at their last measurement. `interim_logmar` is the last acuity before the
    follow-up window starts.
    """
    key = [*curated.patient_key, *unit]
    first_followup_day = definition.followup_days - definition.tolerance_days
    acuity_columns = ("eye", "logmar", "measurement_date")
    acuity_df = (
        curated["visual_acuity"]
        .filter(col("logmar").isNotNull())
        .select(*curated.patient_key, *acuity_columns)
    )
    day_range = (-definition.baseline_days, definition.last_day)
    timeline_df = temporal.join_events_in_window(
        patients_df,
        acuity_df,
        curated.patient_key,
        "measurement_date",
        day_range,
        unit=unit,
    )
    baseline = temporal.nearest_event(
        0, (-definition.baseline_days, 0), *acuity_columns
    ).over(Window.partitionBy(*key))
    in_observation_period = in_day_range((1, definition.last_day))
    is_improved = col("baseline.logmar") - col("logmar") >= definition.min_logmar_gain
    outcomes_df = temporal.aggregate_timeline(
        timeline_df.withColumn("baseline", baseline),
        key,
        [*patients_df.columns, "baseline"],
        followup=temporal.nearest_event(
            definition.followup_days,
            (first_followup_day, definition.last_day),
            *acuity_columns,
        ),
        interim_logmar=temporal.nearest_event(
            first_followup_day, (1, first_followup_day - 1), *acuity_columns
        )["logmar"],
        days_to_improve=temporal.first_day(in_observation_period & is_improved),
        days_last_obs=temporal.last_day(in_observation_period),
    )
    logmar_change = col("baseline.logmar") - col("followup.logmar")
    return outcomes_df.withColumns(
        {
            "baseline_date": col("baseline.measurement_date"),
            "baseline_logmar": col("baseline.logmar"),
            "followup_date": col("followup.measurement_date"),
            "followup_logmar": col("followup.logmar"),
            "logmar_change": logmar_change,
            "improved_12mo": (logmar_change >= definition.min_logmar_gain).cast("int"),
            "time_to_event_days": coalesce("days_to_improve", "days_last_obs"),
            "event_observed": col("days_to_improve").isNotNull().cast("int"),
        }
    ).drop("baseline", "followup")


def _with_age(patients_df: DataFrame) -> DataFrame:
    return patients_df.withColumn(
        "age_at_index", age_in_years("birth_date", "index_date")
    )


def _inclusion_criteria(definition: CohortDefinition) -> dict[str, Column]:
    """Return the inclusion criteria in evaluation order, keyed by exclusion reason."""
    age = col("age_at_index")
    return {
        "no_diagnosis": col("first_dme_date").isNotNull(),
        "no_index": col("index_date").isNotNull(),
        "unknown_birth_date": col("birth_date").isNotNull(),
        "age": (age >= definition.min_age) & (age < definition.under_age),
        "unknown_sex": col("sex").isNotNull(),
        "prior_use": col("has_prior_use") == 0,
        "no_baseline": col("baseline_logmar").isNotNull(),
        "no_followup": col("followup_logmar").isNotNull(),
    }


def eligible_initiators(
    curated: Extract, definition: CohortDefinition, unit: Sequence[str] = ()
) -> DataFrame:
    """Return initiators who meet the inclusion criteria, without requiring a follow-up measurement."""
    criteria = _inclusion_criteria(definition)
    new_users_df = treatment_history(curated, definition, unit).filter(
        criteria["no_index"] & criteria["prior_use"]
    )
    patients_df = _with_age(
        with_demographics(
            with_outcomes(new_users_df, curated, definition, unit), curated
        )
    )
    return patients_df.filter(
        criteria["age"] & criteria["unknown_sex"] & criteria["no_baseline"]
    )


def completers(
    curated: Extract, definition: CohortDefinition, unit: Sequence[str] = ()
) -> DataFrame:
    """Return eligible initiators with a follow-up measurement, keeping all intermediate columns."""
    return eligible_initiators(curated, definition, unit).filter(
        col("followup_logmar").isNotNull()
    )


def new_user_cohort(curated: Extract, definition: CohortDefinition) -> DataFrame:
    """Build the analysis-ready cohort: one row per eligible patient with exposure, covariates and outcomes."""
    return completers(curated, definition).select(*curated.scope, *COHORT_COLUMNS)


def eye_level_cohort(curated: Extract, definition: CohortDefinition) -> DataFrame:
    """Build the cohort with one row per treated eye, using only that eye's injections and measurements."""
    is_single_eye = col("eye").isin(*EYES)
    eye_extract = curated.with_tables(
        **{
            name: curated[name].filter(is_single_eye)
            for name in ("injections", "visual_acuity")
        }
    )
    return completers(eye_extract, definition, unit=("eye",)).select(
        *curated.scope, *COHORT_COLUMNS, "eye"
    )


def screen_patients(curated: Extract, definition: CohortDefinition) -> DataFrame:
    """Return every patient with the cohort columns and `reason`: the first failed criterion, or `included`."""
    reason = coalesce(
        *[
            when(~criterion, name)
            for name, criterion in _inclusion_criteria(definition).items()
        ],
        lit("included"),
    )
    diagnosed_df = with_outcomes(
        treatment_history(curated, definition, how="left"), curated, definition
    )
    all_patients_df = _with_age(
        with_demographics(diagnosed_df, curated, all_patients=True)
    ).fillna({"ever_treated": False})
    return all_patients_df.select(
        *curated.scope, *COHORT_COLUMNS, "ever_treated", reason.alias("reason")
    )


def included(screened_df: DataFrame) -> DataFrame:
    """Filter the output of `screen_patients` to the new-user cohort."""
    return screened_df.filter(col("reason") == "included").drop(
        "ever_treated", "reason"
    )


def attrition(screened_df: DataFrame) -> DataFrame:
    """Count the patients remaining at each step from the source population to the cohort."""
    is_diagnosed = col("reason") != "no_diagnosis"
    steps = {
        "Registered in the extract": lit(True),
        "Has a qualifying diagnosis": is_diagnosed,
        "Received a study drug at any time": is_diagnosed & col("ever_treated"),
        "Eligible new user, measured at baseline and follow-up": col("reason")
        == "included",
    }
    counts_df = screened_df.agg(
        array(*[count_if(condition) for condition in steps.values()]).alias("counts")
    )
    position, n = col("position"), col("n")
    previous_n = get("counts", position - 1)
    return counts_df.select(
        "counts", posexplode("counts").alias("position", "n")
    ).select(
        (position + 1).alias("step_no"),
        get(lit(list(steps)), position).alias("step"),
        n,
        (previous_n - n).alias("excluded"),
        bround(try_divide(100.0 * n, previous_n), 1).alias("pct_retained"),
    )


def site_volume_tertiles(cohort: DataFrame) -> DataFrame:
    """Label each site low, mid or high by its number of cohort rows.

    Sites are ranked, not patients, so no site spans two tertiles. When the site count is not divisible by three, the
    extra sites go to the upper tertiles, the opposite of `ntile`.
    """
    return _rank_sites_by_volume(cohort)[0]


def with_strata(cohort: DataFrame) -> DataFrame:
    """Add `site_volume_tertile` and `age_group`. The cohort is read twice, so it should be materialised."""
    sites_df, n_sites = _rank_sites_by_volume(cohort)
    if n_sites <= MAX_BROADCAST_SITES:
        joined_df = cohort.join(broadcast(sites_df), "site_id", "left")
    else:
        joined_df = skew_aware_join(cohort, sites_df, ["site_id"], row_id="patient_id")
    return joined_df.select(
        *cohort.columns,
        "site_volume_tertile",
        age_band(col("age_at_index")).alias("age_group"),
    )


def _rank_sites_by_volume(cohort: DataFrame) -> tuple[DataFrame, int]:
    site_counts_df = cohort.groupBy("site_id").agg(count("*").alias("n_patients"))
    ranked_df, n_sites = with_exclusive_running_total(
        site_counts_df, "site_rank", lit(1), ["n_patients", "site_id"]
    )
    rank = col("site_rank")
    tertile = (
        when(rank < n_sites // 3, "low")
        .when(rank < 2 * n_sites // 3, "mid")
        .otherwise("high")
    )
    return (
        ranked_df.withColumns(
            {"site_rank": rank.cast("int"), "site_volume_tertile": tertile}
        ),
        n_sites,
    )
