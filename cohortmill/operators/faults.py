"""Inject known faults into a user's raw tables to verify at full scale that the rules and cleaning steps catch them.

Rows are sampled with the given probability by hashing `row_seq` and the seed, so sampling is deterministic for a seed
and no step needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_sub,
    explode,
    format_string,
    get,
    lit,
    lower,
    pmod,
    replace,
    struct,
    when,
)

from cohortmill.extract import ROW_SEQ, Extract
from cohortmill.functions import codes, dates, draws
from cohortmill.functions.text import null_to_empty
from cohortmill.operators import quality
from cohortmill.operators.relational import (
    skew_aware_join,
    union_all,
    with_column_no_pushdown,
)
from cohortmill.operators.rules import get_study_rules
from cohortmill.operators.standardize import with_parsed_date
from cohortmill.runtime import create_local_df
from cohortmill.study import Standards, Study

# Default injection rate for each fault, and the invalid values to inject.
DUPLICATE_RATE = 0.015
DATE_SHIFT_RATE = 0.02
DATE_SHIFT_DAYS = 400
ORPHAN_RATE = 0.004
BAD_SEX_RATE = 0.006
BAD_SEX_VALUES = ("", "U", "Unknown")
BAD_ACUITY_RATE = 0.003
BAD_ACUITY_VALUES = ("20/0", "0/20", "-1", "20/2000")
CODE_VARIANT_RATES = {"lower": 0.08, "dash": 0.05, "no_dot": 0.03, "padded": 0.02}

# Schema drift defaults: the site that starts sending lot numbers, and the start date.
DRIFTING_SITE = "SITE_05"
DRIFT_START = date(2023, 7, 1)


def plant_duplicates(
    df: DataFrame, seed: int, rate: float = DUPLICATE_RATE
) -> DataFrame:
    """Add a duplicate of each sampled row, with `is_copy` set."""
    return _duplicate_rows(df, _is_sampled(seed, "duplicates", rate))


def plant_orphans(
    encounters: DataFrame, patients: DataFrame, seed: int, rate: float = ORPHAN_RATE
) -> DataFrame:
    """Add a copy of each sampled encounter, with `is_copy` set, a new encounter id and an unregistered patient id."""
    is_copy = col("is_copy")
    new_ids = {
        name: when(is_copy, _generate_unused_id(existing_df, name)).otherwise(col(name))
        for name, existing_df in (
            ("encounter_id", encounters),
            ("patient_id", patients),
        )
    }
    return _duplicate_rows(encounters, _is_sampled(seed, "orphans", rate)).withColumns(
        new_ids
    )


def shift_injection_dates(
    injections: DataFrame,
    standards: Standards,
    seed: int,
    rate: float = DATE_SHIFT_RATE,
    days: int = DATE_SHIFT_DAYS,
) -> DataFrame:
    """Shift sampled injections `days` earlier. `injection_date` becomes a date; `original_date` keeps the old one."""
    original = col("original_date")
    is_sampled = original.isNotNull() & _is_sampled(seed, "date shift", rate)
    return with_parsed_date(
        injections, "injections", standards, "original_date"
    ).withColumns(
        {
            "injection_date": when(is_sampled, date_sub(original, days)).otherwise(
                original
            ),
            "planted": is_sampled,
        }
    )


def plant_bad_values(
    df: DataFrame, column: str, values: Sequence[str], rate: float, seed: int
) -> DataFrame:
    """Overwrite `column` in sampled rows with one of `values`. `original_value` keeps the old text."""
    is_sampled = _is_sampled(seed, f"bad {column}", rate)
    bad_value = get(
        lit(list(values)),
        (draws.uniform(seed, f"which {column}", ROW_SEQ) * len(values)).cast("int"),
    )
    original = null_to_empty(column)
    return df.withColumns(
        {
            "original_value": original,
            column: when(is_sampled, bad_value).otherwise(original),
            "planted": is_sampled,
        }
    )


def respell_codes(
    diagnoses: DataFrame, seed: int, rates: Mapping[str, float] = CODE_VARIANT_RATES
) -> DataFrame:
    """Rewrite normalized codes (`clean_code`) in formats seen in source systems. `variant` records the format used."""
    clean_code = col("clean_code")
    draw = draws.uniform(seed, "code variants", ROW_SEQ)
    variant_exprs = {
        "lower": lower(clean_code),
        "dash": replace(clean_code, lit("."), lit("-")),
        "no_dot": replace(clean_code, lit(".")),
        "padded": concat(lit(" "), clean_code, lit(" ")),
    }
    variant = when(clean_code.isNull(), "none")
    cumulative_rate = 0.0
    for name, rate in rates.items():
        cumulative_rate += rate
        variant = variant.when(draw < cumulative_rate, name)
    formatted_code = coalesce(
        *[when(col("variant") == name, variant_exprs[name]) for name in rates],
        clean_code,
    )
    return (
        with_column_no_pushdown(
            diagnoses, "clean_code", codes.normalize_icd10("diagnosis_code")
        )
        .withColumn("variant", variant.otherwise("none"))
        .withColumn("diagnosis_code", formatted_code)
    )


def format_dates_by_site(
    dates_df: DataFrame, site_formats: DataFrame, standards: Standards
) -> DataFrame:
    """Format `parsed_date` as `date_text` using the site's declared format, defaulting to ISO.

    `reads_back` is false where the text does not round-trip to the same date, as for the first twelve days of a month
    at a site with a day-first format.
    """
    format_lookup = site_formats.select("site_id", "date_format")
    formatted_date = coalesce(
        *[
            when(col("date_format") == f, dates.render_date("parsed_date", f))
            for f in standards.date_formats
        ],
        dates.render_date("parsed_date", dates.ISO_FORMAT),
        lit(""),
    )
    reparsed_date = dates.parse_date("date_text", standards.date_formats)
    return (
        skew_aware_join(
            dates_df.withColumn("site_id", null_to_empty("site_id")),
            format_lookup,
            ["site_id"],
        )
        .withColumn("date_text", formatted_date)
        .withColumn("reads_back", reparsed_date.eqNullSafe(col("parsed_date")))
    )


def start_sending_lots(
    injections: DataFrame,
    standards: Standards,
    seed: int,
    site: str = DRIFTING_SITE,
    start: date = DRIFT_START,
) -> DataFrame:
    """Simulate schema drift by adding a `lot_number` column, populated only for `site` on or after `start`."""
    injection_date = dates.parse_date("injection_date", standards.date_formats)
    has_lot = coalesce(
        (col("site_id") == site) & (injection_date >= lit(start)), lit(False)
    )
    lot_number = format_string(
        "LOT-%04d", pmod(draws.random_bits(seed, "lot", ROW_SEQ), lit(10_000))
    )
    return injections.withColumn("planted", has_lot).withColumn(
        "lot_number", when(col("planted"), lot_number)
    )


def evaluate_fault_detection(raw: Extract, study: Study, seed: int) -> DataFrame:
    """Inject four faults independently and count how many of the affected rows the corresponding rule flags."""
    duplicates_df = _mark_copies_as_injected(plant_duplicates(raw["injections"], seed))
    orphans_df = _mark_copies_as_injected(
        plant_orphans(raw["encounters"], raw["patients"], seed)
    )
    bad_values_df = plant_bad_values(
        raw["patients"], "sex", BAD_SEX_VALUES, BAD_SEX_RATE, seed
    )
    shifted_df = shift_injection_dates(raw["injections"], study.standards, seed)
    bad_dates_df = shifted_df.withColumn(
        "injection_date", col("injection_date").cast("string")
    )
    scenarios = {
        "inject_duplicates": ("duplicate_records", "injections", duplicates_df),
        "inject_orphans": ("orphan_encounters", "encounters", orphans_df),
        "inject_bad_values": ("missing_sex", "patients", bad_values_df),
        "inject_date_shift": ("treatment_before_diagnosis", "injections", bad_dates_df),
    }
    rule_lookup = {(rule.name, rule.table): rule for rule in get_study_rules(study)}
    before = quality.findings_by_group(
        raw, study, [rule_lookup[rule, table] for rule, table, _ in scenarios.values()]
    )
    after = [
        quality.findings_by_group(
            raw.with_tables(**{table: df}),
            study,
            [rule_lookup[rule, table]],
            by=["planted"],
        )
        for rule, table, df in scenarios.values()
    ]
    fault_rows = [(fault, rule, table) for fault, (rule, table, _) in scenarios.items()]
    faults_df = create_local_df(
        raw.spark, fault_rows, "fault string, rule string, table_name string"
    )

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    is_injected = col("planted")
    return (
        union_all([*after, before, faults_df])
        .groupBy("rule", "table_name")
        .agg(
            F.max("fault").alias("fault"),
            sum_if("n_total", is_injected).alias("n_planted"),
            sum_if("n_flagged", is_injected).alias("n_caught"),
            sum_if("n_flagged", is_injected.isNull()).alias("flagged_before"),
            sum_if("n_flagged", is_injected.isNotNull()).alias("flagged_after"),
        )
        .select(
            "fault",
            "rule",
            "table_name",
            "n_planted",
            "n_caught",
            "flagged_before",
            "flagged_after",
        )
    )


def _is_sampled(seed: int, salt: str, rate: float) -> Column:
    return draws.uniform(seed, salt, ROW_SEQ) < rate


def _duplicate_rows(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn(
        "is_copy", explode(when(condition, lit([False, True])).otherwise(lit([False])))
    )


def _generate_unused_id(existing_df: DataFrame, column: str) -> Column:
    """Generate a per-row id that is not in `existing_df`, by suffixing its greatest id with the same prefix."""
    prefix = "ORPHAN"
    max_id = (
        existing_df.filter(col(column).startswith(prefix))
        .agg(coalesce(F.max(column), lit(prefix)))
        .scalar()
    )
    return concat_ws("-", max_id, col(ROW_SEQ).cast("string"))


def _mark_copies_as_injected(df: DataFrame) -> DataFrame:
    """Set `planted` on copies and order each immediately after its source row."""
    return df.withColumns(
        {ROW_SEQ: struct(ROW_SEQ, "is_copy"), "planted": col("is_copy")}
    )
