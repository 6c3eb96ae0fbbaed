"""Evaluate data quality rules on a raw extract, assign each finding a status and aggregate them into a quality gate.

All row-level rules of a table share one scan, one date parse and one join to the patient facts, which are computed
once for all tables. The scan outputs only a narrow result row per violation, and each task emits just its partial
counts and its first examples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    format_string,
    get,
    lit,
    month,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from cohortmill.extract import EVENT_TABLES, ROW_SEQ, Extract
from cohortmill.functions.text import PADDING
from cohortmill.operators import schema
from cohortmill.operators.key_filters import build_duplicate_key_filter, split
from cohortmill.operators.relational import (
    top_n_per_key,
    is_small,
    skew_aware_join,
    union_all,
)
from cohortmill.operators.rules import STRUCTURAL, Rule, get_study_rules
from cohortmill.operators.schema import FAIL, PASS, WARN
from cohortmill.operators.standardize import (
    fill_empty_cells,
    standardize,
    with_logmar,
    with_parsed_date,
)
from cohortmill.runtime import materialize, create_local_df, materialize_as_parquet
from cohortmill.study import Study, Threshold

FINDING_COLUMNS = (
    "rule",
    "tier",
    "table_name",
    "status",
    "n_flagged",
    "n_total",
    "rate",
    "threshold_warn",
    "threshold_fail",
    "examples",
    "detail",
)
N_EXAMPLES = 5
RATE_DECIMALS = 6


def findings(
    raw: Extract, study: Study, rules: Sequence[Rule], facts: DataFrame | None = None
) -> DataFrame:
    """Return one finding with a status per rule (and per extract, if `raw` has a scope), even if its table is empty.

    Calls for different rules on one extract can share `facts`, the result of `patient_facts` for all of them.
    """
    key = [*raw.scope, "rule_no"]
    table_rows = union_all(
        [_table_rows(raw, rules, ()), raw.layout().select(*raw.scope, "table_name")]
    )
    counts_df = _row_totals_by_rule(
        table_rows, _build_rule_metadata(raw, study, rules), raw.scope
    ).join(
        aggregate_counts_and_examples(
            materialize(_evaluate_rules(raw, study, rules, (), facts)), key
        ),
        key,
        "left",
    )
    output_cols = {
        "rate": bround("rate", RATE_DECIMALS),
        "examples": coalesce("examples", array()),
        "detail": format_string("%d of %d rows %s", "n_flagged", "n_total", "detail"),
    }
    return (
        with_rate_and_status(_derive_duplicate_counts(counts_df))
        .withColumns(output_cols)
        .select(*raw.scope, *FINDING_COLUMNS)
    )


def findings_by_group(
    raw: Extract, study: Study, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return counts and status per rule and per value of the raw columns `by` that occurs in the rule's table.

    Rules are evaluated against the whole extract before the results are grouped.
    """
    group_cols = [*raw.scope, *by]
    key = [*group_cols, "rule_no"]
    sums = [F.sum(name).alias(name) for name in ("n_flagged", "n_first")]
    counts_df = _row_totals_by_rule(
        _table_rows(raw, rules, by), _build_rule_metadata(raw, study, rules), group_cols
    ).join(_evaluate_rules(raw, study, rules, by).groupBy(*key).agg(*sums), key, "left")
    return with_rate_and_status(_derive_duplicate_counts(counts_df)).select(
        *group_cols, "rule", "table_name", "n_flagged", "n_total", "rate", "status"
    )


def schema_findings(raw: Extract) -> DataFrame:
    """Return one `schema_drift` finding per table. It counts columns, so rate and thresholds do not apply."""
    missing = col("missing_columns")
    unexpected = col("unexpected_columns")
    column_lists = [array_join(names, ", ") for names in (missing, unexpected)]
    output_cols = {
        "rule": lit("schema_drift"),
        "tier": lit(STRUCTURAL),
        "n_flagged": (size(missing) + size(unexpected)).cast("bigint"),
        "n_total": size(schema.required_columns(col("table_name"))).cast("bigint"),
        "rate": lit(0.0),
        "threshold_warn": lit(None).cast("double"),
        "threshold_fail": lit(None).cast("double"),
        "examples": array().cast("array<string>"),
        "detail": format_string(
            "missing columns: [%s]; unexpected columns: [%s]", *column_lists
        ),
    }
    return (
        schema.check_columns(raw.layout())
        .withColumns(output_cols)
        .select(*raw.scope, *FINDING_COLUMNS)
    )


def build_report(raw: Extract, study: Study) -> DataFrame:
    """Return the findings of all the study's rules and of the schema check."""
    raw = raw.with_required_columns()
    return findings(raw, study, get_study_rules(study)).unionByName(
        schema_findings(raw)
    )


def patient_facts(
    raw: Extract, study: Study, rules: Sequence[Rule]
) -> DataFrame | None:
    """Return one row per patient id with the facts that the rules require, or None if they require none.

    The sources are unioned and aggregated once to avoid a join. The result is materialized if several tables need it.
    """
    if not (required := {fact for rule in rules for fact in rule.facts}):
        return None
    key, sources = raw.patient_key, []
    if required - {"first_dme_date"}:
        patients = standardize(raw["patients"], "patients", study.standards)
        sources.append(
            patients.select(*key, ROW_SEQ, "birth_date", lit(True).alias("registered"))
        )
    if "first_dme_date" in required:
        diagnoses = standardize(raw["diagnoses"], "diagnoses", study.standards)
        is_qualifying = col("diagnosis_code").isin(*study.cohort.qualifying_codes)
        sources.append(diagnoses.filter(is_qualifying).select(*key, "diagnosis_date"))
    agg_exprs = {
        "is_registered": "max(registered)",
        "registered_birth_date": f"min_by(birth_date, {ROW_SEQ})",
        "first_dme_date": "min(diagnosis_date)",
    }
    facts = (
        union_all(sources)
        .groupBy(*key)
        .agg(*[expr(f"{agg_exprs[name]} AS {name}") for name in sorted(required)])
    )
    return (
        materialize_as_parquet(facts, "patient-facts")
        if len({rule.table for rule in rules if rule.facts}) > 1
        else facts
    )


def aggregate_counts_and_examples(
    results_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sum the partial counts and collect the first `examples` per key. Both are reduced before any shuffle."""
    examples_df = results_df.filter(col("example").isNotNull()).select(
        *key, ROW_SEQ, "example"
    )
    ranked_df = top_n_per_key(examples_df, key, ROW_SEQ, N_EXAMPLES, "rank")
    parts = [
        results_df.drop(ROW_SEQ, "example"),
        ranked_df.select(*key, struct("rank", "example").alias("early")),
    ]
    return (
        union_all(parts)
        .groupBy(*key)
        .agg(
            F.sum("n_flagged").alias("n_flagged"),
            F.sum("n_first").alias("n_first"),
            sort_array(collect_list("early"))["example"].alias("examples"),
        )
    )


def with_rate_and_status(counts_df: DataFrame) -> DataFrame:
    """Add the unrounded `rate` and its `status`. A rate must strictly exceed a threshold to trigger it."""
    rate = coalesce(try_divide("n_flagged", "n_total"), lit(0.0))
    status = (
        when(rate > col("threshold_fail"), FAIL)
        .when(rate > col("threshold_warn"), WARN)
        .otherwise(PASS)
    )
    return counts_df.withColumns({"rate": rate, "status": status})


def evaluate_gate(findings_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate findings into one quality gate result per extract: the most severe status among them."""
    has_status = {status: col("status") == status for status in (PASS, WARN, FAIL)}
    counts = {status: count_if(condition) for status, condition in has_status.items()}
    return findings_df.groupBy(*scope).agg(
        count("*").alias("n_rules_evaluated"),
        counts[PASS].alias("n_pass"),
        counts[WARN].alias("n_warn"),
        counts[FAIL].alias("n_fail"),
        when(counts[FAIL] > 0, FAIL)
        .when(counts[WARN] > 0, WARN)
        .otherwise(PASS)
        .alias("gate"),
        sort_array(collect_set(when(has_status[FAIL], col("rule")))).alias(
            "failing_rules"
        ),
        sort_array(collect_set(when(has_status[WARN], col("rule")))).alias(
            "warning_rules"
        ),
    )


def date_order_by_site(dates_df: DataFrame) -> DataFrame:
    """Infer the day/month order of each site with dates like 03/04/2024, and estimate how many were misparsed.

    No rule can flag a date with day and month swapped, since it still parses. The order can be inferred from the site's
    other dates, as a number above 12 must be the day. Ambiguous dates are all parsed in one order, and are assumed to
    use the other order as often as the site's unambiguous dates do. `dates_df` is the result of
    `standardize.union_date_columns`.
    """
    pattern = rf"^{PADDING}(\d\d?)/(\d\d?)/"
    first, second = (
        regexp_extract("raw_value", pattern, group).try_cast("int") for group in (1, 2)
    )
    ambiguous = (first <= 12) & (second <= 12) & (first != second)
    parsed_month_first = month("parsed_date") == first
    n_day_first = count_if(first > 12)
    n_month_first = count_if(second > 12)
    day_first_rate = try_divide(n_day_first, n_day_first + n_month_first)
    n_misparsed = day_first_rate * count_if(ambiguous & parsed_month_first) + (
        1 - day_first_rate
    ) * count_if(ambiguous & ~parsed_month_first)
    order = when(n_day_first > n_month_first, "day_first").when(
        n_day_first < n_month_first, "month_first"
    )
    return (
        dates_df.filter(
            col("raw_value").rlike(pattern) & col("parsed_date").isNotNull()
        )
        .groupBy("site_id")
        .agg(
            n_day_first.alias("n_day_first"),
            n_month_first.alias("n_month_first"),
            count_if(ambiguous).alias("n_ambiguous"),
            order.otherwise("unknown").alias("likely_order"),
            bround(n_misparsed).cast("bigint").alias("n_likely_misread"),
        )
    )


def _build_rule_metadata(
    raw: Extract, study: Study, rules: Sequence[Rule]
) -> DataFrame:
    rows = []
    for rule_no, rule in enumerate(rules):
        threshold = study.thresholds.get(rule.name, Threshold())
        metadata = (rule.table, rule.name, rule.tier, rule.label, rule.detail)
        rows.append(
            (rule_no, *metadata, bool(rule.unique_on), threshold.warn, threshold.fail)
        )
    return create_local_df(
        raw.spark,
        rows,
        "rule_no int, table_name string, rule string, tier string, label string, detail string, "
        "tests_uniqueness boolean, threshold_warn double, threshold_fail double",
    )


def _table_rows(raw: Extract, rules: Sequence[Rule], by: Sequence[str]) -> DataFrame:
    return union_all(
        fill_empty_cells(
            raw[table].select(
                *raw.scope, *by, lit(table).alias("table_name"), lit(1).alias("row")
            )
        )
        for table in dict.fromkeys(rule.table for rule in rules)
    )


def _row_totals_by_rule(
    table_rows: DataFrame, rule_metadata: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    totals_df = table_rows.groupBy(*group_cols, "table_name").agg(
        count("row").alias("n_total")
    )
    return totals_df.join(broadcast(rule_metadata), "table_name").withColumn(
        "table_name", col("label")
    )


def _derive_duplicate_counts(counts_df: DataFrame) -> DataFrame:
    """Derive the duplicate count of each uniqueness rule as total rows minus first occurrences of a key."""
    n_flagged = when(
        col("tests_uniqueness"), col("n_total") - col("n_first")
    ).otherwise(col("n_flagged"))
    return counts_df.withColumn("n_flagged", coalesce(n_flagged, lit(0)))


def _evaluate_rules(
    raw: Extract,
    study: Study,
    rules: Sequence[Rule],
    by: Sequence[str],
    facts: DataFrame | None = None,
) -> DataFrame:
    """Return rows of `rule_no`, partial counts `n_flagged` and `n_first`, and a candidate example with `row_seq`."""
    results = [
        _evaluate_uniqueness_rule(raw, rule_no, rule, by)
        for rule_no, rule in enumerate(rules)
        if rule.unique_on
    ]
    by_table: dict[str, dict[int, Rule]] = {}
    for rule_no, rule in enumerate(rules):
        if not rule.unique_on:
            by_table.setdefault(rule.table, {})[rule_no] = rule
    facts = patient_facts(raw, study, rules) if facts is None else facts
    results += [
        _evaluate_row_rules(raw, study, table, row_rules, by, facts)
        for table, row_rules in by_table.items()
    ]
    return union_all(results)


def _evaluate_row_rules(
    raw: Extract,
    study: Study,
    table: str,
    rules: dict[int, Rule],
    by: Sequence[str],
    facts: DataFrame | None,
) -> DataFrame:
    df = fill_empty_cells(raw[table])
    if required := {fact for rule in rules.values() for fact in rule.facts}:
        facts = facts.select(*raw.patient_key, *sorted(required))
        if raw.unknown_ids and table in EVENT_TABLES and required == {"is_registered"}:
            registered, candidates = split(df, raw.unknown_ids)
            df = registered.withColumn("is_registered", lit(True)).unionByName(
                skew_aware_join(candidates, facts, raw.patient_key)
            )
        else:
            df = skew_aware_join(df, facts, raw.patient_key)
    if "is_registered" in required:
        df = df.withColumn("is_registered", col("is_registered").isNotNull())
    df = with_parsed_date(
        with_logmar(df) if table == "visual_acuity" else df, table, study.standards
    )

    position = col("_position")
    exploded_df = df.select(
        "*",
        posexplode(array(*[r.flagged for r in rules.values()])).alias(
            "_position", "_hit"
        ),
    )
    examples = array(
        *[
            (col(r.example) if r.example else lit(None)).cast("string")
            for r in rules.values()
        ]
    )
    return exploded_df.filter("_hit").select(
        *raw.scope,
        *by,
        get(lit(list(rules)), position).alias("rule_no"),
        expr("1L AS n_flagged"),
        expr("0L AS n_first"),
        ROW_SEQ,
        get(examples, position).alias("example"),
    )


def _evaluate_uniqueness_rule(
    raw: Extract, rule_no: int, rule: Rule, by: Sequence[str]
) -> DataFrame:
    """Count first occurrences, and return the earliest duplicates of each key as candidate examples.

    Later duplicates are needed for neither, so even a hot key shuffles only a few rows per task. If the extract has
    `unknown_ids`, the rows of a large table that are definitely unique are counted without being shuffled.
    """
    df = fill_empty_cells(raw[rule.table])
    key = [*raw.scope, *rule.unique_on]
    unique_dfs = []
    if raw.unknown_ids and not is_small(raw[rule.table]):
        unique_df, df = split(df, build_duplicate_key_filter(df, key))
        unique_dfs.append(unique_df.withColumn("_rank", lit(1)))
    is_duplicate = col("_rank") > 1
    example = (col(rule.example) if rule.example else lit(None)).cast("string")
    return (
        union_all(
            [top_n_per_key(df, key, ROW_SEQ, 1 + N_EXAMPLES, "_rank"), *unique_dfs]
        )
        .groupBy(
            *raw.scope,
            *by,
            when(is_duplicate, col(ROW_SEQ)).alias(ROW_SEQ),
            when(is_duplicate, example).alias("example"),
        )
        .agg(
            lit(rule_no).alias("rule_no"),
            expr("0L AS n_flagged"),
            count_if(~is_duplicate).alias("n_first"),
        )
    )
