"""Test built-in queries that have no SQL equivalent against NumPy fits on the SQL-built cohort."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pytest import approx
from cohortmill.queries import cohorts, quality
from tests import brute_force
from tests.support import run_duckdb_query, collect_by_key


@pytest.fixture(scope="module")
def known(small_dir):
    cohort = run_duckdb_query(small_dir, "cohort_publish").df().set_index("patient_id")
    x = brute_force.terms(cohort)
    y = cohort.improved_12mo
    score = brute_force.propensity_scores(cohort)
    risk_treated, risk_untreated = brute_force.standardized_risks(x, y)
    beta_with_mediator = brute_force.fit_logistic(
        x.assign(count=cohort.injection_count_yr1), y
    )[0]
    return SimpleNamespace(
        cohort=cohort,
        x=x,
        headlines=brute_force.headline_estimates(cohort),
        score=score,
        weights=brute_force.capped_weights(cohort),
        risk_ratio=risk_treated / risk_untreated,
        direct_or=np.exp(beta_with_mediator[1]),
        per_injection=beta_with_mediator[-1],
        uncapped_or=np.exp(
            brute_force.fit_logistic(
                x.exposed, y, brute_force.stabilized_weights(cohort, score)
            )[0][1]
        ),
        log_hazards=dict(
            zip(
                x,
                brute_force.fit_cox(
                    x, cohort.time_to_event_days, cohort.event_observed
                )[0],
            )
        ),
    )


def get_column_by_key(df, key, column):
    return {name: row[column] for name, row in collect_by_key(df, key).items()}


def test_detects_site_with_day_first_date_format(spark, small_dir):
    detected_df = quality.date_order_by_site(spark, small_dir).filter(
        "likely_order = 'day_first' AND n_day_first > 10"
    )
    declared_df = spark.read.parquet(f"{small_dir}/site_formats.parquet").filter(
        "date_format = 'DD/MM/YYYY'"
    )
    assert (
        detected_df.select("site_id").collect()
        == declared_df.select("site_id").collect()
    )
