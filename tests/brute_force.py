"""Textbook reference implementations of the models, and a synthetic cohort generator for testing them."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd

Z = 1.959964


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def make_synthetic_cohort(n=600, seed=0, log_odds_ratio=0.7):
    """Generate a confounded cohort: worse baseline acuity makes both Drug A and improvement more likely."""
    rng = np.random.default_rng(seed)
    baseline = rng.choice(
        np.log10(np.array([25, 30, 40, 50, 70, 100, 200, 400]) / 20), n
    )
    exposed = rng.random(n) < sigmoid(3 * (baseline - 0.55))
    injections = rng.poisson(4 + exposed) + 1
    age = rng.uniform(40, 90, n)
    improved = rng.random(n) < sigmoid(
        log_odds_ratio * exposed + 2.5 * (baseline - 0.6) - 0.01 * (age - 65)
    )
    return pd.DataFrame(
        {
            "patient_id": [f"P{i:05d}" for i in range(n)],
            "site_id": rng.choice(["north", "south", ""], n),
            "index_date": date(2024, 1, 1),
            "treatment": np.where(exposed, "Drug A", "Drug B"),
            "age_at_index": age,
            "sex": rng.choice(["F", "M"], n),
            "race": rng.choice(["", "Asian", 'O\'Neil, "x"', "White"], n),
            "baseline_logmar": baseline,
            "logmar_change": 0.05 * exposed + 0.2 * baseline + rng.normal(0, 0.1, n),
            "improved_12mo": improved.astype("int32"),
            "injection_count_yr1": injections,
            "time_to_event_days": (30 * rng.integers(1, 14 - 4 * exposed)).astype(
                "int32"
            ),
            "event_observed": (improved | (rng.random(n) < 0.3)).astype("int32"),
            "site_volume_tertile": rng.choice(["low", "mid", "high"], n),
        }
    )


def terms(
    cohort,
    covariates=(
        "age_at_index",
        "sex",
        "race",
        "baseline_logmar",
        "site_volume_tertile",
    ),
):
    """Build the design matrix of exposure and covariates, dummy-encoding categorical columns."""
    columns = {"exposed": cohort.treatment != "Drug B"}
    for name in covariates:
        if cohort[name].dtype == object:
            columns |= {
                f"{name}={level}": cohort[name] == level
                for level in sorted(set(cohort[name]))[1:]
            }
        else:
            columns[name] = cohort[name]
    return pd.DataFrame(columns).astype(float)


def add_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def fit_logistic(x, y, weights=1.0):
    """Fit a logistic regression and return its coefficients (intercept first) and standard errors."""
    x, y = add_intercept(x), np.asarray(y, float)
    beta = np.zeros(x.shape[1])
    for _ in range(15):
        p = sigmoid(x @ beta)
        information = x.T @ (x * (weights * p * (1 - p))[:, None])
        beta += np.linalg.solve(information, x.T @ (weights * (y - p)))
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def fit_least_squares(x, y):
    x = add_intercept(x)
    beta, residual_sum_squares = np.linalg.lstsq(x, y)[:2]
    return beta, np.sqrt(
        np.diag(np.linalg.inv(x.T @ x)) * residual_sum_squares / (len(x) - len(beta))
    )


def standardized_risks(x, y, weights=None):
    beta = fit_logistic(x, y, 1.0 if weights is None else weights)[0]
    return [
        np.average(
            sigmoid(add_intercept(x.assign(exposed=arm)) @ beta), weights=weights
        )
        for arm in (1, 0)
    ]


def propensity_scores(cohort):
    x = terms(cohort)
    exposed = x.pop("exposed")
    return sigmoid(add_intercept(x) @ fit_logistic(x, exposed)[0])


def stabilized_weights(cohort, propensity):
    exposed = (cohort.treatment != "Drug B").to_numpy()
    return np.where(
        exposed, exposed.mean() / propensity, (1 - exposed.mean()) / (1 - propensity)
    )


def capped_weights(cohort):
    raw_weights = stabilized_weights(cohort, propensity_scores(cohort).clip(0.02, 0.98))
    return np.minimum(raw_weights, np.quantile(raw_weights, 0.99))


def efron_terms_by_day(x, time, event, beta):
    """Yield (day, score, information, average risk-set mean) per event day, using Efron's method for ties."""
    hazard = np.exp(x @ beta)
    for day in np.unique(time[event == 1]):
        tied = (time == day) & (event == 1)
        means, information = [], 0
        for k in range(tied.sum()):
            weight = hazard * (time >= day) * np.where(tied, 1 - k / tied.sum(), 1)
            means.append(weight @ x / weight.sum())
            information += (
                (x - means[-1]).T @ ((x - means[-1]) * weight[:, None]) / weight.sum()
            )
        yield day, x[tied].sum(axis=0) - sum(means), information, np.mean(means, axis=0)


def fit_cox(x, time, event):
    """Fit a Cox model and return its coefficients, covariance and `efron_terms_by_day` output at the optimum."""
    x = np.asarray(x)
    time = np.asarray(time)
    event = np.asarray(event)
    beta = np.zeros(x.shape[1])
    for _ in range(9):
        daily_terms = list(efron_terms_by_day(x, time, event, beta))
        covariance = np.linalg.inv(sum(term[2] for term in daily_terms))
        beta = beta + covariance @ sum(term[1] for term in daily_terms)
    return beta, covariance, daily_terms


def headline_estimates(cohort):
    """Return the crude, adjusted and IPTW odds ratios and the Cox hazard ratio."""
    x, y = terms(cohort), cohort.improved_12mo
    cox_terms = terms(cohort, ["age_at_index", "baseline_logmar", "sex"])
    return {
        "crude_or": np.exp(fit_logistic(x.exposed, y)[0][1]),
        "adjusted_or": np.exp(fit_logistic(x, y)[0][1]),
        "iptw_or": np.exp(fit_logistic(x.exposed, y, capped_weights(cohort))[0][1]),
        "cox_hr": np.exp(
            fit_cox(cox_terms, cohort.time_to_event_days, cohort.event_observed)[0][0]
        ),
    }
