"""Executor-side computations for one pass of a model fit.

A block holds a few thousand rows as one NumPy array per input. A kernel maps a block to an array of partial sums whose
shape is independent of the row count, so results can be merged across blocks by addition.

This module imports nothing from the package and is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

Block = Mapping[str, np.ndarray]
Kernel = Callable[[Block], np.ndarray]

BLOCK_ROWS = 8192
_RESIDUAL_BATCH_SIZE = 2**16

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])

# Trapezoidal quadrature for the expectation of a smooth function of a standard normal variable.
_QUADRATURE_NODES = np.linspace(-6, 6, 49)
_QUADRATURE_WEIGHTS = (
    np.exp(-(_QUADRATURE_NODES**2) / 2) / np.exp(-(_QUADRATURE_NODES**2) / 2).sum()
)


class DesignColumns(NamedTuple):
    """The design matrix layout for a block: one intercept per stratum, followed by the dense terms.

    Each dense term is an (input name, level code) pair, with a code only for indicators. `strata` names the input that
    holds the stratum codes; if it is None, there is a single stratum.
    """

    dense: Sequence[tuple[str, int | None]]
    strata: str | None
    n_strata: int

    @property
    def size(self) -> int:
        return self.n_strata + len(self.dense)

    def matrix(self, block: Block) -> np.ndarray:
        values = [
            block[name] if code is None else block[name] == code
            for name, code in self.dense
        ]
        return np.array(values, float).reshape(len(values), _n_rows(block)).T

    def stratum(self, block: Block) -> np.ndarray:
        return (
            block[self.strata].astype(int)
            if self.strata
            else np.zeros(_n_rows(block), int)
        )

    def predict(self, block: Block, points: np.ndarray) -> np.ndarray:
        """Return each row's linear predictor, with one column per parameter vector in `points`."""
        return (
            points.T[self.stratum(block)]
            + self.matrix(block) @ points.T[self.n_strata :]
        )

    def sums(
        self, block: Block, curvature: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        """Return the information matrix and gradient in compact form, for each column of `curvature` and `gradient`.

        Each parameter has one row: its information with each dense term and the overall intercept, then its gradient.
        """
        x = self.matrix(block)
        stratum = self.stratum(block)
        augmented = np.column_stack([x, np.ones(len(x))])
        sums = np.zeros((curvature.shape[1], self.size, x.shape[1] + 2))
        order = np.argsort(stratum, kind="stable")
        unique_strata, starts = np.unique(stratum[order], return_index=True)
        for idx, rows in zip(unique_strata, np.split(order, starts[1:])):
            sums[:, idx, :-1], sums[:, idx, -1] = curvature[rows].T @ augmented[
                rows
            ], gradient[rows].sum(axis=0)
        for j in range(x.shape[1]):
            sums[:, self.n_strata + j, :-1] = curvature.T @ (augmented * x[:, [j]])
        sums[:, self.n_strata :, -1] = gradient.T @ x
        return sums


def encode_columns(
    columns: Sequence[pa.Array], levels: Sequence[Sequence[str] | None]
) -> np.ndarray:
    """Encode each column as a row of doubles. Categories map to their 1-based index in `levels`, or 0 if absent."""
    encoded = (
        (
            column
            if labels is None
            else pc.add(
                pc.index_in(column, pa.array(labels, column.type)), 1
            ).fill_null(0)
        )
        for column, labels in zip(columns, levels)
    )
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in encoded], dtype=float
    )


def pack_blocks(
    batches: Iterator[pa.RecordBatch], levels: Sequence[Sequence[str] | None]
) -> Iterator[pa.RecordBatch]:
    """Serialise rows into one binary value per block, which later passes can read without conversion."""
    for batch in batches:
        matrix = encode_columns(batch.columns, levels)
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield pa.record_batch(
                {"block": [matrix[:, start : start + BLOCK_ROWS].tobytes()]}
            )


def sum_partition(
    batches: Iterator[pa.RecordBatch], inputs: Sequence[str], kernels: Sequence[Kernel]
) -> Iterator[pa.RecordBatch]:
    """Sum the results of each kernel over the blocks of one partition, yielding a single row."""
    total = None
    for batch in batches:
        for payload in batch.column(0):
            block = dict(
                zip(inputs, np.frombuffer(payload.as_py()).reshape(len(inputs), -1))
            )
            with np.errstate(over="ignore", invalid="ignore"):
                sums = np.concatenate([kernel(block).ravel() for kernel in kernels])
                total = sums if total is None else total + sums
    if total is not None:
        yield pa.record_batch(
            {"slot": [TaskContext.get().partitionId()], "sums": [total.tobytes()]}
        )


def merge_sums(partials: pa.Table) -> pa.Table:
    """Merge the partial sums from `sum_partition` that were assigned the same slot."""
    total = sum(np.frombuffer(payload) for payload in partials["sums"].to_pylist())
    return pa.table({"slot": partials["slot"][:1], "sums": [total.tobytes()]})


def observed(block: Block, name: str) -> np.ndarray:
    """Return an observed outcome as a single column shared by all replicates of a fit."""
    return block[name][:, None]


def least_squares_sums(
    block: Block, columns: DesignColumns, response: str
) -> np.ndarray:
    """Return `DesignColumns.sums` over rows with a non-missing response, with its sum of squares appended."""
    valid_block = _filter_block(block, ~np.isnan(block[response]))
    y = observed(valid_block, response)
    return _append_totals(
        columns.sums(valid_block, np.ones_like(y), y), (y * y).sum(axis=0)
    )[0]


def logistic_sums(
    block: Block,
    columns: DesignColumns,
    points: np.ndarray,
    outcome: Kernel,
    weights: Kernel | None,
) -> np.ndarray:
    """Return `DesignColumns.sums` with the log-likelihood appended, for each row of `points`."""
    weight = 1.0 if weights is None else weights(block)
    sign = 2 * outcome(block) - 1
    margin = sign * columns.predict(block, points)
    odds = np.exp(-np.abs(margin))
    p_max = 1 / (1 + odds)
    p_min = odds * p_max
    sums = columns.sums(
        block,
        weight * p_max * p_min,
        weight * sign * np.where(margin > 0, p_min, p_max),
    )
    return _append_totals(
        sums, (weight * (np.minimum(margin, 0) - np.log1p(odds))).sum(axis=0)
    )


def counterfactual_risks(
    block: Block,
    columns: DesignColumns,
    exposure: str,
    points: np.ndarray,
    weights: Kernel,
) -> np.ndarray:
    """For each row of `points`, sum the weights and the weighted predicted risk with all rows exposed and unexposed."""
    weight = weights(block)
    sums = [weight.sum(axis=0)]
    for exposure_value in (1.0, 0.0):
        log_odds = columns.predict(
            {**block, exposure: np.full_like(block[exposure], exposure_value)}, points
        )
        sums.append((weight * _sigmoid(log_odds)).sum(axis=0))
    return np.column_stack(sums)


def uniforms(identity: np.ndarray, replicates: int) -> np.ndarray:
    """Draw uniforms in [0, 1) from a SplitMix64 stream (Steele, Lea and Flood 2014) seeded by each row's `identity`."""
    steps = np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = identity.astype(np.uint64)[:, None] + steps
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) / float(2**53)


def resample_weights(block: Block, replicates: int) -> np.ndarray:
    """Return Poisson(1) bootstrap weights for each row and replicate, seeded by the row's `identity`."""
    return np.searchsorted(
        _POISSON_CDF, uniforms(block["identity"], replicates), side="right"
    ).astype(float)


def imputed_improvement(
    block: Block,
    columns: DesignColumns,
    points: np.ndarray,
    pool_edges: np.ndarray,
    readings: np.ndarray,
    cumulative_shares: np.ndarray,
    min_gain: float,
) -> np.ndarray:
    """Return the outcome per imputation, drawing each missing follow-up from the donor pool nearest its prediction.

    `readings` concatenates the acuities of all pools. For imputation m, `cumulative_shares[m]` increases by 1 across
    each pool, so searching it for a pool index plus a uniform draw samples one of that pool's readings.
    """
    followup = np.repeat(block["followup_logmar"][:, None], len(points), axis=1)
    missing = np.isnan(block["followup_logmar"])
    pool_indices = np.searchsorted(
        pool_edges, columns.predict(_filter_block(block, missing), points)
    )
    draws = pool_indices + uniforms(block["identity"][missing], len(points))
    for m, shares in enumerate(cumulative_shares):
        followup[missing, m] = readings[
            np.searchsorted(shares[:-1], draws[:, m], side="right")
        ]
    return (block["plain_baseline"][:, None] - followup >= min_gain).astype(float)


def exit_sums(
    block: Block, columns: DesignColumns, point: np.ndarray, last_day: int
) -> np.ndarray:
    """Sum the relative hazard per stratum and the hazard-weighted dense terms, grouped by exit day and event status."""
    at_risk, bins, hazard = _exit_risk_scores(block, columns, point)
    n_bins = 2 * (last_day + 1)
    n_strata = columns.n_strata
    by_stratum = np.bincount(
        bins * n_strata + columns.stratum(at_risk), hazard, n_bins * n_strata
    )
    by_term = [
        np.bincount(bins, hazard * values, n_bins)
        for values in columns.matrix(at_risk).T
    ]
    return (
        np.column_stack([by_stratum.reshape(n_bins, n_strata), *by_term])
        .reshape(-1, 2, columns.size)
        .astype(float)
    )


def hazard_weighted_sums(
    block: Block, columns: DesignColumns, point: np.ndarray, exit_weights: np.ndarray
) -> np.ndarray:
    """Return `DesignColumns.sums` weighted by relative hazard times each `exit_weights` column (two rows per day)."""
    at_risk, bins, hazard = _exit_risk_scores(block, columns, point)
    weights = hazard[:, None] * exit_weights[bins]
    return columns.sums(at_risk, weights, weights)


def residual_rows(
    batches: Iterator[pa.RecordBatch],
    levels: Mapping[str, Sequence[str] | None],
    columns: DesignColumns,
    positions: Sequence[int],
    daily_means: np.ndarray,
    scales: np.ndarray,
    coefficients: np.ndarray,
    spread: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield raw and scaled Schoenfeld residuals per term for rows of `patient_id`, `days` and the `levels` inputs."""
    step = max(1, _RESIDUAL_BATCH_SIZE // len(positions))
    for batch in batches:
        encoded = encode_columns(batch.columns[2:], list(levels.values()))
        for start in range(0, batch.num_rows, step):
            events = batch.select([0, 1]).slice(start, step)
            block = dict(zip(levels, encoded[:, start : start + step]))
            indicators = columns.stratum(block)[:, None] == np.arange(columns.n_strata)
            terms = np.hstack([indicators, columns.matrix(block)])[:, positions]
            residuals = (terms - daily_means[events["days"].to_numpy()]) * scales
            for name, values in {
                "residual": residuals,
                "scaled_residual": coefficients + residuals @ spread,
            }.items():
                offsets = np.arange(0, values.size + 1, len(positions))
                events = events.append_column(
                    name, pa.ListArray.from_arrays(offsets, values.ravel())
                )
            yield events


def paired_logistic_sums(
    block: Block,
    eyes: Sequence[DesignColumns],
    outcomes: Sequence[str],
    point: np.ndarray,
    site_effects: np.ndarray,
) -> np.ndarray:
    """Compute Fisher scoring sums, integrating out a normal random intercept shared by a patient's one or two eyes.

    `eyes` and `outcomes` give each eye's design columns and outcome input. `point` holds the coefficients followed by
    the random intercept variance. The result is the expected information with the gradient as an extra column,
    followed by one row per site with that site's contribution to the first (intercept) row.
    """
    site = block["site"].astype(int)
    x = [np.column_stack([np.ones(len(site)), eye.matrix(block)]) for eye in eyes]
    offset = site_effects[site][:, None] + math.sqrt(point[-1]) * _QUADRATURE_NODES
    p1, p2 = (_sigmoid((terms @ point[:-1])[:, None] + offset) for terms in x)
    p2 = p2 * (block["n_eyes"] == 2)[:, None]
    y_observed = block[outcomes[0]], block[outcomes[1]] * (block["n_eyes"] == 2)
    outcome_variance = p1 * (1 - p1) + p2 * (1 - p2)

    overall = np.zeros((len(point), len(point) + 1))
    by_patient = np.zeros((len(site), len(point) + 1))
    for y1, y2 in product((0, 1), repeat=2):
        joint = (p1 if y1 else 1 - p1) * (p2 if y2 else 1 - p2)
        marginal = joint @ _QUADRATURE_WEIGHTS
        errors = y1 - p1, y2 - p2
        coef_grad = sum(
            terms * ((joint * error) @ _QUADRATURE_WEIGHTS)[:, None]
            for terms, error in zip(x, errors)
        )
        variance_grad = (
            (joint * (sum(errors) ** 2 - outcome_variance)) @ _QUADRATURE_WEIGHTS / 2
        )
        score = (
            np.column_stack([coef_grad, variance_grad])
            / np.maximum(marginal, 1e-300)[:, None]
        )
        is_observed = (y_observed[0] == y1) & (y_observed[1] == y2)
        augmented = np.column_stack([score * marginal[:, None], is_observed])
        overall += score.T @ augmented
        by_patient += score[:, [0]] * augmented
    by_site = np.column_stack(
        [np.bincount(site, column, len(site_effects)) for column in by_patient.T]
    )
    return np.vstack([overall, by_site])


def _n_rows(block: Block) -> int:
    return len(next(iter(block.values())))


def _filter_block(block: Block, mask: np.ndarray) -> Block:
    return {name: values[mask] for name, values in block.items()}


def _append_totals(sums: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Append a zero-filled row to each matrix, with the corresponding total in the last column."""
    extended = np.pad(sums, ((0, 0), (0, 1), (0, 0)))
    extended[:, -1, -1] = totals
    return extended


def _exit_risk_scores(
    block: Block, columns: DesignColumns, point: np.ndarray
) -> tuple[Block, np.ndarray, np.ndarray]:
    at_risk = _filter_block(block, block["time"] > 0)
    bins = (2 * at_risk["time"] + at_risk["event"]).astype(int)
    return at_risk, bins, np.exp(columns.predict(at_risk, point[None])[:, 0])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
