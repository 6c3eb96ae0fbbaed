"""NumPy kernels for nearest-neighbour search: IVF coarse quantization and adaptive scans of inverted-list blocks.

After a random rotation, the squared distance over the first d of D dimensions, scaled by D / d, is an unbiased estimate
of the full squared distance, with a relative error that shrinks as 1 / sqrt(d). A candidate whose estimate exceeds the
distance threshold by more than that error bound is pruned without reading its remaining dimensions. See Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance Comparison Operations".
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortmill.llm.batches import positions_within_groups, run_starts

_KMEANS_ITERATIONS = 10
# The 3 nearest neighbours in a quarter of the sample are about as far away as the 12 nearest in the full sample.
_HOLDOUT_FRACTION = 0.25
_CALIBRATION_NEIGHBOURS = 3
_CALIBRATION_QUERIES = 2048
# Maximum number of elements in an intermediate matrix.
_CELLS_PER_CHUNK = 2**21
# Rotated coordinates are float32. Clipping keeps their squares finite and can only shorten a distance. The tolerance,
# relative to a vector's norm, prevents rounding errors from pruning a tied candidate.
_MAX_COORDINATE = 1e17
_ROUNDING_TOLERANCE = 1e-5


class Block(NamedTuple):
    """A block of rows from one inverted list: ids, original vectors, and rotated vectors split into column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    columns: list[np.ndarray]


class Quantizer(NamedTuple):
    """IVF coarse quantizer: list centroids, number of lists to probe per query, and the rotation for column blocks."""

    centroids: np.ndarray
    probes: int
    origin: np.ndarray
    rotation: np.ndarray
    block_width: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        recall: float,
        block_width: int,
        seed: int,
    ) -> Quantizer:
        """Train k-means on the deduplicated sample and calibrate the probe count to reach `recall` on a holdout split.

        A training vector pulls a centroid towards itself, so as a query or as a neighbour it needs fewer probes than
        the other rows of a large table. Calibration therefore takes both queries and neighbours from the holdout.
        """
        rng = np.random.default_rng(seed)
        sample = rng.permutation(np.unique(sample, axis=0))
        origin = np.median(sample, axis=0)
        holdout, sample = np.split(
            sample - origin, [int(len(sample) * _HOLDOUT_FRACTION)]
        )
        centroids = sample[:n_lists].copy()
        for _ in range(_KMEANS_ITERATIONS):
            list_ids = _nearest_centroids(sample, centroids)
            sums = np.zeros_like(centroids)
            counts = np.bincount(list_ids, minlength=len(centroids))
            np.add.at(sums, list_ids, sample)
            centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]

        n_probes = _calibrate_n_probes(holdout, centroids, recall)
        rotation, _ = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))
        return cls(centroids, n_probes, origin, rotation, block_width)

    def nearest_list(self, vectors: np.ndarray) -> np.ndarray:
        return _nearest_centroids(vectors - self.origin, self.centroids)

    def lists_by_distance(self, vectors: np.ndarray) -> np.ndarray:
        return squared_distances(vectors - self.origin, self.centroids).argsort(
            1, kind="stable"
        )

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        rotated = np.clip(
            (vectors - self.origin) @ self.rotation, -_MAX_COORDINATE, _MAX_COORDINATE
        )
        starts = range(0, rotated.shape[1], self.block_width)
        return [
            np.ascontiguousarray(
                rotated[:, start : start + self.block_width], np.float32
            )
            for start in starts
        ]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(float, copy=False)
    right = right.astype(float, copy=False)
    return _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T


def scan(
    queries: Block, radii: np.ndarray, block: Block, k: int, confidence: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, candidate ids and exact distances for each query's `k` nearest in `block` within its radius."""
    results = []
    for rows in _row_chunks(np.arange(len(queries.ids)), block.vectors.size):
        chunk = Block(
            queries.ids[rows],
            queries.vectors[rows],
            [columns[rows] for columns in queries.columns],
        )
        query_idx, candidate_idx = prune_candidates(
            chunk, radii[rows], block, k, confidence
        )
        distances = _exact_distances(
            chunk.vectors[query_idx], block.vectors[candidate_idx]
        )
        order = np.lexsort((block.ids[candidate_idx], distances, query_idx))
        top_k = order[
            positions_within_groups(
                np.diff(run_starts(query_idx[order]), append=len(order))
            )
            < k
        ]
        top_k = top_k[distances[top_k] <= radii[rows][query_idx[top_k]]]
        results.append(
            (
                chunk.ids[query_idx[top_k]],
                block.ids[candidate_idx[top_k]],
                distances[top_k],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def prune_candidates(
    queries: Block, radii: np.ndarray, block: Block, k: int, confidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate row indices of the pairs that pass every partial-distance test."""
    not_self = queries.ids[:, None] != block.ids
    partial_sq = np.where(
        not_self, squared_distances(queries.columns[0], block.columns[0]), np.inf
    )
    if len(block.ids) > k:
        # The top k candidates by partial distance give an initial threshold, even for a query with no radius yet.
        seed_idx = np.argpartition(partial_sq, k, axis=1)[:, :k]
        seed_distances = _exact_distances(
            queries.vectors[:, None], block.vectors[seed_idx]
        )
        radii = np.minimum(
            radii,
            np.where(
                np.take_along_axis(not_self, seed_idx, 1), seed_distances, np.inf
            ).max(1),
        )
    norms = np.sqrt(
        sum(_squared_norms(columns.astype(float)) for columns in queries.columns)
    )
    threshold_sq = (radii + _ROUNDING_TOLERANCE * (radii + norms)) ** 2

    (query_idx, candidate_idx), partial_sq, dims_scanned = (
        np.nonzero(not_self),
        partial_sq[not_self],
        0,
    )
    for query_columns, candidate_columns in zip(queries.columns, block.columns):
        if dims_scanned:
            partial_sq += _squared_norms(
                query_columns[query_idx] - candidate_columns[candidate_idx]
            )
        dims_scanned += query_columns.shape[1]
        # Cap the ratio at 1: a partial distance above the full threshold already rules the candidate out.
        ratio = min(
            1.0,
            dims_scanned
            / block.vectors.shape[1]
            * (1 + confidence / np.sqrt(dims_scanned)) ** 2,
        )
        keep_mask = partial_sq <= ratio * threshold_sq[query_idx]
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        partial_sq = partial_sq[keep_mask]
    return query_idx, candidate_idx


def _calibrate_n_probes(
    vectors: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Return the number of lists to probe to reach `recall` on `vectors`, or all lists given fewer than two vectors."""
    k = min(_CALIBRATION_NEIGHBOURS, len(vectors) - 1)
    if k < 1:
        return len(centroids)
    list_ids = _nearest_centroids(vectors, centroids)
    probes_needed = []
    for queries in _row_chunks(
        vectors[:_CALIBRATION_QUERIES], max(len(vectors), len(centroids))
    ):
        neighbours = np.argpartition(
            squared_distances(queries, vectors), [0, k], axis=1
        )[:, 1 : k + 1]
        list_ranks = squared_distances(queries, centroids).argsort(1).argsort(1) + 1
        probes_needed.append(
            np.take_along_axis(list_ranks, list_ids[neighbours], 1).ravel()
        )
    return int(np.quantile(np.concatenate(probes_needed), recall, method="higher"))


def _exact_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances in float64, summing sequentially so that equal vectors always tie exactly."""
    return np.sqrt(np.cumsum((left.astype(float) - right) ** 2, axis=-1)[..., -1])


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = _row_chunks(vectors, len(centroids))
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(1) for chunk in chunks]
    )


def _row_chunks(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    chunk_size = max(1, _CELLS_PER_CHUNK // cells_per_row)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
