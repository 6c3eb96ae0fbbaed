"""Fit models iteratively by aggregating their kernels over distributed rows until they converge."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortmill.models import kernels
from cohortmill.models.design import Input
from cohortmill.models.kernels import Kernel
from cohortmill.runtime import caching

cloudpickle.register_pickle_by_value(kernels)

# Limits on the number and total size of the partial sums that one process merges at once (the fan-in is always at
# least two). Above these limits, partial sums are merged by tree aggregation.
FAN_IN = 64
FAN_IN_BYTES = 64 * 2**20

_SUMS_SCHEMA = "slot bigint, sums binary"


class Model(Protocol):
    """An iterative fit that supplies the kernel for each pass and updates its state from the aggregated result."""

    inputs: Mapping[str, Input]

    @property
    def done(self) -> bool: ...

    def kernel(self) -> Kernel: ...

    def absorb(self, total: np.ndarray) -> None: ...


class CachedBlocks:
    """Model inputs, cached on the executors as NumPy blocks."""

    def __init__(
        self, blocks_df: DataFrame, input_names: Sequence[str], n_partitions: int
    ) -> None:
        self._packed = blocks_df
        self._inputs = list(input_names)
        self._n_partitions = n_partitions

    def totals(self, kernel_fns: Sequence[Kernel]) -> list[np.ndarray]:
        """Sum each kernel over all rows in a single pass."""
        input_names = self._inputs
        partials_df = self._packed.mapInArrow(
            lambda batches: kernels.sum_partition(batches, input_names, kernel_fns),
            _SUMS_SCHEMA,
        )
        zeros = [
            kernel(dict.fromkeys(input_names, np.empty(0))) for kernel in kernel_fns
        ]
        end_offsets = np.cumsum([zero.size for zero in zeros])
        n_partials = self._n_partitions
        fan_in = max(2, min(FAN_IN, FAN_IN_BYTES // sum(z.nbytes for z in zeros)))
        while n_partials > fan_in:
            n_partials = math.ceil(n_partials / fan_in)
            grouped = partials_df.withColumn(
                "slot", expr(f"slot div {fan_in}")
            ).groupBy("slot")
            partials_df = grouped.applyInArrow(kernels.merge_sums, _SUMS_SCHEMA)

        flat_totals = sum(
            (np.frombuffer(row.sums) for row in sorted(partials_df.collect())),
            np.zeros(end_offsets[-1]),
        )
        return [
            part.reshape(zero.shape)
            for part, zero in zip(np.split(flat_totals, end_offsets[:-1]), zeros)
        ]

    def fit(self, models: Sequence[Model]) -> None:
        """Fit all models in shared passes, so they need only as many scans as the slowest one."""
        while pending := [model for model in models if not model.done]:
            for model, total in zip(
                pending, self.totals([model.kernel() for model in pending])
            ):
                model.absorb(total)


def coalesce_small_partitions(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce partitions smaller than one block, since a cohort inherits the partitioning of much larger tables."""
    return rows.coalesce(max(n_rows // kernels.BLOCK_ROWS, 1))


@contextmanager
def cached_blocks(rows: DataFrame, models: Sequence[Model]) -> Iterator[CachedBlocks]:
    """Cache the inputs of `models`. Materialise `rows` first, as blocks are recomputed from it on executor loss."""
    inputs = {name: source for model in models for name, source in model.inputs.items()}
    inputs_df = rows.select(
        *[source.column.alias(f"input_{i}") for i, source in enumerate(inputs.values())]
    )
    levels = [source.levels for source in inputs.values()]
    with caching() as cache:
        blocks_df = cache(
            inputs_df.mapInArrow(
                lambda batches: kernels.pack_blocks(batches, levels), "block binary"
            )
        )
        yield CachedBlocks(blocks_df, list(inputs), rows.rdd.getNumPartitions())


def fit_models(rows: DataFrame, models: Sequence[Model]) -> None:
    """Fit `models` on `rows`."""
    with cached_blocks(rows, models) as blocks:
        blocks.fit(models)
