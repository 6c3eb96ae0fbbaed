"""Helpers for running NumPy and Arrow code on bounded slices, so task memory is independent of partition size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Number of text bytes or list elements that a task processes at a time. Larger values are not split.
DEFAULT_SLICE_SIZE = 4 * 2**20


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value. A plain broadcast would pickle the value's class by reference."""

    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size to the executors, where workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> Column:
    """Apply `func` to a string, binary or array column, one slice at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in slice_bounds(batch, slice_size):
                yield func(batch[start:stop])

    return arrow_udf(apply_to_slices, return_type)(column)


def slice_bounds(
    values: pa.Array, slice_size: int = DEFAULT_SLICE_SIZE
) -> Iterable[tuple[int, int]]:
    """Return the bounds of consecutive slices of about `slice_size` bytes or list elements."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return split_by_size(sizes.fill_null(0).to_numpy(), slice_size)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into consecutive (start, stop) ranges whose total size, excluding the last item, is below `limit`."""
    if not len(sizes):
        return []
    return pairwise(
        [*run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str], target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by numeric `key_columns` into tables of about `target_rows`, never splitting a key."""
    pending, new_row_count = [], 0
    for batch in batches:
        pending.append(batch)
        new_row_count += batch.num_rows
        if new_row_count >= target_rows:
            table = pa.Table.from_batches(pending)
            last_group_start = run_starts(
                *(table[name].to_numpy() for name in key_columns)
            )[-1]
            if last_group_start:
                yield table.slice(0, last_group_start)
            pending = table.slice(last_group_start).to_batches()
            new_row_count = 0
    if pending:
        yield pa.Table.from_batches(pending)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, beginning with 0."""
    is_run_start = np.zeros(len(keys[0]), dtype=bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group. For example, sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the value offsets into that view."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing `data` at `offsets`, which are in elements rather than bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
