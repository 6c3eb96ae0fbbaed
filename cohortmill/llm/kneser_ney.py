"""Character language models with interpolated Kneser-Ney smoothing, estimated on Spark from all of the training text.

Text is normalized to lowercase letters and marks, with one boundary symbol after each word. Symbols are 16 bits wide,
so an n-gram of up to four symbols packs into one integer, with the predicted symbol in the lowest bits. In both Spark
and NumPy, a bit shift then extracts the context and bit masks extract the lower-order n-grams.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from cohortmill.llm.batches import sizes_to_offsets
from cohortmill.runtime import create_local_df, materialize_as_parquet

ORDER = 4
SYMBOL_BITS = 16
BOUNDARY = ord(" ")
# Bit masks that select the last 1, 2, 3 and 4 symbols of an n-gram.
SUFFIX_MASKS = np.array(
    [(1 << SYMBOL_BITS * order) - 1 for order in range(1, ORDER + 1)], np.uint64
).view(np.int64)
# Fallback when the discount cannot be estimated because no n-gram occurs exactly once, or none exactly twice.
DEFAULT_DISCOUNT = 0.75
# Scoring uses tens of bytes of memory per n-gram, so long texts are processed in chunks.
NGRAMS_AT_ONCE = 2_200_000
# Approximate number of n-grams per hash partition when ranking a frequency bin that only partly fits in a model.
LANE_NGRAMS = 100_000


class SortedTable(NamedTuple):
    """Lookup table sorted by key hash for binary search. The hash is a bijection, so there are no collisions."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedTable:
        order = np.argsort(hashed := _hash(keys))
        return cls(hashed[order], values[order])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        indices = np.minimum(
            np.searchsorted(self.hashes, hashed := _hash(keys)), len(self.hashes) - 1
        )
        return np.where(self.hashes[indices] == hashed, self.values[indices], default)


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities (`shares`) and context backoff weights (`leftovers`), lowest order first."""

    shares: list[SortedTable]
    leftovers: list[SortedTable]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of the last symbol of each n-gram, given its context."""
        probs = np.full(len(grams), 2.0**-SYMBOL_BITS)
        for mask, discounted_probs, backoff_weights in zip(
            SUFFIX_MASKS, self.shares, self.leftovers
        ):
            probs = (
                discounted_probs.get(grams & mask, 0.0)
                + backoff_weights.get(_context(grams & mask), 1.0) * probs
            )
        return probs


@cache
def symbol_table() -> np.ndarray:
    """Map every code point to a symbol. Letters beyond 16 bits share the 2,048 symbols of the surrogate range."""
    table = np.full(sys.maxunicode + 1, BOUNDARY, np.uint16)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower if lower < 2**SYMBOL_BITS else 0xD800 + lower % 2048
            )
    return table


def ngrams(
    texts: pa.Array, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each symbol in bounded chunks, along with the text offsets within each chunk.

    Every text is left-padded with zeros followed by one boundary symbol.
    """
    terminated_texts = [text + " " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join([" ", *terminated_texts]).encode("utf-32-le"), "<u4"
    )
    stream = np.concatenate(
        [
            symbols[code_points[i : i + NGRAMS_AT_ONCE]]
            for i in range(0, len(code_points), NGRAMS_AT_ONCE)
        ]
    )
    keep_mask = (stream[1:] != BOUNDARY) | (stream[:-1] != BOUNDARY)
    bounds = sizes_to_offsets(list(map(len, terminated_texts)))
    offsets = sizes_to_offsets(
        [np.count_nonzero(keep_mask[start:stop]) for start, stop in pairwise(bounds)]
    )
    padded = np.concatenate(
        [np.full(ORDER - 1, BOUNDARY, np.uint16), stream[1:][keep_mask]]
    )
    for start in range(0, offsets[-1], NGRAMS_AT_ONCE):
        stop = min(start + NGRAMS_AT_ONCE, offsets[-1])
        grams = np.stack(
            [padded[start + shift : stop + shift] for shift in reversed(range(ORDER))],
            axis=1,
        )
        for position in range(ORDER - 2):
            leading_indices = offsets[:-1][np.diff(offsets) > position] + position
            grams[
                leading_indices[(leading_indices >= start) & (leading_indices < stop)]
                - start,
                position + 2 :,
            ] = 0
        yield grams.view(np.int64).ravel(), offsets.clip(start, stop) - start


def estimate(
    counts_df: DataFrame, key: Sequence[str], max_ngrams: int
) -> dict[tuple, CharacterModel]:
    """Estimate one model per value of `key` from the count `n` of each highest-order `gram`.

    Counts, continuation counts, totals and discounts are computed exactly, before pruning. Models that differ only in
    the last column of `key` form a group with a shared budget of `max_ngrams`. A group within budget is not pruned.
    Otherwise its small tables are kept in full and the large ones split the remaining budget equally, keeping their
    most frequent n-grams. Pruned probability mass backs off to the next lower order, so distributions still sum to one.
    """
    table_cols = [*key, "order"]
    adjusted_df = materialize_as_parquet(
        _adjusted_counts(materialize_as_parquet(counts_df, "ngrams"), key), "kneser-ney"
    )
    # Counts of 1 and 2 get their own frequency bins; above that, bin boundaries grow by about 20% each.
    histogram_df = adjusted_df.groupBy(*table_cols, floor(4 * log2("n"))).agg(
        F.min("n"), count("*")
    )
    bin_sizes = defaultdict(dict)
    for *table_key, _, min_count, size in histogram_df.collect():
        bin_sizes[tuple(table_key)][min_count] = size

    budgets = {}
    for _, table_keys in groupby(sorted(bin_sizes), lambda table_key: table_key[:-2]):
        table_sizes = {
            table_key: sum(bin_sizes[table_key].values()) for table_key in table_keys
        }
        budgets |= dict.fromkeys(
            table_sizes, _max_table_size(sorted(table_sizes.values()), max_ngrams)
        )
    thresholds = [
        (*table_key, i, *_pruning_thresholds(bin_sizes[table_key], budgets[table_key]))
        for i, table_key in enumerate(sorted(bin_sizes))
    ]
    schema = adjusted_df.select(*table_cols).schema.add("table", "integer")
    schema = (
        schema.add("cutoff", "long")
        .add("edge", "long")
        .add("lanes", "long")
        .add("spare", "long")
    )
    joined_df = adjusted_df.join(
        broadcast(create_local_df(counts_df.sparkSession, thresholds, schema)),
        table_cols,
    )
    retained_df = joined_df.filter("n >= cutoff")
    if any(remaining_budget for *_, remaining_budget in thresholds):
        retained_df = retained_df.unionByName(_top_boundary_ngrams(joined_df))
    table_ids, grams, n, totals = (
        values.to_numpy()
        for values in retained_df.select("table", "gram", "n", "total").toArrow()
    )

    models = defaultdict(lambda: CharacterModel([], []))
    for i, table_key in enumerate(sorted(bin_sizes)):
        in_table = table_ids == i
        n1 = bin_sizes[table_key].get(1)
        n2 = bin_sizes[table_key].get(2)
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else DEFAULT_DISCOUNT
        discounted_probs = (n[in_table] - discount) / totals[in_table]
        contexts, context_indices = np.unique(
            _context(grams[in_table]), return_inverse=True
        )
        backoff_weights = np.maximum(
            1 - np.bincount(context_indices, discounted_probs), np.finfo(float).eps
        )
        models[table_key[:-1]].shares.append(
            SortedTable.of(grams[in_table], discounted_probs)
        )
        models[table_key[:-1]].leftovers.append(
            SortedTable.of(contexts, backoff_weights)
        )
    return dict(models)


def _adjusted_counts(counts_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return n-grams of all orders with their context `total`. For lower orders, `n` counts distinct predecessors."""
    suffix_masks = lit(SUFFIX_MASKS)
    continuations_df = (
        counts_df.withColumn("order", explode(sequence(lit(1), lit(ORDER - 1))))
        .select(
            *key,
            "order",
            col("gram").bitwiseAND(F.get(suffix_masks, "order")).alias("longer"),
        )
        .distinct()
        .groupBy(
            *key,
            "order",
            col("longer")
            .bitwiseAND(element_at(suffix_masks, col("order")))
            .alias("gram"),
        )
        .agg(count("*").alias("n"))
    )
    # Window partitions are bounded because a context has at most one row per symbol.
    context_window = Window.partitionBy(
        *key, "order", shiftrightunsigned("gram", SYMBOL_BITS)
    )
    all_orders_df = counts_df.withColumn("order", lit(ORDER)).unionByName(
        continuations_df
    )
    return all_orders_df.withColumn("total", F.sum("n").over(context_window))


def _max_table_size(table_sizes: Sequence[int], budget: int) -> int:
    """Return the per-table n-gram limit when the tables share `budget`. `table_sizes` must be sorted ascending."""
    for i, size in enumerate(table_sizes):
        if size > (limit := budget // (len(table_sizes) - i)):
            return limit
        budget -= size
    return table_sizes[-1]


def _pruning_thresholds(
    bin_sizes: dict[int, int], budget: int
) -> tuple[int | None, int | None, int | None, int]:
    """Compute the thresholds that prune a table to `budget`, given `bin_sizes` keyed by each bin's minimum count.

    Return the lowest count from which all bins fit (None if none does), the minimum count of the first bin that does
    not fit and the number of hash partitions to rank it in (both None if all fit), and the budget left for that bin.
    """
    cutoff = None
    for min_count in sorted(bin_sizes, reverse=True):
        if bin_sizes[min_count] > budget:
            return cutoff, min_count, -(-bin_sizes[min_count] // LANE_NGRAMS), budget
        cutoff = min_count
        budget = budget - bin_sizes[min_count]
    return cutoff, None, None, 0


def _top_boundary_ngrams(df: DataFrame) -> DataFrame:
    """Fill each table's `spare` budget with the most frequent boundary-bin n-grams, evenly across hash partitions."""
    boundary_df = df.filter("n >= edge AND (cutoff IS NULL OR n < cutoff)")
    boundary_df = boundary_df.withColumn("lane", pmod(xxhash64("gram"), "lanes"))
    rank_window = Window.partitionBy("table", "lane").orderBy(
        desc("n"), xxhash64("gram"), "gram"
    )
    ranked_df = boundary_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter("rank <= (spare + lane) DIV lanes").drop("lane", "rank")


def _context(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) >> SYMBOL_BITS).view(np.int64)


def _hash(keys: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing: multiply by an odd constant, 2**64 divided by the golden ratio."""
    return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
