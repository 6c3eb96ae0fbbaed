"""Pack documents into training sequences by minimum bin slack, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so packing is planned on a histogram of piece lengths. The histogram has at
most `capacity` entries regardless of corpus size, so one global plan covers the corpus and avoids a partially filled
final sequence in every partition. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortmill.functions.text import quoted
from cohortmill.llm.batches import (
    positions_within_groups,
    broadcast_model,
    slice_bounds,
)
from cohortmill.llm.frames import select_id_and_text
from cohortmill.llm.vocabulary import Tokens, Vocabulary
from cohortmill.runtime import create_local_df, materialize_as_parquet

_SLOT_SCHEMA = "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, per_sequence bigint, place bigint"


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split only the documents that exceed `capacity`.

    Returns `doc_id`, `piece` (0-based), `start` (offset in the document), `length` and the packed `ids`. Every piece
    except a document's last is full. A null or empty text yields one piece containing only the end id. Every row is
    treated as a document, even if its id is null or duplicated. Other columns are ignored; empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = select_id_and_text(docs, doc_id, text)
    vocabulary_bc = broadcast_model(docs.sparkSession, vocabulary)

    def chunk_batches(batches):
        for batch in batches:
            for start, stop in slice_bounds(batch["text"]):
                tokens = vocabulary_bc.value.encode(
                    batch["text"][start:stop]
                ).ending_in(end_id)
                n_pieces = -(-tokens.counts // capacity)
                doc_idx = np.repeat(np.arange(stop - start), n_pieces)
                piece_idx = positions_within_groups(n_pieces)
                pieces = Tokens(
                    tokens.ids,
                    np.append(
                        tokens.offsets[doc_idx] + piece_idx * capacity, len(tokens.ids)
                    ),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(start + doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": pieces.counts,
                        "ids": pieces.packed(),
                    }
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Raises ValueError unless every `length` is between 1 and `capacity`. Sequences are numbered from 0 and filled
    contiguously from offset 0. Ties in length are broken by `key`, so the result does not depend on partitioning. Rows
    with null or duplicate keys get their own slots, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    length = col("length").cast("long")
    counts = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    tiebreak = struct(*map(quoted, key))
    hashed_df = pieces.select(
        struct("*").alias("row"),
        length.alias("length"),
        xxhash64(tiebreak).alias("draw"),
    )
    # Safe to broadcast: the plan's size is bounded by the capacity (see `minimum_slack_patterns`).
    slots = broadcast(
        create_local_df(spark, _assign_slots(counts, capacity), _SLOT_SCHEMA)
    )
    assigned_df = (
        _rank_within_length(hashed_df, counts)
        .join(slots, "length")
        .filter(expr("rank BETWEEN first_rank AND last_rank"))
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "place + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build the training sequences: `sequence_id`, `n_tokens`, packed `ids`, and `pieces` for attention masking."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def minimum_slack_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Greedily fill sequences, yielding each pattern of piece lengths and the number of sequences that use it.

    Each pattern starts with the longest remaining piece, which must be placed anyway, and adds the combination of other
    pieces that leaves the least slack. The pattern stays optimal while its pieces are available, so it is applied as
    many times as possible in one step. This at least halves the remaining count of one length and leaves less of it
    than the pattern needs, so the number of patterns is a small multiple of `capacity` regardless of the counts.
    """
    remaining = Counter(counts)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = Counter(
            [longest, *best_subset_sum(lengths, remaining, capacity - longest)]
        )
        remaining[longest] += 1
        repeats = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            remaining[length] -= per_sequence * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def best_subset_sum(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the available piece lengths with the largest sum not exceeding `capacity`. `lengths` must be ascending.

    Reachable sums are tracked in a bitset: bit `s` is set if a subset of the pieces seen so far sums to `s`. Long
    pieces are tried first and the search stops at an exact fit, which saves short pieces for gaps only they can fill.
    """
    capacity_mask = (2 << capacity) - 1
    sums = 1
    steps = []
    for i in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[i]
        for _ in range(min(available[length], capacity // length)):
            steps.append((length, sums))
            sums |= (sums << length) & capacity_mask
        if sums >> capacity:
            break
    total, selected = sums.bit_length() - 1, []
    for length, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _assign_slots(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row per pattern and length, mapping a rank range to its sequences and start offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(counts, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats - 1, sequence_id, count, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Assign each row a 0-based rank among rows of the same length.

    The n rows of each length are hashed into sqrt(n) buckets (lanes), ranked within each, and offset by the row count
    of the preceding buckets. Even if one length has a third of all rows, partitions of both windows stay at about
    sqrt(n) rows.
    """
    lanes = [(length, int(count**0.5)) for length, count in counts.items()]
    bucketed_df = df.join(
        broadcast(
            create_local_df(df.sparkSession, lanes, "length bigint, lanes bigint")
        ),
        "length",
    )
    bucketed_df = bucketed_df.withColumn("lane", pmod("draw", "lanes"))
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    lane_offsets = (
        bucketed_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", rows_before.alias("before"))
    )
    rank_in_lane = row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    ranked_df = bucketed_df.withColumn("in_lane", rank_in_lane).join(
        lane_offsets, ["length", "lane"]
    )
    return ranked_df.select(
        "row", "length", (col("before") + col("in_lane") - 1).alias("rank")
    )
