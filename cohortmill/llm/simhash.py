"""Near-duplicate detection with SimHash fingerprints and an inverted index of their bytes.

Fingerprints that differ in at most d bits have at least 8 - d of their 8 bytes in common, position by position. The
index lists the fingerprints that have each value at each position. The lists that a pair shares are tallied, pairs that
reach the guaranteed minimum are kept, and their distance is verified.

One index for the corpus would have only 2,048 lists, each a 256th of it. So the index is sharded on the values at three
positions, chosen so that any pair that can reach the minimum meets in some shard. Copies enter it once, and a shard
that near copies crowd beyond chance is cut into tiles of about an ordinary shard's size. No link is lost either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cohortmill.functions.text import quoted
from cohortmill.llm.batches import (
    apply_in_batches,
    positions_within_groups,
    run_starts,
    split_by_size,
    rebatch_by_key,
)
from cohortmill.llm.components import EDGES, connected_components, star_edges
from cohortmill.llm.frames import select_id_and_text, read_text_column
from cohortmill.operators.relational import deduplicate, skew_aware_join
from cohortmill.runtime import materialize_as_parquet

SEED = 42
FINGERPRINT_BYTES = 8
SHARD_BYTES = 3
# A shard of more than two parts is dealt into parts of at least about this many fingerprints; a tile is two parts.
MIN_PART_SIZE = 256

_SHINGLE_BATCH_SIZE = 2**16
_POSTING_BATCH_SIZE = 2**17
_MEETINGS_AT_ONCE = 2**20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text that is not null, as a signed integer.

    Words lie between ASCII white space, with A to Z in lower case. A bit is set if it is set in more than half of the
    XXH64 hashes of the shingles, repeats included. A text of fewer words is one shingle, and one of none gives 0.
    """

    def of_text(content: bytes) -> np.ndarray:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, at, None)
                    for at in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            ones += (
                np.unpackbits(hashes[at : at + _SHINGLE_BATCH_SIZE].view(np.uint8))
                .reshape(-1, 64)
                .sum(0, np.int32)
            )
        return np.packbits(2 * ones > len(hashes)).view(np.int64)

    def of_texts(texts):
        return pa.array(
            np.concatenate(
                [of_text(content) for content in texts.cast(pa.binary()).to_pylist()]
            )
        )

    return apply_in_batches(of_texts, text, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id`: the least id reachable in steps of at most `max_distance` bits.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Every row gets a result, also one
    whose id is null or repeats; a null id names a component only if it has no other. Other columns are ignored, and an
    empty table gives no rows.
    """
    texts = select_id_and_text(docs, doc_id, text)
    signed = texts.select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize_as_parquet(signed, "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep, with all its columns, the document with the least id of each of the `near_duplicate_groups`.

    Documents are dropped by their id, so one without an id stays. Of rows equal in id and text, one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
    is_redundant = count_if(col("doc_id") != col("component_id")) > 0
    by_id = groups.groupBy("doc_id").agg(
        is_redundant.alias("redundant"), count("*").alias("n_rows")
    )
    # Stored, the list has a known size: while it is small it is sent to the documents, which then need not move.
    listed = materialize_as_parquet(
        by_id.filter("redundant OR n_rows > 1"), "redundant"
    )

    identity = col(quoted(doc_id)).alias("doc_id"), xxhash64(
        read_text_column(text)
    ).alias("content")
    kept = docs.select(struct("*").alias("row"), *identity).join(
        listed.filter("redundant"), "doc_id", "left_anti"
    )
    if not listed.filter("NOT redundant").isEmpty():
        kept = deduplicate(kept, ["doc_id", "content"], "content")
    return kept.select("row.*")


def group_fingerprints(signed: DataFrame, max_distance: int) -> DataFrame:
    """Add `component_id` to a table of `doc_id` and `fingerprint`, which is read several times."""
    distinct = materialize_as_parquet(
        signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct"
    )
    roots = connected_components(
        build_edges(distinct.select("fingerprint"), max_distance)
    )

    # Most fingerprints have no neighbour, and each is its own root.
    rooted = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    rooted = materialize_as_parquet(
        rooted.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = skew_aware_join(rooted, names, ["root"], row_id="fingerprint").select(
        "fingerprint", "component_id"
    )
    return skew_aware_join(signed, named, ["fingerprint"], row_id="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def build_edges(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Edges that connect distinct fingerprints exactly as all their pairs within `max_distance` bits would."""
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}, or no shared byte is guaranteed"
        )
    shard = ["mask", "key"]
    masks = shard_masks(FINGERPRINT_BYTES - max_distance)
    postings = distinct.withColumn("mask", explode(lit(masks)))
    postings = postings.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))

    parts = ceil(count("*") / choose_part_size(distinct.count(), masks)).alias("parts")
    crowded = materialize_as_parquet(
        postings.groupBy(*shard).agg(parts).filter("parts > 2"), "crowded"
    )
    own = pmod(xxhash64("fingerprint"), "parts")
    others = array_remove(sequence(lit(0), col("parts") - 1), own)
    tiles = transform(
        others, lambda other: least(own, other) * col("parts") + greatest(own, other)
    )
    tiled = skew_aware_join(postings, crowded, shard, row_id="fingerprint").select(
        *shard, explode(coalesce(tiles, array(lit(0)))).alias("tile"), "fingerprint"
    )

    def link_tiles(batches):
        for table in rebatch_by_key(batches, [*shard, "tile"], _POSTING_BATCH_SIZE):
            mask, key, tile, values = (column.to_numpy() for column in table.columns)
            starts = run_starts(mask, key, tile)
            tile_of_row = np.repeat(starts, np.diff(starts, append=len(values)))
            nodes = roots = np.empty(0, np.int64)
            for one, other in find_close_pairs(values, mask, tile_of_row, max_distance):
                nodes, roots = star_edges(
                    np.append(nodes, one), np.append(roots, other)
                )
            yield pa.record_batch({"node": nodes, "root": roots})

    return (
        tiled.repartition(*shard, "tile")
        .sortWithinPartitions(*shard, "tile")
        .mapInArrow(link_tiles, EDGES)
    )


def shard_masks(min_shared: int) -> np.ndarray:
    """Sets of byte positions, as bit masks, such that any `min_shared` positions include one of the sets.

    The positions are dealt into so few groups that one group must hold enough of the shared ones: of five shared
    bytes, three lie in the same half.
    """
    size = min(SHARD_BYTES, min_shared)
    groups = np.array_split(
        np.arange(FINGERPRINT_BYTES), (min_shared - 1) // (size - 1) if size > 1 else 1
    )
    chosen = [
        positions
        for group in groups
        for positions in combinations(group.tolist(), size)
    ]
    return np.array(
        [sum(0xFF << 8 * at for at in positions) for positions in chosen], np.uint64
    ).view(np.int64)


def choose_part_size(n_fingerprints: int, masks: np.ndarray) -> int:
    """No less than the average shard, so that however large the corpus, only unusual shards repeat their postings."""
    return max(MIN_PART_SIZE, n_fingerprints >> int(_popcount(masks).min()))


def find_close_pairs(
    values: np.ndarray, masks: np.ndarray, tiles: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of fingerprints in the same tile that differ in at most `max_distance` bits, some at a time.

    The bytes under a tile's mask are shared by all its members. Each of the other positions gets posting lists. A pair
    is tallied with its later row, so a few rows at a time give whole tallies and memory never grows with the pairs.
    """
    index = [
        _build_posting_lists(values, masks, tiles, shift)
        for shift in range(0, 8 * FINGERPRINT_BYTES, 8)
    ]
    for start, stop in split_by_size(
        sum(n_before for *_, n_before in index), _MEETINGS_AT_ONCE
    ):
        meetings = []
        for members, first, n_before in index:
            later = np.repeat(np.arange(start, stop), n_before[start:stop])
            meetings.append(
                members[first[later] + positions_within_groups(n_before[start:stop])]
                * len(values)
                + later
            )
        pairs, tally = np.unique(np.concatenate(meetings), return_counts=True)
        one, other = np.divmod(pairs, len(values))
        is_candidate = (
            tally + _popcount(masks[one]) // 8 >= FINGERPRINT_BYTES - max_distance
        )
        one = values[one[is_candidate]]
        other = values[other[is_candidate]]
        is_close = _popcount(one ^ other) <= max_distance
        yield one[is_close], other[is_close]


def _build_posting_lists(
    values: np.ndarray, masks: np.ndarray, tiles: np.ndarray, shift: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lists of one position end to end, and for each row where its list starts and how many precede it there."""
    rows = np.flatnonzero(masks >> shift & 0xFF == 0)
    lists = tiles[rows] << 8 | values[rows] >> shift & 0xFF
    order = np.argsort(lists, kind="stable")
    members, (first, n_before) = rows[order], np.zeros((2, len(values)), np.int64)
    n_before[members] = positions_within_groups(
        np.diff(run_starts(lists[order]), append=len(rows))
    )
    first[members] = np.arange(len(rows)) - n_before[members]
    return members, first, n_before


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
