"""BPE encoding and decoding. Encoding uses tree concatenation to distribute very long texts across tasks.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded in parallel. When nodes
are merged, the tokens next to each split point may be wrong. A window around the split point is re-encoded, doubling
in size until its tokens exactly match those of each half over an overlap region on that side.

This is sufficient even inside a word of any length, because a token sequence is the BPE encoding of its text if every
adjacent pair is the encoding of its own text. Every node therefore has the same IDs as a single-pass encoding.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, sequence, sha2
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cohortmill.functions.text import quoted
from cohortmill.llm.batches import (
    apply_in_batches,
    sizes_to_offsets,
    broadcast_model,
    slice_bounds,
)
from cohortmill.llm.frames import select_id_and_text
from cohortmill.llm.vocabulary import JsonVocabulary, Tokens

LEAF_CHARS = 32_768
# Initial length in characters of each overlap region, and its distance from the split point and the window edge.
INITIAL_OVERLAP = 32


class Node(NamedTuple):
    """A text and its tokens, with one row of (ID, character offset, word-start flag) per token."""

    text: str
    tokens: np.ndarray

    @property
    def ids(self) -> np.ndarray:
        return self.tokens[:, 0].astype("<i4")

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens whose start offset is in [start, stop)."""
        return self.tokens[slice(*np.searchsorted(self.tokens[:, 1], [start, stop]))]

    def token_bytes(self) -> bytes:
        """Serialize tokens by column with delta-encoded offsets, which compresses several times better in a shuffle."""
        ids, offsets, starts_word = self.tokens.T
        return np.array(
            [ids, 2 * np.diff(offsets, prepend=0) + starts_word], "<i4"
        ).tobytes()

    @classmethod
    def from_bytes(cls, text: str, token_bytes: bytes) -> Node:
        ids, packed_deltas = np.frombuffer(token_bytes, "<i4").reshape(2, -1)
        return cls(
            text,
            np.column_stack(
                [ids, np.cumsum(packed_deltas // 2, dtype="<i4"), packed_deltas % 2]
            ),
        )


def encode(
    docs_df: DataFrame,
    vocabulary: JsonVocabulary,
    packed: bool = False,
    leaf_chars: int = LEAF_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id` and token `ids` per document, as an array or `packed` binary. `leaf_chars` does not affect them.

    A text of at most `leaf_chars` characters is a single leaf and is encoded without a shuffle. A null or empty text
    has no tokens. Every row gets a result, including rows with a null or duplicate ID. Other columns are ignored, and
    empty input returns no rows.
    """
    ids_type, to_arrow = (
        ("binary", Tokens.packed) if packed else ("array<int>", Tokens.as_lists)
    )
    texts_df = select_id_and_text(docs_df, doc_id, text)
    return _encode_documents(
        texts_df, vocabulary, leaf_chars, lambda _, tokens: to_arrow(tokens), ids_type
    ).toDF("doc_id", "ids")


def round_trip(
    docs_df: DataFrame,
    vocabulary: JsonVocabulary,
    leaf_chars: int = LEAF_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run a packed `encode` and `decode` in one Python worker per task, to show where a vocabulary is lossy."""

    def pack_and_decode(vocab, tokens):
        return pa.StructArray.from_arrays(
            [tokens.packed(), vocab.decode(tokens)], ["ids", "decoded"]
        )

    texts_df = select_id_and_text(docs_df, doc_id, text)
    return_type = "struct<ids binary, decoded string>"
    return _encode_documents(
        texts_df, vocabulary, leaf_chars, pack_and_decode, return_type
    ).select("doc_id", "root.*")


def decode(
    df: DataFrame, vocabulary: JsonVocabulary, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode an array or packed column of token IDs into `output`, replacing any existing column of that name.

    Special tokens are kept. A null input decodes to an empty string; null and unknown IDs are skipped.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)
    token_ids = col(quoted(ids))
    if df.select(token_ids).dtypes[0][1] != "binary":
        token_ids = F.filter(token_ids, lambda token_id: token_id >= 0)
    decoded = apply_in_batches(
        lambda batch: broadcast_vocab.value.decode(Tokens.from_arrow(batch)),
        token_ids,
        "string",
    )
    return df.withColumn(output, decoded)


def split_into_leaves(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively halve a text and yield its leaves from left to right."""
    if len(text) <= leaf_chars:
        yield text
    else:
        yield from split_into_leaves(text[: len(text) // 2], leaf_chars)
        yield from split_into_leaves(text[len(text) // 2 :], leaf_chars)


def encode_node(tokenizer: Tokenizer, text: str) -> Node:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    offsets = np.maximum.accumulate([start for start, _ in encoding.offsets])
    starts_word = np.diff(encoding.word_ids, prepend=-1) > 0
    return Node(
        text, np.column_stack([encoding.ids, offsets, starts_word]).astype("<i4")
    )


def merge_nodes(tokenizer: Tokenizer, nodes: Sequence[Node]) -> Node:
    """Merge consecutive nodes into a single node for the full text."""
    if len(nodes) == 1:
        return nodes[0]
    middle = len(nodes) // 2
    return join(
        tokenizer,
        merge_nodes(tokenizer, nodes[:middle]),
        merge_nodes(tokenizer, nodes[middle:]),
    )


def join(tokenizer: Tokenizer, left: Node, right: Node) -> Node:
    """Merge two adjacent nodes. The overlap check is skipped for a side once the window covers all of it."""
    text = left.text + right.text
    boundary = len(left.text)
    combined = Node(
        text, np.concatenate([left.tokens, _shift_offsets(right.tokens, boundary)])
    )
    overlap = max(
        [
            INITIAL_OVERLAP,
            *(
                2 * len(token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
    )
    while True:
        # Start on a token boundary to keep the window aligned with the left half in repetitive text.
        window_start = int(
            combined.between(0, boundary - 3 * overlap + 1)[-1:, 1].sum()
        )
        window_end = boundary + 3 * overlap
        window = Node(
            text,
            _shift_offsets(
                encode_node(tokenizer, text[window_start:window_end]).tokens,
                window_start,
            ),
        )
        start = boundary - overlap if window_start else 0
        stop = boundary + overlap if window_end < len(text) else window_end
        if (
            not window_start or _tokens_match(window, combined, start - overlap, start)
        ) and (
            stop == window_end or _tokens_match(window, combined, stop, stop + overlap)
        ):
            parts = (
                combined.between(0, start),
                window.between(start, stop),
                combined.between(stop, len(text) + 1),
            )
            return Node(text, np.concatenate(parts))
        overlap *= 2


def _tokens_match(node: Node, other: Node, start: int, stop: int) -> bool:
    """Check whether two nodes have the same tokens in a range.

    A range of only whitespace and combining marks never counts as a match, as normalizers treat such runs as a unit.
    """
    tokens = node.between(start, stop)
    has_base_char = any(
        not (char.isspace() or unicodedata.category(char)[0] == "M")
        for char in node.text[start:stop]
    )
    return (
        has_base_char
        and len(tokens) > 1
        and np.array_equal(tokens, other.between(start, stop))
    )


def _shift_offsets(tokens: np.ndarray, shift: int) -> np.ndarray:
    return tokens + np.array([0, shift, 0], "<i4")


def _encode_documents(
    texts_df: DataFrame,
    vocabulary: JsonVocabulary,
    leaf_chars: int,
    postprocess: Callable[[JsonVocabulary, Tokens], pa.Array],
    return_type: str,
) -> DataFrame:
    """Return `doc_id` and `root`, the result of applying `postprocess` to each document's token IDs."""
    if leaf_chars < 1 or not isinstance(vocabulary.tokenizer.model, BPE):
        raise ValueError(
            "tree concatenation needs a BPE vocabulary and leaves of at least one character"
        )
    broadcast_vocab = broadcast_model(texts_df.sparkSession, vocabulary)
    id_type = texts_df.schema["doc_id"].dataType.simpleString()

    def merge_leaves(leaves):
        leaves = leaves.sort_by("leaf")
        parts = zip(*(leaves[name].to_pylist() for name in ("text", "tokens")))
        ids = merge_nodes(
            broadcast_vocab.value.tokenizer, [Node.from_bytes(*part) for part in parts]
        ).ids
        root = postprocess(
            broadcast_vocab.value, Tokens(ids, sizes_to_offsets([len(ids)]))
        )
        return (
            leaves.select(["doc_id", "copies"]).slice(0, 1).append_column("root", root)
        )

    is_leaf = length("text") <= leaf_chars
    leaf_result = apply_in_batches(
        lambda batch: postprocess(
            broadcast_vocab.value, broadcast_vocab.value.encode(batch)
        ),
        "text",
        return_type,
    )
    merged_df = (
        _encode_leaves(texts_df.filter(~is_leaf), broadcast_vocab, leaf_chars)
        .groupBy("doc_id", "digest")
        .applyInArrow(
            merge_leaves, f"doc_id {id_type}, copies bigint, root {return_type}"
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    return (
        texts_df.filter(is_leaf)
        .select("doc_id", leaf_result.alias("root"))
        .union(merged_df.select("doc_id", "root"))
    )


def _encode_leaves(
    texts_df: DataFrame, broadcast_vocab: Broadcast, leaf_chars: int
) -> DataFrame:
    """Return one row per leaf, with its `tokens` and the number of identical input rows as `copies`."""

    def split_documents(batches):
        for batch in batches:
            for row_index, text in enumerate(batch["text"]):
                leaves = list(split_into_leaves(text.as_py(), leaf_chars))
                keys = batch.select(["doc_id", "digest"]).take(
                    [row_index] * len(leaves)
                )
                yield keys.append_column(
                    "leaf", pa.array(range(len(leaves)))
                ).append_column("text", pa.array(leaves))

    def encode_leaves(batches):
        for batch in batches:
            for start, stop in slice_bounds(batch["text"]):
                leaves = batch[start:stop]
                nodes = [
                    encode_node(broadcast_vocab.value.tokenizer, leaf)
                    for leaf in leaves["text"].to_pylist()
                ]
                yield leaves.append_column(
                    "tokens", pa.array([node.token_bytes() for node in nodes])
                )

    schema = f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, digest string, leaf bigint, text string"
    leaves_df = texts_df.withColumn("digest", sha2("text", 256)).mapInArrow(
        split_documents, schema
    )
    # This shuffle distributes each document's leaves across tasks and deduplicates the leaves of identical rows.
    deduplicated_df = leaves_df.groupBy(*leaves_df.columns).agg(
        count("*").alias("copies")
    )
    return deduplicated_df.mapInArrow(
        encode_leaves, f"{schema}, copies bigint, tokens binary"
    )
