"""Apply pretrained tokenizers to whole Arrow columns.

Token ids are represented either as `array<int>` or *packed*: one binary value of little-endian unsigned 32-bit
integers, which Spark moves without per-element overhead and which a training data loader can memory-map directly.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortmill.llm.batches import (
    apply_in_batches,
    binary_array,
    sizes_to_offsets,
    raw_bytes,
)

# Size limit of each worker's word-to-ids cache. Words that do not fit are re-encoded in every slice.
REMEMBERED_BYTES = 16 * 2**20

# Pre-tokenization regex used by lowercasing word-level BPE tokenizers. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Latin-1 letters with an optional leading space: a single word under either pre-tokenizer, and already in NFC.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts. The ids of text `i` are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, id_lists: Iterable[list[int]]) -> Tokens:
        ids, offsets = array("i"), array("q", [0])
        for id_list in id_lists:
            ids.fromlist(id_list)
            offsets.append(len(ids))
        return cls(np.asarray(ids, "<i4"), np.asarray(offsets))

    @classmethod
    def from_arrow(cls, values: pa.Array) -> Tokens:
        """Build from an Arrow array of id lists or packed ids, treating nulls as empty."""
        if pa.types.is_list(values.type):
            sizes = values.value_lengths().fill_null(0).to_numpy()
            return cls(
                values.flatten().to_numpy().astype("<i4", copy=False),
                sizes_to_offsets(sizes),
            )
        data, offsets = raw_bytes(values)
        return cls(data.view("<i4"), offsets // 4)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ending_in(self, end_id: int | None) -> Tokens:
        """Return the tokens with `end_id` appended to each text, or unchanged if `end_id` is None."""
        if end_id is None:
            return self
        return Tokens(
            np.insert(self.ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.ids)

    def packed(self) -> pa.Array:
        return binary_array(self.ids, self.offsets)


def pack_ids(ids: Column) -> Column:
    """Pack an `array<int>` column of token ids into binary. Nulls become empty values."""
    return apply_in_batches(
        lambda id_lists: Tokens.from_arrow(id_lists).packed(), ids, "binary"
    )


class Vocabulary:
    """A tokenizer that adds no special tokens and never truncates or pads. Only its file is serialized to executors."""

    library: str

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self):
        return type(self), (self.content,)

    @property
    def version(self) -> str:
        """A digest of the tokenizer file and the library version, since either can change the token ids."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode `texts`, which must not contain nulls, into token ids."""
        raise NotImplementedError


class PieceVocabulary(Vocabulary):
    """A tokenizer backed by a SentencePiece `.model` file."""

    library = "sentencepiece"

    def __init__(self, content: bytes):
        super().__init__(content)
        self.processor = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> Tokens:
        return Tokens.from_lists(
            self.processor.encode(texts.to_pylist(), num_threads=1)
        )


class JsonVocabulary(Vocabulary):
    """A tokenizer backed by a Hugging Face tokenizers `.json` file.

    When the config guarantees that no token crosses a word boundary, each distinct word is tokenized once and Arrow
    copies its ids to every occurrence. This produces the same ids several times faster.
    """

    library = "tokenizers"

    def __init__(self, content: bytes):
        super().__init__(content)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._spell, self._merge = (
            _get_word_normalizer(json.loads(content)),
            self.tokenizer.model.tokenize,
        )
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Tokens:
        if self._spell is None:
            return Tokens.from_lists(map(self._ids_of_text, texts.to_pylist()))
        data, text_offsets = raw_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        ids, offsets = Tokens.from_arrow(
            self._encode_words(binary_array(data, word_offsets))
        )
        return Tokens(ids, offsets[np.searchsorted(word_offsets, text_offsets)])

    def decode(self, tokens: Tokens) -> pa.Array:
        """Decode token ids into texts, keeping special tokens."""
        id_lists = (ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1]))
        return pa.array(
            [self.tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists],
            pa.string(),
        )

    def _ids_of_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_word(self, word: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(word):
            return [token.id for token in self._merge(self._spell(word))]
        return self._ids_of_text(word)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word. Cached words are dictionary-encoded first, so cache misses come last."""
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = (
            encoded.dictionary[n_cached:]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays(
            [self._ids, Tokens.from_lists(map(self._ids_of_word, new_words)).packed()]
        )
        if encoded.dictionary.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = encoded.dictionary, ids
        return ids.take(encoded.indices[n_cached:])


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a `.json` or `.model` tokenizer by absolute path, or by name from `folder` (default: `$TOKENIZER_DIR`)."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    class_by_suffix = {".json": JsonVocabulary, ".model": PieceVocabulary}
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"{name} is neither a tokenizers .json file nor a sentencepiece .model file"
        )
    return class_by_suffix[path.suffix](path.read_bytes())


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Splits between texts, at the start of a whitespace run, and between an ASCII letter and ASCII punctuation up to `/`.
    """
    candidates = np.flatnonzero(data[2:] <= ord("/")) + 2
    current = data[candidates]
    prev = data[candidates - 1]
    prev2 = data[candidates - 2]
    after_space = (prev <= ord(" ")) | (prev >= 0x80) & np.isin(
        prev2, _MULTIBYTE_SPACE_BYTES, kind="sort"
    )
    after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    ends_word = np.where(
        (current == ord(" ")) | (current == ord("\n")), ~after_space, after_letter
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[candidates[ends_word]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _get_word_normalizer(config: dict) -> Callable[[str], str] | None:
    """Return a function that normalizes a plain word for BPE, or None if splitting at `_word_offsets` may be unsafe."""
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    *splitters, last_step = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    lowercase = {"type": "Lowercase"} in normalizers
    drops_space = splitters == [_WORD_PRE_TOKENIZER]

    def is_split_safe(token):
        return min(token["content"]) > "/" and not any(
            token[flag] for flag in ("rstrip", "single_word", "normalized")
        )

    if not (
        all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, _WHITESPACE_NORMALIZER)
            for step in normalizers
        )
        and last_step["type"] == "ByteLevel"
        and not last_step["add_prefix_space"]
        and (not splitters if last_step.get("use_regex", True) else drops_space)
        and not config["model"].get("dropout")
        and all(
            is_split_safe(token) and not token["content"].isalpha()
            for token in config["added_tokens"]
        )
    ):
        return None

    # Byte-level BPE maps visible Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
    substitutes = map(chr, range(256, 512))
    alphabet = "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )

    def normalize_word(word):
        word = word.lstrip() if drops_space else word
        return codecs.charmap_decode(
            (word.lower() if lowercase else word).encode(), "strict", alphabet
        )[0]

    return normalize_word


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
