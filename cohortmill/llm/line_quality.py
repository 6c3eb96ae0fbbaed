"""Line-level quality filtering: remove lines that fail a rule, then reject documents with too much text removed.

Words are split on ASCII whitespace and lines on line feeds. Every metric covers the full text. Each task evaluates all
lines in a batch of documents at once, using RE2 patterns, which run in linear time. No shuffle is required.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from cohortmill.llm.batches import apply_in_batches, binary_array, sizes_to_offsets
from cohortmill.llm.frames import read_text_column, with_struct_fields, with_temp_column

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
# Terminal punctuation or a trailing colon. Latin marks must precede whitespace or end the line; others match anywhere.
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:[[:space:]]|\z)|:[[:space:]]*\z|[。！？؟۔।።]"""
# Delimiter between menu or breadcrumb items.
SEPARATOR = r"[[:space:]][|»›·•>][[:space:]]"

# Link and button labels, treated as navigation when they make up a whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from legal footers, consent banners and placeholders, treated as boilerplate in short lines.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)

_ASSESSMENT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean,
    removed_lines struct<navigation bigint, boilerplate bigint, punctuation bigint>, removed_chars bigint,
    clean_text string, kept boolean
"""
# Odd multiplier for the polynomial hash: 2**64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_symbol_percent: int = 10
    max_exclamation_runs: int = 2
    max_menu_item_chars: int = 30
    max_boilerplate_chars: int = 200
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    max_removed_percent: int = 40
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def line_failures(
        self, lines: pa.Array, n_chars: np.ndarray, n_symbols: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return a mask of failing lines per rule, in evaluation order, given per-line character and symbol counts."""
        is_menu = _count_matches(lines, SEPARATOR) >= np.maximum(
            2, n_chars / self.max_menu_item_chars - 1
        )
        return {
            "navigation": is_menu
            | _has_match(
                lines,
                rf"\A\P{{L}}*{_phrases_to_regex(self.navigation_labels)}\P{{L}}*\z",
            ),
            "boilerplate": (n_chars <= self.max_boilerplate_chars)
            & _has_match(lines, _phrases_to_regex(self.boilerplate_phrases)),
            "punctuation": ~_has_match(lines, SENTENCE_END)
            | (n_symbols * 100 > n_chars * self.max_symbol_percent)
            | (_count_matches(lines, "[!?][!?]+") > self.max_exclamation_runs),
        }


def assess(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add these columns to every row, replacing any of the same name:

    n_words, word_chars  number of words, and their total length in code points
    n_symbols            number of characters matching `SYMBOL`
    n_dup_lines          number of non-blank lines that duplicate an earlier line
    n_repeat_words       number of words in repeated windows of `repeat_window` words, including the first occurrence
    base_failed          whether the original text has too few words or too many repeated words
    removed_lines        number of lines removed by each rule
    removed_chars        number of code points in the removed lines
    clean_text           the remaining lines; blank lines are always retained
    kept                 true unless `base_failed` or more than `max_removed_percent` of the text was removed

    Null text is treated as empty: all its counts are 0 and it is not kept. Rows are evaluated independently, so
    duplicate rows get the same result and empty input returns no rows.
    """
    return with_struct_fields(docs, _assess_column(read_text_column(text), rules))


def filter_and_clean(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that `assess` keeps, with their text cleaned and all other columns unchanged."""
    assessed_df, assessment = with_temp_column(
        docs, _assess_column(read_text_column(text), rules)
    )
    return (
        assessed_df.filter(assessment["kept"])
        .withColumn(text, assessment["clean_text"])
        .drop(assessment)
    )


def _assess_column(text: Column, rules: QualityRules) -> Column:
    return apply_in_batches(
        lambda texts: _assess_batch(texts, rules), text, _ASSESSMENT_SCHEMA
    )


def _assess_batch(texts: pa.Array, rules: QualityRules) -> pa.Array:
    lines, text_indices = _parts(pc.split_pattern(texts, "\n"))
    n_chars = _length(lines)
    n_symbols = _count_matches(lines, SYMBOL)
    has_word = _has_match(lines, WORD_CHARACTER)

    def sum_by_text(values):
        return _sum_per_text(text_indices, values, len(texts))

    keep_mask = np.ones(len(lines), bool)
    removed_lines = {}
    for rule, fails_rule in rules.line_failures(lines, n_chars, n_symbols).items():
        is_removed = keep_mask & has_word & fails_rule
        removed_lines[rule] = sum_by_text(is_removed)
        keep_mask &= ~is_removed
    clean_lines = pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sum_by_text(keep_mask)), pa.int32()),
        lines.filter(keep_mask),
    )
    removed_chars = sum_by_text(n_chars * ~keep_mask)

    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(text_indices * len(lines) + _factorize(lines), return_index=True)[1]
    ] = False
    n_words, word_chars, n_repeat_words = _compute_word_metrics(
        texts, rules.repeat_window
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return _to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=sum_by_text(n_symbols),
        n_dup_lines=sum_by_text(is_duplicate),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        removed_lines=_to_struct_array(**removed_lines),
        removed_chars=removed_chars,
        clean_text=pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
        kept=~base_failed
        & (100 * removed_chars <= rules.max_removed_percent * _length(texts)),
    )


def _compute_word_metrics(texts: pa.Array, window_size: int) -> list[np.ndarray]:
    """Return per-text counts of words, code points in words, and words in repeated windows."""
    words, text_indices = _parts(pc.ascii_split_whitespace(texts))
    # Leading or trailing whitespace produces an empty token.
    is_word = (n_chars := _length(words)) > 0
    word_ids = _factorize(words)[is_word]
    text_indices = text_indices[is_word]
    starts = _find_repeated_windows(word_ids, text_indices, window_size)
    return [
        np.bincount(text_indices, minlength=len(texts)),
        _sum_per_text(text_indices, n_chars[is_word], len(texts)),
        _sum_per_text(
            text_indices[starts],
            np.minimum(np.diff(starts, append=len(word_ids)), window_size),
            len(texts),
        ),
    ]


def _find_repeated_windows(
    word_ids: np.ndarray, text_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the start indices of windows repeated within their text. Words are compared only when hashes match."""
    if len(word_ids) < window_size:
        return np.empty(0, np.intp)
    windows = sliding_window_view(word_ids.astype(np.uint32), window_size)
    hashes = text_indices[: len(windows)].astype(np.uint64)
    for column in windows.T:
        hashes *= _HASH_BASE
        hashes += column
    sorted_hashes = np.sort(hashes)
    has_duplicate_hash = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ).to_numpy(zero_copy_only=False)
    candidates = np.flatnonzero(
        has_duplicate_hash
        & (text_indices[: len(windows)] == text_indices[window_size - 1 :])
    )
    window_keys = np.column_stack(
        [text_indices[candidates].astype(np.uint32), windows[candidates]]
    ).ravel()
    window_ids = _factorize(
        binary_array(window_keys, np.arange(len(candidates) + 1) * (window_size + 1))
    )
    return candidates[np.bincount(window_ids)[window_ids] > 1]


def _parts(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array and return its elements along with each element's parent index."""
    return lists.flatten(), pc.list_parent_indices(lists).to_numpy()


def _sum_per_text(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(text_indices, values, n_texts).astype(np.int64)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode `values` as integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def _to_struct_array(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def _length(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts).to_numpy().astype(np.int64)


def _count_matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(texts, pattern).to_numpy().astype(np.int64)


def _has_match(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _phrases_to_regex(phrases: tuple[str, ...]) -> str:
    """Build a case-insensitive regex that matches any of `phrases`, or never matches if there are none."""
    return f"(?i:{'|'.join(map(re.escape, phrases))})" if phrases else r"[^\s\S]"
