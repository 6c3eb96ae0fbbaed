"""Small synthetic corpora and edge-case rows for tests."""

from __future__ import annotations

import os
import random
import struct
from functools import cache

from tokenizers import Tokenizer

from cohortmill.runtime import create_local_df

# Syllables of four synthetic languages.
SYLLABLES = {
    "north": ["ska", "vin", "dr", "ø", "hol", "mek", "tr", "y"],
    "south": ["la", "mi", "no", "que", "sa", "ré", "io", "pa"],
    "east": ["zhu", "xi", "ang", "wo", "qi", "fen", "ju", "bei"],
    "west": ["ough", "th", "wy", "ck", "ble", "ph", "gg", "dd"],
}


def generate_text(seed, n_words, language="south"):
    """Generate synthetic text with eight sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 7]).capitalize() + "." for i in range(0, n_words, 7)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 8]) for i in range(0, len(sentences), 8)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "same text twice, it's so.",
    "same text twice, it's so.",
    "12345 !!! ... 6.7",
    "before<|endoftext|>after \n <|endoftext|> <|startoftext|>",
    "İstanbul ΟΔΟΣ é á̖ ß  x  y 漢字 😀 \x00\x1c z",
    "x" * 3000,
    generate_text(1, 12_000),
]


def documents(spark, texts, ids=None):
    """Create a multi-partition documents DataFrame, with IDs starting at 0 unless `ids` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *[f"map('clash', 1) AS `{name}`" for name in (*names, "odd.name")]
    )


@cache
def library(name):
    """Load a reference tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)
