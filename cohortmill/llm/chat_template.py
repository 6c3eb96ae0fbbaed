"""Render canonical turns as training text with a loss mask, and parse them back, using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    zip_with,
)

from cohortmill.functions.text import null_to_empty, quoted
from cohortmill.llm.chat_layouts import make_turn
from cohortmill.llm.frames import evaluate_once, with_struct_fields


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat format that renders each turn as `role_start`, the role, `role_end`, the text and `turn_end`.

    These markers and the `reserved` strings are escaped in roles and texts, so that a speaker cannot close their turn
    and inject another. Escaping inserts a backslash after the first character, so `</s>` becomes `<\/s>`, and doubles
    existing backslashes. Removing each escape backslash restores the original exactly.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for token in self.controls:
            overlaps = any(token.startswith(token[i:]) for i in range(1, len(token)))
            if len(token) < 2 or "\\" in token or overlaps:
                raise ValueError(
                    f"{token!r} must have two characters or more, no backslash, and not overlap itself"
                )

    @property
    def controls(self) -> list[str]:
        return [
            marker.strip()
            for marker in (
                self.role_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    def escape(self, text: Column) -> Column:
        first_char_patterns = [
            rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in self.controls
        ]
        return regexp_replace(
            null_to_empty(text), "|".join([r"\\", *first_char_patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse `formatted` back into an array of turns."""

        def parse_turn(turn_text):
            parts = split(
                substr(turn_text, lit(len(self.role_start) + 1)),
                rf"\Q{self.role_end}\E",
                2,
            )
            return evaluate_once(
                parts,
                lambda pair: make_turn(
                    self.unescape(get(pair, 0)), self.unescape(get(pair, 1))
                ),
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""

        def extract_spans(content):
            slices = transform(
                loss_spans,
                lambda span: content.substr(
                    span["byte_start"] + 1, span["byte_length"]
                ),
            )
            return transform(
                slices, lambda span_bytes: self.unescape(span_bytes.cast("string"))
            )

        return evaluate_once(formatted.cast("binary"), extract_spans)


def render(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns: str = "turns",
) -> DataFrame:
    """Add the `formatted` text and its `loss_spans` to every row, replacing any columns with those names.

    Each turn of a trained role gets one span covering its text, with a zero-based `start` and a `length` in code
    points, and their equivalents in UTF-8 bytes. A null role, text or turn is rendered as empty. An empty array yields
    an empty string and a null array yields nulls. Duplicate rows get the same result, and empty input returns no rows.
    """

    def escape_turn(turn):
        return struct(
            concat(
                lit(template.role_start),
                template.escape(turn["role"]),
                lit(template.role_end),
            ).alias("head"),
            template.escape(turn["text"]).alias("body"),
            turn["role"].isin(*template.trained_roles).alias("trained"),
        )

    def build_text_and_spans(parts):
        def get_body_ranges(length_fn):
            """Return the start and length of each turn body, as measured by `length_fn`."""
            suffix_length = length_fn(lit(template.turn_end))
            ends = _running_totals(
                transform(
                    parts,
                    lambda part: length_fn(part["head"])
                    + length_fn(part["body"])
                    + suffix_length,
                )
            )
            lengths = transform(parts, lambda part: length_fn(part["body"]))
            return zip_with(
                ends,
                lengths,
                lambda end, length: array(end - suffix_length - length, length),
            )

        def make_span(char_range, byte_range):
            fields = {
                "start": char_range[0],
                "length": char_range[1],
                "byte_start": byte_range[0],
                "byte_length": byte_range[1],
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        turn_texts = transform(
            parts,
            lambda part: concat(part["head"], part["body"], lit(template.turn_end)),
        )
        spans = zip_with(
            get_body_ranges(F.length), get_body_ranges(octet_length), make_span
        )
        return struct(
            array_join(turn_texts, "").alias("formatted"),
            F.filter(spans, lambda _, i: parts[i]["trained"]).alias("loss_spans"),
        )

    return with_struct_fields(
        conversations,
        evaluate_once(transform(col(quoted(turns)), escape_turn), build_text_and_spans),
    )


def audit(rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add digests of the training input, computed only from `formatted` and `loss_spans`.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a line feed. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss mask. If these match the digests of the source, formatting
    neither dropped nor injected content.
    """

    def compute_digests(parsed):
        transcript = transform(
            parsed["turns"],
            lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
        )
        return struct(
            array_size(parsed["turns"]).cast("long").alias("n_turns"),
            sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
            F.length(parsed["trained"]).cast("long").alias("loss_chars"),
            sha2(parsed["trained"], 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )

    trained_text = array_join(
        template.trained_texts(col("formatted"), col("loss_spans")), ""
    )
    parsed = struct(
        template.parse(col("formatted")).alias("turns"), trained_text.alias("trained")
    )
    return with_struct_fields(rendered_df, evaluate_once(parsed, compute_digests))


def _running_totals(sizes: Column) -> Column:
    """Compute prefix sums by doubling the stride at each step. Appending one element at a time would be quadratic."""

    def add_shifted_totals(totals, step):
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(size(sizes) + 1).cast("int")), sizes, add_shifted_totals
    )
