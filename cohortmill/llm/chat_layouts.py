"""Convert chat records in various JSON layouts to canonical turns, using only built-in Spark functions.

A record's schema is the set of paths to its values, such as `$.messages[].role`. The layout is selected by hashing
only the paths known to some layout, so field order and extra fields do not matter. Layouts declare where their turns
are, so supporting another dataset only requires a new `Layout`, with no parsing code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from cohortmill.functions.text import null_to_empty, quoted
from cohortmill.llm.frames import evaluate_once, with_struct_fields


@dataclass(frozen=True)
class SingleTurn:
    """A turn with a fixed role and the text at `path`. Any text at `more` is appended after a blank line.

    An `optional` turn is omitted when its text is missing or null.
    """

    role: str
    path: str
    more: str | None = None
    optional: bool = False

    def shapes(self) -> list[set[str]]:
        """Return the sets of JSON paths that match this part."""
        return [
            {self.path},
            *([{self.path, self.more}] if self.more else []),
            *([set()] if self.optional else []),
        ]

    def turns(self, record: Column) -> Column:
        main_text = _string_at(record, self.path)
        extra_texts = (
            [nullif(_string_at(record, self.more), lit(""))] if self.more else []
        )
        turn = make_turn(lit(self.role), concat_ws("\n\n", main_text, *extra_texts))
        return array_compact(
            array(when(main_text.isNotNull() | lit(not self.optional), turn))
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per item of the array at `path`. `role` and `text` are paths relative to the item."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[set[str]]:
        """Return the sets of JSON paths that match this part. An empty or null array has only its own path."""
        role_path = f"{self.path}[].{self.role}"
        text_path = f"{self.path}[].{self.text}"
        return [{role_path, text_path}, {self.path}]

    def turns(self, record: Column) -> Column:
        def item_to_turn(item):
            role = _string_at(item, f"$.{self.role}")
            return make_turn(
                coalesce(_map_lookup(role, self.role_names), role),
                _string_at(item, f"$.{self.text}"),
            )

        return transform(
            coalesce(try_variant_get(record, self.path, "array<variant>"), array()),
            item_to_turn,
        )


@dataclass(frozen=True)
class Layout:
    """The ordered parts of a conversation. Paths in `ignores` are allowed even though another layout reads them."""

    name: str
    parts: tuple[SingleTurn | TurnList, ...]
    ignores: tuple[str, ...] = ()

    def shapes(self) -> Iterator[frozenset[str]]:
        extras = [
            extra
            for size in range(len(self.ignores) + 1)
            for extra in combinations(self.ignores, size)
        ]
        return (
            frozenset(chain(*path_sets))
            for path_sets in product(extras, *(part.shapes() for part in self.parts))
        )


_SYSTEM = SingleTurn("system", "$.system", optional=True)

# Common layouts of published instruction and chat datasets.
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM, TurnList("$.messages", "role", "content")),
        ignores=("$.prompt",),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM,
            TurnList(
                "$.conversations",
                "from",
                "value",
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "dialog", (_SYSTEM, TurnList("$.dialog.turns", "author.role", "content.text"))
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            SingleTurn("user", "$.instruction", "$.input"),
            SingleTurn("assistant", "$.output"),
        ),
    ),
    Layout(
        "completion",
        (
            _SYSTEM,
            SingleTurn("user", "$.prompt"),
            SingleTurn("assistant", "$.completion"),
        ),
    ),
    Layout(
        "response",
        (
            _SYSTEM,
            SingleTurn("user", "$.prompt"),
            SingleTurn("assistant", "$.response"),
        ),
    ),
    Layout(
        "question",
        (
            _SYSTEM,
            SingleTurn("user", "$.question"),
            SingleTurn("assistant", "$.answer"),
        ),
    ),
)


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct. A null role or text becomes an empty string."""
    return struct(null_to_empty(role).alias("role"), null_to_empty(text).alias("text"))


def to_turns(
    df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, record: str = "record"
) -> DataFrame:
    """Parse each JSON record and add these columns, replacing any of the same name:

    schema_fingerprint  a hash of all the record's paths; group by it to profile a dataset's schemas
    layout              the name of the matching layout
    turns               the conversation, as an array of `role` and `text` structs

    There is no fallback: a record that matches no layout, or mixes two, gets a null layout and null turns. Null or
    invalid JSON also gets a null fingerprint. Duplicate rows get the same result, and empty input returns no rows.
    """
    layout_by_hash, known_paths = {}, set()
    for layout in layouts:
        for path_set in layout.shapes():
            known_paths |= path_set
            if (
                existing := layout_by_hash.setdefault(
                    _hash_paths(path_set), layout.name
                )
            ) != layout.name:
                raise ValueError(
                    f"the layouts {existing} and {layout.name} both claim the paths {sorted(path_set)}"
                )
    max_depth = 1 + max(path.count(".") + path.count("[") for path in known_paths)

    def apply_layout(parsed, paths):
        def build_result(layout_name):
            turns = [
                when(
                    layout_name == candidate.name,
                    concat(*(part.turns(parsed) for part in candidate.parts)),
                )
                for candidate in layouts
            ]
            return struct(
                when(parsed.isNotNull(), _fingerprint(paths)).alias(
                    "schema_fingerprint"
                ),
                layout_name.alias("layout"),
                coalesce(*turns).alias("turns"),
            )

        return evaluate_once(
            _map_lookup(
                _fingerprint(array_intersect(paths, lit(sorted(known_paths)))),
                layout_by_hash,
            ),
            build_result,
        )

    def convert_record(parsed):
        return evaluate_once(
            field_paths(parsed, lit("$"), max_depth),
            lambda paths: apply_layout(parsed, paths),
        )

    return with_struct_fields(
        df, evaluate_once(try_parse_json(col(quoted(record))), convert_record)
    )


def collect_turns(
    df: DataFrame,
    conv_id: str = "conv_id",
    order_by: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Aggregate a table with one row per turn into `conv_id` and an ordered `turns` array.

    A conversation is one training example and must fit in one row. Duplicate rows are kept as separate turns. Null
    positions sort last, ties are broken by role and text, and rows with a null ID form one conversation.
    """
    position = col(quoted(order_by))
    entry = struct(
        position.isNull(),
        position,
        make_turn(col(quoted(role)), col(quoted(text))).alias("said"),
    )
    entries_df = df.select(col(quoted(conv_id)).alias("conv_id"), entry.alias("entry"))
    return entries_df.groupBy("conv_id").agg(
        sort_array(collect_list("entry"))["said"].alias("turns")
    )


def field_paths(value: Column, path: Column, max_depth: int) -> Column:
    """Return the distinct leaf paths of a variant, prefixed with `path` and truncated at `max_depth` levels."""
    if max_depth == 0:
        return array(path)

    def make_child(segment, child_value):
        return struct(concat(path, segment).alias("path"), child_value.alias("value"))

    fields = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    children = coalesce(
        transform(
            fields,
            lambda entry: make_child(concat(lit("."), entry["key"]), entry["value"]),
        ),
        transform(
            try_variant_get(value, "$", "array<variant>"),
            lambda item: make_child(lit("[]"), item),
        ),
    )
    child_paths = flatten(
        transform(
            children,
            lambda child: field_paths(child["value"], child["path"], max_depth - 1),
        )
    )
    return evaluate_once(
        child_paths,
        lambda paths: when(F.size(paths) > 0, array_distinct(paths)).otherwise(
            array(path)
        ),
    )


def _hash_paths(paths: frozenset[str]) -> str:
    """Compute the same hash as `_fingerprint`, on the driver."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _fingerprint(paths: Column) -> Column:
    return substring(sha2(array_join(sort_array(paths), "\n"), 256), 1, 16)


def _string_at(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "string")


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(
        create_map(*map(lit, chain(*mapping.items()))).cast("map<string,string>"), key
    )
