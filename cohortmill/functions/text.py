"""Trimming and blank checks that handle all Unicode whitespace. Spark's `trim` only removes spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, lit, substring, when

# The characters with the Unicode property White_Space, and a regex matching zero or more of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
PADDING = r"\p{IsWhite_Space}*+"


def quoted(name: str) -> str:
    """Quote a column name with backticks, since source headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace.

    Most values begin and end with a visible ASCII character, and checking for that is much cheaper than trimming.
    """
    column = col(text) if isinstance(text, str) else text
    is_trimmed = column.between("!", "~") & substring(column, -1, 1).between("!", "~")
    return when(is_trimmed, column).otherwise(btrim(column, lit(WHITE_SPACE)))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return null_to_empty(text).rlike(rf"^{PADDING}\z")
