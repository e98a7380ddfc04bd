"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, make_valid_utf8, nullif, when

# Fallback level for a missing or unknown category.
OTHER = "OTRO"

# Any character without the Unicode property White_Space, which also covers no-break and em spaces.
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"

# All Unicode White_Space characters. Trimming with this list is several times faster than using a regex.
WHITESPACE_CHARS = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Invalid UTF-8 bytes become U+FFFD."""
    return btrim(make_valid_utf8(text), lit(WHITESPACE_CHARS))


def null_if_blank(text: Column) -> Column:
    """Replace empty or whitespace-only text with null; leave other text unchanged, including its padding."""
    return when(text.rlike(NON_WHITESPACE_PATTERN), text)


def category_level(text: Column) -> Column:
    """Trim a categorical value, mapping null and blank values to ``OTHER``."""
    return coalesce(nullif(strip_whitespace(text), lit("")), lit(OTHER))
