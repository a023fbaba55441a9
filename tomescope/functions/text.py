"""Column functions for normalising and measuring sellers' free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

# Code points with the Unicode White_Space property.
_WHITESPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODES))


def capitalize_words(text: Column) -> Column:
    """Lowercase the text and capitalise each alphanumeric sequence, e.g. 'PRE-OWNED' becomes 'Pre-Owned'.

    Spark's `initcap` only treats spaces as word boundaries.
    """
    lowercased = lower(text)
    prefix = regexp_extract(lowercased, r"^[^\p{L}\p{N}]*", 0)
    words = regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), 0)
    capitalized = transform(
        words, lambda word: concat(upper(substring(word, 1, 1)), substr(word, lit(2)))
    )
    return concat(prefix, array_join(capitalized, ""))


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def word_count(text: Column) -> Column:
    """Count words as the number of ASCII whitespace sequences plus one."""
    return regexp_count(text, lit(r"\s+")) + 1


def safe_name(item_id: Column) -> Column:
    """Sanitise a listing ID for use as a file name by replacing '|' and '/' with underscores."""
    return translate(item_id, "|/", "__")


def parse_decimal(text: Column) -> Column:
    """Cast the text to double if the entire string is a plain decimal such as '-12.99', otherwise return null."""
    return when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))
