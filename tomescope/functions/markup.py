"""Convert sellers' HTML descriptions to plain text using native Spark functions (no Python UDFs)."""

from __future__ import annotations

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from tomescope.functions.expressions import bind
from tomescope.functions.text import strip_whitespace

# Every alternative is possessive and accepts end of input, so matching takes linear time on malformed HTML.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_COMMENT = r"!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = rf"(script|style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>]){_ATTRIBUTES}>?|\z)"
_START_TAG = rf"[a-z]{_ATTRIBUTES}>?"
_END_TAG = rf"/(?:[a-z]{_ATTRIBUTES}|[^>]*+)>?"
_DECLARATION = r"[!?][^>]*+>?"
_MARKUP = rf"<(?:{_END_TAG}|{_SCRIPT_OR_STYLE}|{_START_TAG}|{_COMMENT}|{_DECLARATION})"
_NEXT_TEXT = rf"(?is)(?:{_MARKUP}\s*+)*+((?:[^<]++|<(?![a-z/!?]))*+)"
_TEXT_GROUP = 2

# Matches an entity after its ampersand: '#39;', '#x27;' or 'amp;'. The semicolon is optional, as in browsers.
_ENTITY = r"^(?:#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z0-9]+);?"


def _build_entity_table() -> str:
    """Build a JSON object of named HTML entities, common ones first because Spark map lookups are linear."""
    names = sorted(
        html5, key=lambda name: name2codepoint.get(name.rstrip(";"), 0x110000)
    )
    return json.dumps({name: html5[name] for name in names}, separators=(",", ":"))


_ENTITY_TABLE = _build_entity_table()

# HTML decodes numeric references 128 to 159 as Windows-1252 rather than as control characters.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    # Prepend a byte order mark (BOM) so that the decoder does not mistake the character for one and drop it.
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
    return (
        when(code.between(128, 159), substring(lit(_WINDOWS_1252), code - 127, 1))
        .when(is_valid, decode(utf32, "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def _decode_entity(entity: Column) -> Column:
    """Decode an entity given without its leading ampersand; return null if it is unknown."""
    digits = regexp_replace(entity, r"^#[xX]?0*|;", "")
    hex_as_decimal = when(length(digits) <= 6, conv(digits, 16, 10))
    code = (
        when(entity.rlike("^#[xX]"), hex_as_decimal).otherwise(digits).try_cast("int")
    )
    named_entity_text = try_element_at(
        from_json(lit(_ENTITY_TABLE), "map<string, string>"), entity
    )
    return when(entity.startswith("#"), bind(code, _decode_code_point)).when(
        entity != "", named_entity_text
    )


def _decode_after_ampersand(part: Column) -> Column:
    decoded = bind(
        regexp_extract(part, _ENTITY, 0),
        lambda entity: concat(_decode_entity(entity), substr(part, length(entity) + 1)),
    )
    return coalesce(decoded, concat(lit("&"), part))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities once: '&amp;lt;' becomes '&lt;'. Unknown names are left unchanged."""
    parts = transform(
        split(text, "&"),
        lambda part, index: when(index == 0, part).otherwise(
            _decode_after_ampersand(part)
        ),
    )
    return when(text.contains("&"), array_join(parts, "")).otherwise(text)


def strip_html(html: Column) -> Column:
    """Extract the visible text from an HTML fragment; return null for null or empty input.

    Tags, comments, declarations, scripts and styles are removed. Each text segment between them is
    decoded and trimmed, and the non-empty segments are joined with a single space.
    """
    segments = regexp_extract_all(html, lit(_NEXT_TEXT), _TEXT_GROUP)
    cleaned_segments = transform(
        segments, lambda segment: strip_whitespace(decode_entities(segment))
    )
    return when(html != "", array_join(array_remove(cleaned_segments, ""), " "))
