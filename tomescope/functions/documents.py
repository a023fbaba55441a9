"""JSON parsing for item documents and their aspects (named attributes such as 'Genre')."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_keys,
    reverse,
    size,
    transform,
    try_parse_json,
    when,
)

from tomescope.functions.expressions import bind

ASPECTS_SCHEMA = "array<struct<name: string, value: string>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Sentinel keys, generated randomly so that input cannot spoof them. They never appear in results.
_OPENING, _CLOSING = (f"seal_{secrets.token_hex(8)}" for _ in range(2))


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse exactly one JSON value of the schema's top-level type; return null for any other input.

    Fields of an unexpected type become null. At the top level, `from_json` ignores trailing text,
    accepts an object in place of an array, and returns the same result for a malformed object as for
    `{}`. It is stricter with nested values, so the text is parsed inside an envelope. The text is
    placed between two sentinel keys in a map to detect injected keys, and a final sentinel confirms
    that the parser reached the end.
    """
    prefix = f'{{"content":{{"{_OPENING}":['
    suffix = f'],"{_CLOSING}":[]}},"{_CLOSING}":true}}'
    envelope = concat(lit(prefix), text, lit(suffix))
    # The parser recovers from some syntax errors as it does from type mismatches. Parsing only the sentinel tells them apart.
    is_well_formed = from_json(envelope, f"{_CLOSING} boolean", _STRICT_JSON_OPTIONS)[
        _CLOSING
    ]

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed["content"][_OPENING]
        is_intact = parsed[_CLOSING] & (
            map_keys(parsed["content"]) == lit([_OPENING, _CLOSING])
        )
        return when(
            is_intact
            & (size(values) == 1)
            & (parsed["flawed"].isNull() | is_well_formed),
            values[0],
        )

    envelope_schema = (
        f"content map<string, array<{schema}>>, {_CLOSING} boolean, flawed string"
    )
    return bind(
        from_json(
            envelope,
            envelope_schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flawed"},
        ),
        unwrap_envelope,
    )


def json_to_variant(text: Column) -> Column:
    """Convert JSON text to a variant so that the JSON writer nests it instead of quoting it.

    Text that cannot be parsed as a variant, such as an object with duplicate keys, is kept as a string.
    Reading either form back as `string` returns JSON text.
    """
    return coalesce(try_parse_json(text), text.cast("variant"))


def parse_aspects(text: Column) -> Column:
    """Parse a JSON array of aspects into (name, value) structs; return null if it is not a valid array."""
    return parse_strict_json(text, ASPECTS_SCHEMA)


def first_aspect(aspects: Column, name: str) -> Column:
    """Return the value of the first aspect whose name matches exactly, even if that value is null."""
    return get(aspects, (array_position(aspects["name"], name) - 1).cast("int"))[
        "value"
    ]


def deduplicate_aspects(aspects: Column) -> Column:
    """Keep the last entry for each non-empty aspect name. The result is never null."""

    def deduplicate_by_name(entries: Column) -> Column:
        def select_last_entries(reversed_names: Column) -> Column:
            return transform(
                array_distinct(reversed_names),
                lambda name: element_at(
                    entries, -array_position(reversed_names, name).cast("int")
                ),
            )

        has_duplicates = size(array_distinct(entries["name"])) < size(entries)
        return when(
            has_duplicates, bind(reverse(entries["name"]), select_last_entries)
        ).otherwise(entries)

    named_aspects = F.filter(aspects, lambda entry: entry["name"] != "")
    return coalesce(
        bind(named_aspects, deduplicate_by_name), array().cast(ASPECTS_SCHEMA)
    )
