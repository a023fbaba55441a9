"""Tests for strict JSON parsing and aspect lookups. The malformed JSON is synthetic."""

from __future__ import annotations

import json

from pyspark.sql.functions import map_from_entries

from tests.samples import aspects, document, evaluate, create_df, make_response
from tomescope.functions.documents import (
    deduplicate_aspects,
    first_aspect,
    parse_aspects,
    parse_strict_json,
)
from tomescope.operators import responses
from tomescope.sources.tables import ITEM_RESPONSES


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_parse_strict_json_accepts_only_well_formed_objects(spark):
    valid_json = document(
        "a",
        localizedAspects=aspects(("Genre", "Fantasy")),
        seller={"tags": [1, {"x": None}]},
    )
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [
        valid_json + suffix
        for suffix in (" \n", "}", "]", " x", valid_json, f",{valid_json}")
    ]
    texts += [
        valid_json[:index] + valid_json[index + 1 :] for index in range(len(valid_json))
    ]
    texts += [
        "{'itemId': 'a'}",
        '{"itemId": "a",}',
        "12",
        '"text"',
        "null",
        f"[{valid_json}]",
    ]
    texts += [
        '{"itemId":"a"}],"x":[1',
        '{"itemId":"b"}],"complete":true} junk',
        '{"itemId":"c"}]}} junk',
    ]
    texts += [
        '{"itemId":"d"}],"x":[{}',
        '{"itemId":"e"}]},"x":{"y":[{}',
        '{}]},"content":{"y":[{"itemId":"f"}',
    ]
    results = evaluate(
        spark,
        lambda text: parse_strict_json(text, responses.DOCUMENT_SCHEMA).isNotNull(),
        texts,
    )
    assert [
        text
        for text, is_valid in zip(texts, results)
        if is_valid != is_json_object(text)
    ] == []


def test_parse_aspects_rejects_trailing_content(spark):
    valid_json = '[{"name":"Book Title","value":"Vol 3"}]'
    texts = [
        valid_json + suffix for suffix in ("", '],"x":[1', '],"x":[[]', "]}} junk")
    ]
    assert evaluate(spark, lambda text: parse_aspects(text).isNotNull(), texts) == [
        True,
        False,
        False,
        False,
    ]


def test_documents_with_unexpected_field_types_are_loaded(spark):
    payloads = [
        document("a", price="12.00"),
        document("b", itemLocation=["US"]),
        document("c", localizedAspects=[1, "x"]),
        '{"itemId": "d", "title": "one", "title": "two"}',
    ]
    responses_df = create_df(
        spark,
        ITEM_RESPONSES,
        [make_response(n, "x", payload) for n, payload in enumerate(payloads)],
    )
    assert sorted(
        row.item_id for row in responses.parse_items(responses_df).collect()
    ) == ["a", "b", "c", "d"]
    assert responses.get_rejected_fetches(responses_df).isEmpty()


def test_aspect_lookup_returns_first_entry_and_deduplication_keeps_last(spark):
    text = json.dumps(aspects(("A", "1"), ("", "skipped"), ("B", "2"), ("A", None)))
    assert evaluate(
        spark, lambda column: first_aspect(parse_aspects(column), "A"), [text, "[]"]
    ) == ["1", None]
    aspect_maps = evaluate(
        spark,
        lambda column: map_from_entries(deduplicate_aspects(parse_aspects(column))),
        [text, None],
    )
    assert aspect_maps == [{"A": None, "B": "2"}, {}]
