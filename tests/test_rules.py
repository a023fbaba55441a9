"""Example-based tests for the per-listing rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.samples import create_df, make_listing
from tomescope.functions.patterns import one_of
from tomescope.operators import analysis, features, staging
from tomescope.sources.tables import RAW_LISTINGS


def issue_number_aspect(value: str) -> dict:
    return {"localized_aspects": f'[{{"name": "Issue Number", "value": "{value}"}}]'}


def volumes(start, end, confidence: str) -> dict:
    return {
        "volume_number": start,
        "volume_number_end": end,
        "volume_confidence": confidence,
    }


EXAMPLES = {
    "range in the aspects": (
        issue_number_aspect("1-26"),
        volumes(1, 26, "high") | {"volume_count": 26},
    ),
    "range with 'to'": (issue_number_aspect("1 to 27"), volumes(1, 27, "high")),
    "single issue": (issue_number_aspect(" 24 "), volumes(24, None, "high")),
    "a printing is no range": (
        issue_number_aspect("6-1ST"),
        {"tier1_issue_range_start": None},
    ),
    "a long ordinal gives up a digit": (
        issue_number_aspect("4-11TH"),
        volumes(4, 1, "high") | {"volume_count": 1},
    ),
    "title range beats a single issue": (
        issue_number_aspect("2") | {"title": "Vol. 1-5"},
        volumes(1, 5, "high"),
    ),
    "hash volume": ({"title": "Moon Courier #6-1ST"}, volumes(6, None, "medium")),
    "hash volume before a kanji": (
        {"title": "配達人 #4巻"},
        volumes(4, None, "medium"),
    ),
    "stock number": ({"title": "Moon Courier SKU#4829102"}, volumes(None, None, "low")),
    "parts count in titles": (
        {"title": "Part 2 - Part 4"},
        volumes(2, 4, "medium") | {"is_boxset": False},
    ),
    "a list is not trusted": (
        issue_number_aspect("1") | {"title": "Vol 1, 15-16"},
        {"volume_confidence": "low", "is_boxset": True},
    ),
    "description of a bare title": (
        {"title": "Moon Courier Full Set", "description": "Volumes 1-3", "price": 30.0},
        volumes(1, 3, "medium") | {"price_per_volume": 10},
    ),
    "a digit in the title silences the description": (
        {"title": "Moon Courier 2019", "description": "Volumes 1-3"},
        volumes(None, None, "low"),
    ),
    "volume at the end of a long description": (
        {"title": "Moon Courier", "description": "Filler. " * 20_000 + "Vol 7"},
        volumes(7, None, "medium"),
    ),
    "disagreement": (
        {"description": "This is volume 4"},
        {"title_desc_mismatch": True, "volume_number": 3},
    ),
    "leading zeros agree": ({"description": "Vol. 03"}, {"title_desc_mismatch": False}),
    "reversed set": (
        {"title": "Vol 5-2", "price": 20.0},
        {"price_per_volume": -10, "price_risk_score": 30},
    ),
    "empty span": (
        {"title": "Vol 3-2"},
        {"price_per_volume": None, "price_risk_score": 0},
    ),
    "cheap book": (
        {"price": 9.99},
        {"price_risk_score": 15, "risk_category": "Low Risk"},
    ),
    "cheap but worn": (
        {"price": 9.99, "condition": "USED - fair"},
        {"price_risk_score": 0},
    ),
    "suspect wording": (
        {"description": "Print on demand"},
        {"total_risk_score": 70, "risk_category": "High Risk"},
    ),
    "denied wording": (
        {"description": "This is not a cheap reprint"},
        {"text_risk_score": 0},
    ),
    "denial too far away": (
        {"description": "no a b c d e reprint"},
        {"text_risk_score": 70},
    ),
    "missing condition": (
        {"condition": None},
        {"text_risk_score": 70, "condition_encoded": 3},
    ),
    "missing description": (
        {"title": "A reprint", "description": None},
        {"text_risk_score": 0},
    ),
    "edition words match inside words": (
        {"title": "Design Works"},
        {"is_special_edition": True},
    ),
    "side story": (
        {"title": "Moon Courier Vol. 4.5"},
        {"standalone_side_story_edition": True},
    ),
    "hyphenated condition": (
        {"condition": " PRE-OWNED"},
        {"condition": "Pre-Owned", "condition_encoded": 3},
    ),
    "best condition": ({"condition": "brand new"}, {"condition_encoded": 7}),
    "only spaces are trimmed": (
        {"title": " \tA  b "},
        {"title": "\tA  b", "title_word_count": 3},
    ),
    "medium set": (
        issue_number_aspect("1-6"),
        {"volume_tier": "medium_set", "volume_tier_encoded": 3},
    ),
    "a count between tiers": (
        issue_number_aspect("1-5.5"),
        {"volume_count": 5.5, "volume_tier_encoded": 4},
    ),
    "endless list": ({"title": "Vol 1" + ", 2" * 50_000}, {"is_boxset": True}),
    "endless spaces": (
        {"description": "vol 3-" + " " * 200_000 + "x"},
        {"tier4_desc_range_start": None},
    ),
    "endless digits": (
        {"title": "Full Set 1", "description": "9" * 200_000},
        {"volume_count": 1},
    ),
}


@pytest.fixture(scope="module")
def analysed(spark):
    raw_df = create_df(
        spark,
        RAW_LISTINGS,
        [make_listing(name, **overrides) for name, (overrides, _) in EXAMPLES.items()],
    )
    result_df = features.with_ordinal_codes(
        analysis.add_analysis_columns(staging.stage(raw_df))
    ).drop("description")
    return {row.item_id: row for row in result_df.collect()}


@pytest.mark.parametrize("name", EXAMPLES)
def test_listing_rules_produce_expected_values(analysed, name):
    _, expected = EXAMPLES[name]
    assert {column: analysed[name][column] for column in expected} == expected


@given(
    st.lists(st.text("ab.-]^ ", min_size=1, max_size=6), min_size=1, max_size=5),
    st.text("ab.-]^ ", max_size=12),
)
def test_one_of_is_equivalent_to_substring_search(phrases, text):
    assert bool(re.search(one_of(phrases), text)) == any(
        phrase in text for phrase in phrases
    )
