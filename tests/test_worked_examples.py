"""Tests that compare reports on a few synthetic listings with hand-calculated values."""

from __future__ import annotations

from math import log, sqrt

import pytest

from tests.comparing import assert_same_rows, records
from tests.samples import create_df, hit, make_listing, write_tables
from tomescope.operators import baselines, market, mart, metrics
from tomescope.operators.features import filter_test_rows, train_rows
from tomescope.plans.profile import queries
from tomescope.sources.literals import create_literal_df
from tomescope.sources.scratch import materialize
from tomescope.sources.tables import RAW_LISTINGS, SEARCH_HITS, SEARCH_KEYWORDS

# The last listing is high risk, leaving six eligible listings priced 10, 20, 30, 40, 300 and null.
LISTINGS = [
    make_listing("a", "Moon Vol. 1", price=10.0),
    make_listing("b", "Moon Vol. 2", price=20.0),
    make_listing("c", "Moon Vol. 3 Limited", price=30.0),
    make_listing(
        "d", "Moon Vol. 1-4", price=40.0, seller_location="JP", currency="JPY"
    ),
    make_listing("e", "Moon Vol. 5", price=300.0, seller_location="JP"),
    make_listing("f", "Moon Vol. 6", price=None, seller_location=None, condition="New"),
    make_listing("g", "Moon Vol. 7 reprint", price=15.0),
]


def assert_rows(result_df, expected: list[tuple]) -> None:
    assert_same_rows(
        records(result_df),
        [dict(zip(result_df.columns, row, strict=True)) for row in expected],
    )


def test_keyword_summary(spark):
    keywords_df = create_literal_df(
        spark, [(1, "moon"), (2, "sun")], SEARCH_KEYWORDS.schema
    )
    hits_df = create_df(
        spark,
        SEARCH_HITS,
        [
            hit(1, rank, item_id)
            for rank, item_id in enumerate(["b", "b", "d", "g", "z", None])
        ],
    )
    summary_df = market.summarize_keywords(
        keywords_df, hits_df, mart.facts(create_df(spark, RAW_LISTINGS, LISTINGS))
    )
    assert_rows(
        summary_df, [(1, "moon", 4, 3, 1, 1 / 3, 15.0), (2, "sun", 0, 0, 0, None, None)]
    )


def test_cross_validation_score_ranges_and_ranking(spark):
    prices = [
        (0, "US", 10.0),
        (0, "JP", 100.0),
        (1, "US", 20.0),
        (1, "JP", 120.0),
        (1, "GB", 61.0),
    ]
    train_df = create_literal_df(
        spark,
        [(*row, "USD") for row in prices],
        "fold int, place string, price double, unit string",
    )
    scores_df = baselines.cross_validate_single_features(train_df, ["place", "unit"])
    # Absolute errors per fold: (10, 20) and (10, 20, 6) for `place`; (51, 39) and (35, 65, 6) for the constant `unit`.
    assert_rows(
        metrics.rank_cv_candidates(scores_df, ["candidate"]),
        [
            ("place", -13.5, 1.5, -15.0, -12.0, 3.0, 1, True, True),
            ("unit", -241 / 6, 29 / 6, -45.0, -106 / 3, 29 / 3, 2, False, False),
        ],
    )
