"""Tests that sketch estimates stay within their error bounds of the exact values."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.comparing import reference_rows, run_sql
from tomescope.operators import sketches
from tomescope.plans.documents.queries import approx_frequent_aspect_values
from tomescope.plans.ingestion.queries import approx_distinct_listings
from tomescope.plans.profile.queries import approx_price_quantiles
from tomescope.sources.literals import create_literal_df

ALL_TABLES = pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])


def assert_quantile_estimates(estimates_df, location_prices: list[tuple]) -> None:
    prices = defaultdict(list)
    for location, price in sorted(pair for pair in location_prices if None not in pair):
        prices[location].append(price)
    rows = estimates_df.collect()
    assert len(rows) == 4 * len(prices)
    for location, percentile, n, estimate in rows:
        min_rank = bisect_left(prices[location], estimate) + 1
        max_rank = bisect_right(prices[location], estimate)
        assert n == len(prices[location]) and min_rank <= max_rank
        assert (
            min_rank - (0.001 * n + 1)
            <= n * percentile / 100
            <= max_rank + (0.001 * n + 1)
        )


def assert_distinct_count_estimates(estimates_df, hits: list[tuple]) -> None:
    rows = estimates_df.collect()
    assert sorted(row.run_id for row in rows) == sorted({run for run, _ in hits})
    for run_id, run_estimate, cumulative_estimate in rows:
        for estimate, first_run in ((run_estimate, run_id), (cumulative_estimate, 0)):
            exact = len(
                {
                    item
                    for run, item in hits
                    if first_run <= run <= run_id and item is not None
                }
            )
            assert abs(estimate - exact) <= 0.05 * exact


def assert_frequency_estimates(estimates_df, pairs: list[tuple]) -> None:
    exact_counts = Counter(pair for pair in pairs if pair[1])
    n = exact_counts.total()
    estimated_counts = {
        (name, value): count for name, value, count in estimates_df.collect()
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.002 * n
    } <= estimated_counts.keys()
    for pair, count in estimated_counts.items():
        assert (
            exact_counts[pair] >= 0.001 * n
            and abs(count - exact_counts[pair]) <= 0.001 * n
        )


@ALL_TABLES
def test_approx_price_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    location_prices = [
        (row["seller_location"], row["price"])
        for row in reference_rows("model_eligible", data_dir)
    ]
    assert_quantile_estimates(approx_price_quantiles(spark, data_dir), location_prices)


@ALL_TABLES
def test_approx_distinct_listings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hits, _ = run_sql("SELECT run_id, item_id FROM search_hits", data_dir)
    assert_distinct_count_estimates(
        approx_distinct_listings(spark, data_dir), [tuple(hit.values()) for hit in hits]
    )


@ALL_TABLES
def test_approx_frequent_aspect_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = [
        (row["aspect_name"], row["aspect_value"])
        for row in reference_rows("aspects_map", data_dir)
    ]
    assert_frequency_estimates(approx_frequent_aspect_values(spark, data_dir), pairs)


def test_error_bounds_hold_when_sketches_exceed_capacity_and_merge(spark):
    rng = random.Random(11)

    def create_partitioned_df(rows: list[tuple], schema: str):
        return create_literal_df(spark, rows, schema).repartition(6)

    prices = [("US", rng.lognormvariate(3, 1)) for _ in range(200_000)]
    assert_quantile_estimates(
        sketches.estimate_price_quantiles(
            create_partitioned_df(prices, "seller_location string, price double")
        ),
        prices,
    )

    hits = [(rng.randint(1, 3), str(rng.randrange(150_000))) for _ in range(200_000)]
    assert_distinct_count_estimates(
        sketches.estimate_distinct_listings(
            create_partitioned_df(hits, "run_id bigint, item_id string")
        ),
        hits,
    )

    pairs = [("a:1", f"é:{int(rng.paretovariate(0.15))}") for _ in range(200_000)] + [
        ("a", ":1é:1")
    ] * 500
    assert_frequency_estimates(
        sketches.find_frequent_aspect_values(
            create_partitioned_df(pairs, "aspect_name string, aspect_value string")
        ),
        pairs,
    )
