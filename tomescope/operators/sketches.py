"""Single-pass, fixed-memory approximations for tables where exact aggregation is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    split,
    substr,
)

_QUANTILE_ACCURACY = 10_000
_HLL_BUCKET_BITS = 14
_COUNTERS_PER_ERROR_UNIT = 10


def estimate_price_quantiles(
    listings: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate price percentiles per seller location. Each is an observed price with at most 0.01% rank error."""
    levels = [percentile / 100 for percentile in percentiles]
    location_stats = (
        listings.filter(col("price").isNotNull() & col("seller_location").isNotNull())
        .groupBy("seller_location")
        .agg(
            count("*").alias("n"),
            percentile_approx("price", levels, _QUANTILE_ACCURACY).alias("prices"),
        )
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "prices")).alias(
        "percent", "estimate"
    )
    return location_stats.select("*", estimates).select(
        "seller_location", "percent", "n", "estimate"
    )


def estimate_distinct_listings(hits: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct listing counts, with a standard error under 1%.

    Each run is aggregated into one HyperLogLog sketch, so the cumulative union handles one small row per run.
    """
    # Prefix the ids because the sketch ignores empty strings, and '' is a valid id.
    prefixed_id = concat(lit("#"), "item_id")
    run_sketches = hits.groupBy("run_id").agg(
        hll_sketch_agg(prefixed_id, _HLL_BUCKET_BITS).alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("run_id"))
    return run_sketches.select(
        "run_id",
        hll_sketch_estimate("sketch").alias("run_listings"),
        hll_sketch_estimate(cumulative_sketch).alias("listings_so_far"),
    )


def find_frequent_aspect_values(
    aspect_pairs: DataFrame, support: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find the (name, value) pairs that make up at least `support` of all non-empty aspect values.

    The frequent-items sketch has no false negatives, reports no pair below `support - error`, and
    miscounts by less than `error` of the total. The long tail of rare values is never shuffled.
    """
    if not 0 < error < support <= 1:
        raise ValueError("expected 0 < error < support <= 1")
    top_k = call_function(
        "approx_top_k",
        concat(
            length("aspect_name").cast("string"),
            lit(":"),
            "aspect_name",
            "aspect_value",
        ),
        lit(math.ceil(1 / (support - error))),
        lit(math.ceil(_COUNTERS_PER_ERROR_UNIT / min(error, support - error))),
    )
    top_k_df = aspect_pairs.filter(col("aspect_value") != "").agg(
        count("*").alias("n"), top_k.alias("top")
    )
    frequent_items = top_k_df.select("n", inline("top")).filter(
        col("count") >= col("n") * (support - error / 2)
    )

    parts = split("item", ":", 2)
    name_length = parts[0].cast("int")
    name_and_value = parts[1]
    return frequent_items.select(
        left(name_and_value, name_length).alias("aspect_name"),
        substr(name_and_value, name_length + 1).alias("aspect_value"),
        col("count").alias("estimated_listings"),
    )
