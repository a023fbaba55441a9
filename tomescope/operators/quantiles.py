"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module first
counts values in ordered buckets, uses the bucket totals to locate the target ranks, and sorts only
the buckets that contain them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    grouping,
    lit,
    log2,
    rint,
    signum,
    stddev_samp,
    when,
)

from tomescope.functions.expressions import any_of
from tomescope.sources.scratch import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_BLOCKS_PER_DOUBLING = 256
_SMALLEST_EXPONENT = -1075


def _magnitude_block(value: Column) -> Column:
    """Map a value to an order-preserving log-scale bucket of values within 0.3% of each other.

    The full double range spans about a million buckets; prices from 1 to 10,000 span about 3,400.
    """
    bucket_index = rint(
        (log2(F.abs(value)) - _SMALLEST_EXPONENT) * _BLOCKS_PER_DOUBLING
    )
    return coalesce(signum(value) * bucket_index, lit(0.0))


def select_order_statistics(
    weighted_df: DataFrame, group_cols: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Select order statistics: one row per group with its size `n` and one column per rank.

    `weighted_df` must have the group columns, `value`, its row count `weight`, and a bucket id `block`
    that is non-decreasing in `value`. Each rank is a zero-based expression over the column `n`.
    """
    group_window = Window.partitionBy(*group_cols)
    bucket_size = col("_size")
    offset = col("_before")
    target_buckets = (
        weighted_df.groupBy(*group_cols, "block")
        .agg(F.sum("weight").alias("_size"))
        .withColumns(
            {
                "n": F.sum(bucket_size).over(group_window),
                "_before": F.sum(bucket_size).over(group_window.orderBy("block"))
                - bucket_size,
            }
        )
        .filter(
            any_of(
                rank.between(offset, offset + bucket_size - 1)
                for rank in ranks.values()
            )
        )
    )
    cumulative_weight = offset + F.sum("weight").over(
        Window.partitionBy(*group_cols, "block").orderBy("value")
    )
    candidates = weighted_df.join(target_buckets, [*group_cols, "block"]).withColumn(
        "_reached", cumulative_weight
    )
    rank_aggs = [
        F.min(when(col("_reached") > rank, col("value"))).alias(name)
        for name, rank in ranks.items()
    ]
    return candidates.groupBy(*group_cols).agg(
        coalesce(F.max("n"), lit(0)).alias("n"), *rank_aggs
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with its value count `n` and one column per named quantile level.

    Level p is interpolated linearly at position p * (n - 1) of the sorted values. `weight` names a
    column of positive row counts for pre-aggregated input. Rows with a null value or group key are
    excluded. If `group_cols` is empty, the result always has exactly one row.
    """
    non_null_df = df.filter(
        ~any_of(col(column).isNull() for column in [*group_cols, value_col])
    )
    weighted_df = (
        non_null_df.groupBy(*group_cols, col(value_col).cast("double").alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("weight"))
        .withColumn("block", _magnitude_block(col("value")))
    )
    ranks, quantiles = {}, []
    for name, level in levels.items():
        position = (col("n") - 1) * float(level)
        ranks[f"{name}_below"], ranks[f"{name}_above"] = floor(position), ceil(position)
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        interpolated = lower + (upper - lower) * (position - floor(position))
        quantiles.append(
            when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return select_order_statistics(weighted_df, group_cols, ranks).select(
        *group_cols, "n", *quantiles
    )


def summary_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Compute summary statistics for each group in a single pass over `df`.

    Returns the row count `listings`, the non-null count `n`, `mean`, sample `std`, `minimum`,
    `maximum` and the exact quantiles. Quantiles are null for groups with a null key.
    """
    observations = df.select(
        *group_cols,
        col(value_col).alias("_observed"),
        col(value_col).alias("_distinct"),
    )
    aggregates = materialize(
        observations.groupingSets(
            [list(group_cols), [*group_cols, "_distinct"]], *group_cols, "_distinct"
        ).agg(
            (grouping("_distinct") == 1).alias("_whole_group"),
            count("*").alias("listings"),
            count("_observed").alias("n"),
            avg("_observed").alias("mean"),
            stddev_samp("_observed").alias("std"),
            F.min("_observed").alias("minimum"),
            F.max("_observed").alias("maximum"),
        )
    )
    group_stats = aggregates.filter("_whole_group").drop("_whole_group", "_distinct")
    quantiles = exact_quantiles(
        aggregates, group_cols, "_distinct", levels, weight="listings"
    )
    return group_stats.join(quantiles.drop("n"), list(group_cols), "left")
