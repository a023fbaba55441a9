"""Top-k selection, row numbering and running sums that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tomescope.sources.scratch import materialize


def top_k_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key in the given order, numbered from 1 in `rank_col`.

    For `k` up to 1,000 Spark also applies the limit before the shuffle, so a hot key shuffles only `k`
    rows per input split.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_k_per_key(df, key_cols, order_by, 1, "_position").drop("_position")


def global_top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows in the given order, numbered from 1 in `rank_col`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def _range_partition_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort to spread skewed groups, adding a partition ID (`_slice`) and row ID (`_serial`).

    Partition boundaries are sampled, so the result is materialized to keep them consistent across later passes.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def _sum_preceding_rows(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, sorted ascending by `order_by`. Group keys must not be null.

    A group can span many partitions; computing its offsets needs only one summary row per partition.
    """
    partitioned = _range_partition_and_sort(df, [*group_cols, *order_by])
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    offset = _sum_preceding_rows("_size", group_cols, ["_slice"]) - col("_first") + 1
    with_offsets = partitioned.join(
        partition_stats.select(*group_cols, "_slice", offset.alias("_shift")),
        [*group_cols, "_slice"],
    )
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def with_exclusive_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a running sum of `value_col` per group, excluding the current row. Group keys must not be null."""
    partitioned = _range_partition_and_sort(df, [*group_cols, *order_by])
    partition_totals = partitioned.groupBy(*group_cols, "_slice").agg(
        F.sum(value_col).alias("_size")
    )
    offsets = partition_totals.select(
        *group_cols,
        "_slice",
        _sum_preceding_rows("_size", group_cols, ["_slice"]).alias("_offset"),
    )
    running_sum = col("_offset") + _sum_preceding_rows(
        value_col, [*group_cols, "_slice"], order_by
    )
    return partitioned.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, running_sum.alias(output_col)
    )
