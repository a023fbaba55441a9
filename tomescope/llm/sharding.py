"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Each shard owns many virtual nodes on a hash ring. Keys are assigned in ring order, each to the first node clockwise
whose shard has capacity left. Every node therefore receives a contiguous range of keys, and the ranges can be computed
from the key counts between adjacent nodes. The size of that count table depends only on the ring, not on the data.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from tomescope.llm.columns import with_row_id, pack_columns, unpack_columns
from tomescope.sources import filesystem
from tomescope.sources.scratch import create_scratch_folder

MAX_RING_POINTS = 1 << 21

_RING_BITS = 62
# Spark's row IDs in each partition start at the partition index times this value.
_ROWS_PER_SLICE = 1 << 33


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", virtual_nodes: int = 256
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within it. Shard sizes differ by at most one row.

    Adding a shard or a few rows reassigns only a small fraction of the rows. The result is independent of the input
    partitioning. Null keys are treated like any other key. Rows with the same key are ordered by content hash and
    overflow into later shards as usual, so a hot key cannot cause skew. Text content and length have no other effect.
    Existing `shard` and `slot` columns are overwritten. Empty input returns an empty DataFrame.
    """
    if n_shards < 1 or not 1 <= virtual_nodes <= MAX_RING_POINTS // n_shards:
        raise ValueError(
            f"the ring needs at least one shard, and between one point per shard and {MAX_RING_POINTS} in all"
        )
    ring = sorted(
        (_hash_virtual_node(shard, node), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )

    # Use the input partition ID as the last sort key so that even identical rows spread across partitions.
    sort_keys = {
        "position": shiftrightunsigned(xxhash64(key), 64 - _RING_BITS),
        "content": xxhash64(struct("*").cast("string")),
        "origin": spark_partition_id(),
    }
    hashed_df = df.select(
        pack_columns(df.columns),
        *(expr.alias(name) for name, expr in sort_keys.items()),
    )
    sorted_df = with_row_id(
        hashed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("carried", "position")
    )

    # Arc i ends at node i; the last arc wraps around. Rows are sorted, so at most partitions + arcs groups are collected.
    bounds = [0, *(position + 1 for position, _ in ring), 1 << _RING_BITS]
    arcs = [(low, high, arc) for arc, (low, high) in enumerate(zip(bounds, bounds[1:]))]
    sorted_df = sorted_df.withColumn("slice", F.expr(f"row div {_ROWS_PER_SLICE}"))
    partition_counts = Counter()
    arc_counts = Counter()
    for partition_id, arc, count in (
        _look_up(sorted_df, "position", arcs, "arc int")
        .groupBy("slice", "arc")
        .count()
        .collect()
    ):
        partition_counts[partition_id] += count
        arc_counts[arc] += count

    partition_ids = sorted(partition_counts)
    offsets = accumulate(
        (partition_counts[partition_id] for partition_id in partition_ids), initial=0
    )
    partition_intervals = [
        (partition_id, partition_id + 1, offset)
        for partition_id, offset in zip(partition_ids, offsets)
    ]
    indexed_df = _look_up(sorted_df, "slice", partition_intervals, "first_turn long")
    indexed_df = indexed_df.withColumn(
        "turn", col("first_turn") + col("row") % _ROWS_PER_SLICE
    )
    shard_ranges = _allocate_shard_ranges(
        [shard for _, shard in ring], arc_counts, n_shards
    )
    sharded_df = _look_up(indexed_df, "turn", shard_ranges, "shard int, shift long")
    return sharded_df.select(
        unpack_columns(
            df.columns, {"shard": col("shard"), "slot": col("turn") + col("shift")}
        )
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _hash_virtual_node(shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8], "big"
    ) >> (64 - _RING_BITS)


def _allocate_shard_ranges(
    node_shards: Sequence[int], arc_counts: Counter, n_shards: int
) -> list[tuple[int, int, int, int]]:
    """Return each virtual node's range of global row indices as (start, end, shard, slot minus row index).

    A second pass over the ring assigns any rows left over from the first.
    """
    total_rows = sum(arc_counts.values())
    capacities = [
        total_rows // n_shards + (shard < total_rows % n_shards)
        for shard in range(n_shards)
    ]
    loads = [0] * n_shards
    shard_ranges = []
    n_seen = 0
    n_assigned = 0
    for arc, shard in enumerate([*node_shards, *node_shards]):
        n_seen += arc_counts[arc]
        range_size = min(n_seen - n_assigned, capacities[shard] - loads[shard])
        shard_ranges.append(
            (n_assigned, n_assigned + range_size, shard, loads[shard] - n_assigned)
        )
        n_assigned += range_size
        loads[shard] += range_size
    return shard_ranges


def _look_up(
    df: DataFrame, column: str, intervals: Sequence[tuple[int, ...]], value_schema: str
) -> DataFrame:
    """Range-join each row to the interval (low, high, *values) containing `column` and add that interval's values.

    Runs as a broadcast hash join on equal-width bins, with roughly as many bins as intervals.
    """
    intervals = [interval for interval in intervals if interval[0] < interval[1]]
    bin_shift = (intervals[-1][1] // len(intervals)).bit_length() if intervals else 0
    csv_lines = [
        ",".join(map(str, (bin_id, low, high, *values)))
        for low, high, *values in intervals
        for bin_id in range(low >> bin_shift, ((high - 1) >> bin_shift) + 1)
    ]
    spark = df.sparkSession
    csv_path = f"{create_scratch_folder(spark)}/intervals.csv"
    filesystem.create_text(spark, csv_path, "\n".join(csv_lines))
    bins_df = spark.read.csv(
        csv_path, f"cell long, low long, high long, {value_schema}"
    )
    value = col(column)
    join_condition = (
        (shiftright(value, bin_shift) == col("cell"))
        & (value >= col("low"))
        & (value < col("high"))
    )
    return df.join(broadcast(bins_df), join_condition).drop("cell", "low", "high")
