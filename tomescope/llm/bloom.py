"""Split-block Bloom filters over 64-bit hashes, built and probed using only DataFrame operations.

Each hash maps to one block and one bit in each of that block's lanes. A filter is a table with one row per block. It
is probed with a broadcast join, so rows can be filtered before a shuffle. Its size is bounded: a filter that would
exceed `max_blocks` is folded by OR-ing blocks together, which adds false positives but never false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    getbit,
    posexplode,
    shiftrightunsigned,
    when,
)

from tomescope.functions.expressions import any_of
from tomescope.sources.scratch import materialize

# A 128 MiB bitset (about 300 MB when broadcast), with a 1% false positive rate at 100 million hashes.
MAX_BLOCKS = 1 << 22

_LANES = ("lane_0", "lane_1", "lane_2", "lane_3")
_HASHES_PER_BLOCK = 8


@dataclass(frozen=True)
class BloomFilter:
    table: DataFrame
    n_blocks: int

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without a shuffle."""
        probed_df = df.join(
            broadcast(self.table),
            _block_index(hash_col, self.n_blocks) == col("filter_block"),
            "left",
        )
        has_unset_bit = any_of(
            getbit(lane, bit) == 0
            for lane, bit in zip(_LANES, _bit_positions(hash_col))
        )
        is_absent = col("filter_block").isNull() | has_unset_bit
        return probed_df.filter(~is_absent).select(df.columns), probed_df.filter(
            is_absent
        ).select(df.columns)

    def possible(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        return self.split(df, hash_col)[0]


def build_membership_filter(
    df: DataFrame, hash_col: Column, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a Bloom filter containing the hash of every row."""
    n_blocks = min(_required_blocks(df.count()), _floor_power_of_two(max_blocks))
    return _build_filter_from_cells(_hash_to_cells(df, hash_col, n_blocks), n_blocks)


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a Bloom filter of the hashes that occur in two or more rows.

    All hashes are added to a counting Bloom filter, which stays distributed and scales with the input. Only cells
    with a count of at least two are set in the result.
    """
    n_blocks = _required_blocks(df.count())
    cell_counts_df = (
        _hash_to_cells(df, hash_col, n_blocks)
        .groupBy("filter_block", "lane", "bit")
        .count()
    )
    return _build_filter_from_cells(
        cell_counts_df.filter(col("count") > 1),
        min(n_blocks, _floor_power_of_two(max_blocks)),
    )


def _floor_power_of_two(n: int) -> int:
    return 1 << (n.bit_length() - 1)


def _required_blocks(n_hashes: int) -> int:
    return 1 << (n_hashes // _HASHES_PER_BLOCK).bit_length()


def _block_index(hash_col: Column, n_blocks: int) -> Column:
    return hash_col.bitwiseAND(n_blocks - 1)


def _bit_positions(hash_col: Column) -> list[Column]:
    return [
        shiftrightunsigned(hash_col, 58 - 6 * lane).bitwiseAND(63).cast("int")
        for lane in range(len(_LANES))
    ]


def _hash_to_cells(df: DataFrame, hash_col: Column, n_blocks: int) -> DataFrame:
    hash_value = col("hashed")
    return df.select(hash_col.alias("hashed")).select(
        _block_index(hash_value, n_blocks).alias("filter_block"),
        posexplode(array(*_bit_positions(hash_value))).alias("lane", "bit"),
    )


def _build_filter_from_cells(cells_df: DataFrame, n_blocks: int) -> BloomFilter:
    mask = expr("shiftleft(1L, bit)")
    lane_aggs = [
        bit_or(when(col("lane") == i, mask).otherwise(0)).alias(lane)
        for i, lane in enumerate(_LANES)
    ]
    blocks_df = cells_df.groupBy(
        _block_index(col("filter_block"), n_blocks).alias("filter_block")
    ).agg(*lane_aggs)
    return BloomFilter(
        materialize(blocks_df.filter(~any_of(col(lane) == 0 for lane in _LANES))),
        n_blocks,
    )
