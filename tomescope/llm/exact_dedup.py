"""Exact deduplication using two-pass Bloom filtering.

The first pass adds the text hashes to a counting Bloom filter. The second probes it: rows whose hash was seen only
once are unique and skip the shuffle. Only the remaining duplicate candidates are shuffled and grouped by SHA-256.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, xxhash64

from tomescope.llm import bloom
from tomescope.llm.columns import (
    with_row_id,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from tomescope.operators.relational import join_salted

_RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def mark_duplicates(
    docs_df: DataFrame,
    carry: Sequence[str] | None = None,
    max_filter_blocks: int = bloom.MAX_BLOCKS,
) -> DataFrame:
    """Return each row's `carry` columns (default: all), plus `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are compared without truncation or normalisation, and null is treated as an empty string. In each duplicate
    group, the row with the highest `doc_id` is marked as kept, with null IDs ranked lowest. Exactly one row is kept
    on ties, including fully identical rows. The four result columns replace input columns of the same name. Empty
    input produces an empty DataFrame.
    """
    carry = docs_df.columns if carry is None else carry
    return _group_duplicates(docs_df, carry, max_filter_blocks).select(
        unpack_columns(carry, {name: col(name) for name in _RESULT_COLUMNS})
    )


def drop_duplicates(
    docs_df: DataFrame, max_filter_blocks: int = bloom.MAX_BLOCKS
) -> DataFrame:
    """Deduplicate by text, returning the rows that `mark_duplicates` marks as kept with their original columns."""
    return (
        _group_duplicates(docs_df, docs_df.columns, max_filter_blocks)
        .filter("kept")
        .select(unpack_columns(docs_df.columns))
    )


def _group_duplicates(
    docs_df: DataFrame, carry: Sequence[str], max_filter_blocks: int
) -> DataFrame:
    hashed_df = docs_df.select(
        pack_columns(carry),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    duplicate_filter = bloom.build_duplicate_filter(
        hashed_df, col("text_hash"), max_filter_blocks
    )
    candidates_df, unique_df = duplicate_filter.split(hashed_df, col("text_hash"))
    unique_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )

    candidates_df = with_row_id(candidates_df.drop("text_hash"))
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max(struct("doc_id", "row")).alias("keeper"), count("*").alias("group_size")
    )
    resolved_df = join_salted(
        candidates_df, groups_df, ["text_sha256"], spread_by="row"
    ).withColumns(
        {"keep_id": col("keeper.doc_id"), "kept": col("row") == col("keeper.row")}
    )
    return unique_df.select("carried", *_RESULT_COLUMNS).unionByName(
        resolved_df.select("carried", *_RESULT_COLUMNS)
    )
