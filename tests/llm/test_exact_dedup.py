"""Tests for exact deduplication and its Bloom filters."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    create_documents_df,
    with_conflicting_columns,
)
from tomescope.llm import bloom, queries
from tomescope.llm.exact_dedup import drop_duplicates, mark_duplicates

LONG_TEXT = "long " * 400_000
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((n, "a frequent text" if n % 3 == 0 else f"text {n % 250}") for n in range(300)),
    (300, LONG_TEXT + "a"),
    (301, LONG_TEXT + "b"),
    (302, LONG_TEXT + "a"),
]


def reference_exact_dedup(documents) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    ranked = {
        digest: sorted(ids, key=lambda n: (n is None, -(n or 0)))
        for digest, ids in groups.items()
    }
    return Counter(
        (n, ids[0], len(ids), i == 0, digest)
        for digest, ids in ranked.items()
        for i, n in enumerate(ids)
    )


@pytest.mark.parametrize(
    "max_blocks", [bloom.MAX_BLOCKS, 1], ids=["roomy filter", "saturated filter"]
)
def test_mark_duplicates_groups_identical_texts(spark, many_partitions, max_blocks):
    assert row_multiset(
        mark_duplicates(create_documents_df(spark, DOCUMENTS), ["doc_id"], max_blocks)
    ) == reference_exact_dedup(DOCUMENTS)


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{medium_dir}/documents.parquet'"
        )
        expected = Counter(
            connection.sql(queries.get_reference_sql("exact_copies")).fetchall()
        )
    assert row_multiset(queries.exact_copies(spark, medium_dir)) == expected


def test_conflicting_columns_are_preserved_by_drop_and_overwritten_by_mark(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(2, "a"), (4, "a"), (4, "a"), (5, None)])
    )
    deduped_df = drop_duplicates(docs)
    assert deduped_df.columns == docs.columns and row_multiset(
        deduped_df
    ) == row_multiset(docs.filter("doc_id > 2").distinct())
    assert row_multiset(mark_duplicates(docs), "keep_id", "row") == {
        (4, "mine"): 3,
        (5, None): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(create_documents_df(spark, [])).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(21_000).select((col("id") % 20_000).alias("key"))
    candidates_df, unique_df = bloom.build_duplicate_filter(df, xxhash64("key")).split(
        df, xxhash64("key")
    )
    assert candidates_df.filter("key < 1000").count() == 2000
    assert 18_900 < unique_df.count() == 21_000 - candidates_df.count()


def test_folded_bloom_filter_respects_max_blocks_and_matches_all_members(spark):
    bloom_filter = bloom.build_membership_filter(
        spark.range(5000), xxhash64("id"), max_blocks=100
    )
    assert (
        bloom_filter.table.count() <= 100
        and bloom_filter.possible(spark.range(5000), xxhash64("id")).count() == 5000
    )
