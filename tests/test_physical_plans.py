"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from tomescope.jobs.ingestion import import_listings
from tomescope.operators import features, merge, responses
from tomescope.plans.catalog import discover_queries
from tomescope.plans.starting_points import build_fact_plan
from tomescope.sources import archive
from tomescope.sources.scratch import materialize
from tomescope.sources.tables import ITEM_RESPONSES, RAW_LISTINGS
from tomescope.streaming import monitoring

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
HUGE_METHOD_BYTES = 8000

PURE_QUERIES = [
    "aspects_map",
    "aspect_examples",
    "aspect_top_counts",
    "approx_frequent_aspect_values",
    "approx_price_quantiles",
    "dq_feature_checks",
    "fold_target_profile",
    "listing_funnel",
    "listing_mart_executed",
    "model_eligible",
    "parse_items",
    "rejected_responses",
    "review_queue",
    "volume_source_coverage",
]


@pytest.fixture(autouse=True)
def static_plans(settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    settings({"spark.sql.maxMetadataStringLength": "1000"})


def explain(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_query_plan(name: str, spark, data_dir: str, mode: str = "simple") -> str:
    return explain(discover_queries()[name](spark, data_dir), mode)


def test_feature_sets_use_single_shuffle_with_map_side_deduplication(spark, small_dir):
    plan = explain(
        features.feature_sets(
            features.filter_eligible_listings(build_fact_plan(spark, small_dir))
        )
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "PushedFilters: [IsNotNull(item_id)]" in before_shuffle
    assert "nendoroid" in after_shuffle and "nendoroid" not in before_shuffle


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_plan_avoids_repeated_expensive_expressions_python_udfs_and_cross_joins(
    spark, small_dir, name
):
    plan = get_query_plan(name, spark, small_dir)
    expensive_expr_markers = [
        "nendoroid",
        "platinum",
        "unbranded",
        "demand",
        "StructField(itemId,",
        "StructField(name,",
    ]
    assert [marker for marker in expensive_expr_markers if plan.count(marker) > 1] == []
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_generated_methods_stay_below_jit_size_limit(spark, small_dir, name):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(name, spark, small_dir, "codegen")
    )
    assert max(map(int, method_sizes)) < HUGE_METHOD_BYTES


def test_unused_rules_are_pruned(spark, small_dir):
    assert not re.search(
        "unbranded|platinum", get_query_plan("volume_pricing", spark, small_dir)
    )


@pytest.mark.parametrize(
    ("name", "texts"),
    [
        ("title_features", {"title"}),
        ("review_queue", {"title", "description"}),
        ("text_risk", {"title", "description", "condition"}),
    ],
)
def test_unused_text_columns_are_pruned(spark, small_dir, name, texts):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(name, spark, small_dir, "formatted")
    )
    assert set(re.findall(r"(\w+):", schema)) == {
        "item_id",
        "price",
        "created_at",
        *texts,
    }


def test_archive_lookup_uses_predicate_pushdown(spark, tmp_path):
    assert "EqualTo(safe_name,a_b)" in explain(
        archive.find_documents(spark, str(tmp_path), ["a|b"]), "formatted"
    )


def test_payloads_are_dropped_before_the_shuffle(spark, small_dir):
    responses_df = ITEM_RESPONSES.read(spark, small_dir)
    for df in (
        responses.get_rejected_fetches(responses_df),
        responses.get_latest_items(responses_df),
        monitoring.compute_hourly_health(responses_df),
    ):
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", explain(df, "formatted"))
        assert shuffle_inputs and not any(
            "payload" in columns for columns in shuffle_inputs
        )


def test_merge_prunes_columns_pushes_down_keys_and_limits_scans(
    spark, small_dir, warehouse
):
    import_listings(RAW_LISTINGS.read(spark, small_dir), warehouse)
    table = warehouse.listings
    for staging_dir in [table.stage(table.read().limit(1)) for _ in range(12)]:
        table.apply(staging_dir)
    assert explain(table.read()).count("FileScan") == 3

    batch_df = materialize(
        merge.deduplicate_fetches(
            responses.flatten_responses(ITEM_RESPONSES.read(spark, small_dir))
        ).limit(3)
    )
    for merge_step in (merge.newer_rows, merge.backdated):
        plan = explain(
            merge_step(table.read(batch_df), batch_df, merge.BY_TIME), "formatted"
        )
        scans = re.findall(
            r"Location: .*raw/listings.*\nPushedFilters: (.*)\nReadSchema: (.*)", plan
        )
        assert len(scans) == 3
        assert all(
            "In(item_id" in pushed_filters
            and not re.search("description|aspects", read_schema)
            for pushed_filters, read_schema in scans
        )
