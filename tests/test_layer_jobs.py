"""Tests for the jobs that publish warehouse layers and their reports."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows, reference_rows, records
from tests.samples import create_df, make_listing
from tomescope.functions import risk
from tomescope.jobs import ingestion, layers, reports
from tomescope.operators import features, mart, quality
from tomescope.operators.quality import DataQualityError
from tomescope.plans.quality.queries import dq_accepted_values
from tomescope.sources.tables import ITEM_RESPONSES, RAW_LISTINGS


def test_staging_reports_malformed_aspects_and_publishes_a_view(spark):
    rows = [
        make_listing("a"),
        make_listing("b", localized_aspects="{}"),
        make_listing("c", localized_aspects=None),
    ]
    assert (
        layers.build_staging(create_df(spark, RAW_LISTINGS, rows)).malformed_aspects
        == 1
    )
    assert spark.table(layers.STAGING_VIEW).count() == 3


def test_rebuild_overwrites_fact_table(spark, warehouse):
    for item_id in ("a", "b"):
        layers.build_mart(
            create_df(spark, RAW_LISTINGS, [make_listing(item_id)]), warehouse
        )
    assert [row.item_id for row in warehouse.mart.read().collect()] == ["b"]
    assert spark.table(layers.ANALYSIS_VIEW).first().tier3_title_volume == 3


def test_accepted_values_violation_fails_build_and_preserves_existing_table(
    spark, warehouse, monkeypatch
):
    layers.build_mart(create_df(spark, RAW_LISTINGS, [make_listing("a")]), warehouse)
    monkeypatch.setattr(risk, "risk_category", lambda _: lit("Medium Risk"))
    raw_df = create_df(spark, RAW_LISTINGS, [make_listing("b")])
    with pytest.raises(DataQualityError, match="Medium Risk"):
        layers.build_mart(raw_df, warehouse)
    with pytest.raises(DataQualityError, match="analysis"):
        layers.build_analysis(raw_df)
    assert [row.item_id for row in warehouse.mart.read().collect()] == ["a"]


def test_corrupted_fact_column_fails_accepted_values_check(spark, odd_dir, monkeypatch):
    original_facts = mart.facts
    monkeypatch.setattr(
        mart,
        "facts",
        lambda df: original_facts(df).withColumn(
            "risk_category", col("volume_confidence")
        ),
    )
    with pytest.raises(DataQualityError, match="mart"):
        dq_accepted_values(spark, odd_dir)


def test_data_quality_errors_list_failed_checks(spark):
    facts_df = mart.facts(
        create_df(
            spark,
            RAW_LISTINGS,
            [make_listing("a", currency=None), make_listing("b", price=None)],
        )
    )
    with pytest.raises(DataQualityError, match="null_feature.*null_price"):
        quality.require_passed(
            quality.check_features(features.filter_eligible_listings(facts_df))
        )
    with pytest.raises(DataQualityError, match="left_right"):
        quality.require_aligned(
            {
                "left": facts_df.filter("item_id = 'a'"),
                "right": facts_df.filter("item_id = 'b'"),
            }
        )


def test_incremental_refresh_writes_only_changes_and_matches_full_rebuild(
    spark, odd_dir, warehouse
):
    ingestion.import_listings(RAW_LISTINGS.read(spark, odd_dir), warehouse)
    layers.refresh_mart(warehouse)
    initial_ids = {row.item_id for row in warehouse.mart.read().collect()}
    base_path = warehouse.mart.path()

    ingestion.upsert_fetches(ITEM_RESPONSES.read(spark, odd_dir), warehouse)
    assert layers.refresh_mart(warehouse).count() == 11
    refreshed_rows = records(warehouse.mart.read())
    assert warehouse.mart.path() == base_path
    assert initial_ids - {row["item_id"] for row in refreshed_rows} == {"v1|4|0"}
    assert_same_rows(refreshed_rows, records(mart.facts(warehouse.listings.read())))

    state = warehouse.mart.current()
    assert layers.refresh_mart(warehouse).count() == 0
    assert warehouse.mart.current() == state


def test_aspect_audit_writes_single_json_summary(spark, odd_dir, warehouse):
    reports.audit_aspects(ITEM_RESPONSES.read(spark, odd_dir), warehouse)
    (report_path,) = Path(warehouse.report("aspect_audit", "json").path()).glob(
        "*.json"
    )
    summary = json.loads(report_path.read_bytes())
    assert_same_rows(
        summary.pop("top_counts"), reference_rows("aspect_top_counts", odd_dir)
    )
    assert_same_rows(
        summary.pop("examples"), reference_rows("aspect_examples", odd_dir)
    )
    assert_same_rows([summary], reference_rows("aspect_audit", odd_dir))
