"""Data quality and row count reconciliation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomescope.jobs import layers
from tomescope.operators import features, quality, responses, staging
from tomescope.plans.starting_points import (
    build_analysis_plan,
    read_current_listings,
    build_fact_plan,
)
from tomescope.sources.tables import ITEM_RESPONSES, RAW_LISTINGS, SEARCH_HITS


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass or warn status for each value in the layers' categorical columns. Raises on failure."""
    return layers.check_layers(
        build_analysis_plan(spark, data_dir), build_fact_plan(spark, data_dir)
    )


def dq_feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-training checks on eligible listings, before nulls are filled or dropped."""
    return quality.check_features(
        features.filter_eligible_listings(build_fact_plan(spark, data_dir))
    )


def dq_key_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that adjacent pipeline stages, from search to fact table, contain the same listings."""
    datasets = {
        "searched": SEARCH_HITS.read(spark, data_dir),
        "fetched": responses.flatten_responses(ITEM_RESPONSES.read(spark, data_dir)),
        "stored": RAW_LISTINGS.read(spark, data_dir),
        "staged": staging.stage(read_current_listings(spark, data_dir)),
        "mart": build_fact_plan(spark, data_dir),
    }
    return quality.check_key_alignment(
        datasets, [("searched", "fetched"), ("fetched", "stored"), ("staged", "mart")]
    )


def listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each step from the raw table to the training set."""
    return quality.compute_row_count_funnel(
        RAW_LISTINGS.read(spark, data_dir), build_fact_plan(spark, data_dir)
    )


def volume_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each extraction tier finds a volume and how often it supplies the final value."""
    return quality.volume_source_coverage(build_analysis_plan(spark, data_dir))
