"""Queries for the staging, analysis and fact layers, and for each rule within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tomescope.jobs import ingestion, layers
from tomescope.operators import analysis, mart, quality, staging
from tomescope.plans.starting_points import (
    build_analysis_plan,
    read_current_listings,
    build_fact_plan,
    create_warehouse_with_listings,
    create_warehouse_with_mart,
)
from tomescope.sources.tables import ITEM_RESPONSES, RAW_LISTINGS


def _read_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.normalize_listings(
        staging.get_latest_versions(RAW_LISTINGS.read(spark, data_dir), ["title"])
    )


def _extract_text_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.with_text_volumes(
        staging.get_current_novels(RAW_LISTINGS.read(spark, data_dir), ["description"])
    )


def latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored version of each listing, unchanged."""
    return read_current_listings(spark, data_dir)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing versions with normalized price, text, codes and condition."""
    return staging.normalize_listings(latest_listing(spark, data_dir))


def excluded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that staging drops as comics, merchandise or untitled, with the exclusion reason."""
    return staging.get_excluded_products(_read_clean_titles(spark, data_dir))


def aspect_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's book title, issue number and unit of sale, and flag malformed aspects."""
    listings = staging.with_aspects(latest_listing(spark, data_dir))
    return listings.select("item_id", *staging.ASPECT_COLUMNS, "aspects_malformed")


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's title length, title word count and box set flag."""
    listings = staging.with_title_features(_read_clean_titles(spark, data_dir))
    return listings.select("item_id", "title_length", "title_word_count", "is_boxset")


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging layer and publish it as the view `staged_listings`."""
    return layers.build_staging(RAW_LISTINGS.read(spark, data_dir)).listings


def volume_from_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract volume numbers and ranges from the structured aspects."""
    listings = analysis.with_aspect_volumes(
        staging.stage(latest_listing(spark, data_dir))
    )
    return listings.select("item_id", listings.colRegex("`tier[12].*`"))


def volume_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract volume numbers and ranges from titles and descriptions."""
    listings = _extract_text_volumes(spark, data_dir)
    return listings.select("item_id", listings.colRegex("`tier[34].*`"))


def edition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each listing is a special edition, includes a side story, or is sold as a lot."""
    return build_analysis_plan(spark, data_dir).select(
        "item_id",
        "is_special_edition",
        "boxset_side_story_edition_included",
        "standalone_side_story_edition",
        "aspect_suggests_lot",
    )


def volume_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing's volume or range from its most trusted source, with a confidence level."""
    return build_fact_plan(spark, data_dir).select(
        "item_id", "volume_number", "volume_number_end", "volume_confidence"
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with conflicting volumes in their title and description."""
    return quality.review_queue(_extract_text_volumes(spark, data_dir))


def volume_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price, volume count and price per volume."""
    return build_fact_plan(spark, data_dir).select(
        "item_id", "price", "volume_count", "price_per_volume"
    )


def text_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's risk score for suspect wording."""
    return mart.build_text_risk_facts(RAW_LISTINGS.read(spark, data_dir)).select(
        "item_id", "text_risk_score"
    )


def price_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's risk score for a suspiciously low price."""
    return build_fact_plan(spark, data_dir).select("item_id", "price_risk_score")


def listing_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the analysis layer, and publish it as the view `listing_risk_analysis`."""
    return layers.build_analysis(RAW_LISTINGS.read(spark, data_dir))


def listing_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate, publish and read back the fact table of prices, volumes and risk."""
    return create_warehouse_with_mart(spark, data_dir).mart.read()


def listing_mart_executed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table in its legacy schema, for downstream comparison or migration."""
    return mart.build_legacy_facts(latest_listing(spark, data_dir))


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table incrementally, recomputing only fetched listings and flagging them `refreshed`."""
    warehouse = create_warehouse_with_listings(spark, data_dir)
    layers.refresh_mart(warehouse)
    ingestion.upsert_fetches(ITEM_RESPONSES.read(spark, data_dir), warehouse)
    refreshed_ids = layers.refresh_mart(warehouse).withColumn("refreshed", lit(True))
    return (
        warehouse.mart.read()
        .join(refreshed_ids, "item_id", "left")
        .fillna(False, ["refreshed"])
    )
