"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomescope.operators.merge import LISTING_COLUMNS
from tomescope.plans.ingestion.queries import create_warehouse_with_listings
from tomescope.sources.tables import ITEM_RESPONSES, RAW_LISTINGS, SEARCH_HITS
from tomescope.sources.warehouse import Warehouse
from tomescope.streaming import listings, monitoring


def stream_upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings table after upserting the response stream."""
    warehouse = create_warehouse_with_listings(spark, data_dir)
    listings.upsert_listings(
        ITEM_RESPONSES.read_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.listings.read().select(*LISTING_COLUMNS)


def stream_new_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest search hit for each listing that is not stored yet."""
    warehouse = Warehouse.temporary(spark)
    hits = SEARCH_HITS.read_stream(spark, data_dir)
    known_listings = RAW_LISTINGS.read(spark, data_dir)
    listings.discover_listings(hits, known_listings, warehouse).awaitTermination()
    return warehouse.new_listing_ids.read()


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per high-risk fetch."""
    warehouse = Warehouse.temporary(spark)
    monitoring.start_alert_stream(
        ITEM_RESPONSES.read_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return monitoring.read_alerts(warehouse)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of processed and rejected fetches."""
    warehouse = Warehouse.temporary(spark)
    monitoring.start_health_stream(
        ITEM_RESPONSES.read_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.fetch_health.read()
