"""Queries for the search, fetch and load stages of ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tomescope.jobs import ingestion
from tomescope.operators import responses, search, sketches
from tomescope.operators.merge import LISTING_COLUMNS
from tomescope.plans.starting_points import create_warehouse_with_listings
from tomescope.sources import snapshots
from tomescope.sources.tables import (
    INGEST_RUNS,
    ITEM_RESPONSES,
    SEARCH_HITS,
    SEARCH_KEYWORDS,
)
from tomescope.sources.warehouse import Warehouse


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results for each of a keyword's three search terms, to identify terms that waste requests."""
    return search.compute_term_yield(
        SEARCH_KEYWORDS.read(spark, data_dir), SEARCH_HITS.read(spark, data_dir)
    )


def first_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's fetch queue: distinct listings in first-seen order."""
    return search.build_fetch_queues(SEARCH_HITS.read(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-run and cumulative distinct listing counts."""
    return sketches.estimate_distinct_listings(SEARCH_HITS.read(spark, data_dir))


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that cannot be loaded, with the rejection reason."""
    return responses.get_rejected_fetches(ITEM_RESPONSES.read(spark, data_dir))


def parse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetches and flatten the valid ones into the raw listings schema."""
    return responses.parse_items(
        responses.drop_duplicate_fetches(ITEM_RESPONSES.read(spark, data_dir))
    )


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid fetch's description as plain text."""
    return parse_items(spark, data_dir).select("fetch_id", "description")


def json_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed listings as one JSON snapshot per run and read them back."""
    backup_folder = Warehouse.temporary(spark).backup_folder
    snapshots.write_snapshots(parse_items(spark, data_dir), backup_folder)
    return snapshots.read_snapshots(spark, backup_folder).drop(
        "fetched_at", "requested_id"
    )


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetches in one batch and return the listings table with each row's merge action."""
    warehouse = create_warehouse_with_listings(spark, data_dir)
    ingestion.upsert_fetches(ITEM_RESPONSES.read(spark, data_dir), warehouse)
    action = (
        when(col("last_fetch_id").isNull(), "keep")
        .when(col("imported"), "update")
        .otherwise("insert")
    )
    return warehouse.listings.read().select(*LISTING_COLUMNS, action.alias("action"))


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and load each run sequentially, then return the listings table."""
    warehouse = Warehouse.temporary(spark)
    ingestion.ingest(data_dir, warehouse)
    return warehouse.listings.read().select(*LISTING_COLUMNS, "last_run_id")


def ingest_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stored load metrics: total, loaded and skipped fetches, and listings written."""
    warehouse = Warehouse.temporary(spark)
    ingestion.ingest(data_dir, warehouse)
    return warehouse.load_counts.read().drop("input_digest")


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's discovered listings by outcome: loaded, failed or not fetched."""
    tables = (INGEST_RUNS, SEARCH_HITS, ITEM_RESPONSES)
    return search.build_run_report(*(table.read(spark, data_dir) for table in tables))
