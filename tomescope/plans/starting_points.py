"""Base DataFrames and warehouse setup shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomescope.jobs import ingestion, layers
from tomescope.operators import analysis, mart, staging
from tomescope.sources.tables import RAW_LISTINGS
from tomescope.sources.warehouse import Warehouse


def read_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.get_latest_versions(RAW_LISTINGS.read(spark, data_dir))


def build_analysis_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis layer as a lazy plan, so Spark can prune unused columns."""
    return analysis.add_analysis_columns(
        staging.stage(read_current_listings(spark, data_dir))
    )


def build_fact_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table as a lazy plan, so Spark can prune unused columns."""
    return mart.facts(read_current_listings(spark, data_dir))


def create_warehouse_with_listings(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with its listings table seeded from `raw_listings`."""
    warehouse = Warehouse.temporary(spark)
    ingestion.import_listings(RAW_LISTINGS.read(spark, data_dir), warehouse)
    return warehouse


def create_warehouse_with_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and build its fact table."""
    warehouse = Warehouse.temporary(spark)
    layers.build_mart(RAW_LISTINGS.read(spark, data_dir), warehouse)
    return warehouse
