"""Build, validate and publish the staging, analysis and fact layers."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tomescope.operators import analysis, mart, quality, staging
from tomescope.sources.outputs import DELETED
from tomescope.sources.scratch import materialize
from tomescope.sources.tables import RAW_LISTINGS
from tomescope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_VIEW = "staged_listings"
ANALYSIS_VIEW = "listing_risk_analysis"
MART_VIEW = "listing_mart"


class StagingLayer(NamedTuple):
    listings: DataFrame
    malformed_aspects: int


class ListingSource(NamedTuple):
    """Input to the layers: all `rows`, the `latest` row per listing, and a `version` that changes with the data."""

    rows: DataFrame
    latest: DataFrame
    version: str


def listing_source(data_dir: str, warehouse: Warehouse) -> ListingSource:
    """Read the warehouse's listings table if it exists, falling back to `raw_listings` in `data_dir`."""
    if warehouse.listings.exists():
        version = warehouse.listings.current().version
        listings_df = warehouse.listings.read()
        return ListingSource(listings_df, listings_df, version)
    raw_df = RAW_LISTINGS.read(warehouse.spark, data_dir)
    return ListingSource(
        raw_df,
        staging.get_latest_versions(raw_df),
        RAW_LISTINGS.fingerprint(warehouse.spark, data_dir),
    )


def _publish_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def _audit_mart(facts: DataFrame) -> None:
    blocking_tests = [test for test in quality.MART_TESTS if test.severity == "fail"]
    quality.require_passed(quality.check_accepted_values(facts, "mart", blocking_tests))


def build_staging(raw_df: DataFrame) -> StagingLayer:
    """Materialise the staging layer, count listings with malformed aspects, and register it as a temp view."""
    staged_df = materialize(staging.stage(staging.get_latest_versions(raw_df)))
    n_malformed = staged_df.filter("aspects_malformed").count()
    log.info("%d staged listings have malformed aspects", n_malformed)
    return StagingLayer(
        _publish_view(staged_df.select(*staging.STAGED_COLUMNS), STAGING_VIEW),
        n_malformed,
    )


def _analysis_layer(latest_df: DataFrame) -> DataFrame:
    staged_df = staging.stage(latest_df).select(*staging.STAGED_COLUMNS)
    return analysis.add_analysis_columns(_publish_view(staged_df, STAGING_VIEW))


def build_analysis(raw_df: DataFrame) -> DataFrame:
    """Materialise the analysis layer, validate it, and register it as a temp view."""
    analysis_df = materialize(_analysis_layer(staging.get_latest_versions(raw_df)))
    quality.require_passed(
        quality.check_accepted_values(analysis_df, "analysis", quality.ANALYSIS_TESTS)
    )
    return _publish_view(analysis_df, ANALYSIS_VIEW)


def build_mart(
    raw_df: DataFrame, warehouse: Warehouse, source: str | None = None
) -> DataFrame:
    """Rebuild the fact table from the latest version of each raw listing. Requires a single shuffle."""
    return publish_mart(staging.get_latest_versions(raw_df), warehouse, source)


def publish_mart(
    latest_df: DataFrame, warehouse: Warehouse, source: str | None = None
) -> DataFrame:
    """Rebuild the fact table from already deduplicated listings and return the published table.

    The staging and analysis layers remain views, so all three layers run as one query plan. The new files
    are validated before they replace the previous table. `source` identifies the input version.
    """
    facts = _publish_view(_analysis_layer(latest_df), ANALYSIS_VIEW).select(
        *mart.MART_COLUMNS
    )
    return _publish_view(
        warehouse.mart.replace(facts, _audit_mart, source=source), MART_VIEW
    )


def refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the fact table from the warehouse's listings and return the reprocessed IDs.

    Only listings written since the last refresh are analysed and upserted; those reclassified as merchandise
    are deleted. Falls back to a full rebuild if the fact table's source version is missing or unknown.
    """
    current_version = warehouse.listings.current().version
    source_version = warehouse.mart.source()
    changed_df = (
        warehouse.listings.changed_since(source_version) if source_version else None
    )
    if changed_df is None:
        facts = mart.facts(warehouse.listings.read())
        return warehouse.mart.replace(
            facts, _audit_mart, source=current_version
        ).select("item_id")
    if source_version != current_version:
        excluded_df = staging.get_excluded_products(
            staging.normalize_listings(changed_df)
        )
        deletes_df = excluded_df.select("item_id", lit(True).alias(DELETED))
        upserts_df = mart.facts(changed_df).withColumn(DELETED, lit(False))
        warehouse.mart.upsert(
            upserts_df.unionByName(deletes_df, allowMissingColumns=True),
            _audit_mart,
            source=current_version,
        )
    return changed_df.select("item_id")


def check_layers(analysis_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Run the accepted-values tests on the analysis and fact layers and return the results. Raises on failure."""
    results_df = materialize(
        quality.check_accepted_values(
            analysis_df, "analysis", quality.ANALYSIS_TESTS
        ).unionByName(quality.check_accepted_values(facts, "mart", quality.MART_TESTS))
    )
    quality.require_passed(results_df)
    return results_df
