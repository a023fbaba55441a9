"""Queries that profile the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomescope.jobs import reports
from tomescope.operators import features, market, sketches
from tomescope.plans.starting_points import build_fact_plan, create_warehouse_with_mart
from tomescope.sources.tables import SEARCH_HITS, SEARCH_KEYWORDS


def mart_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven profiling reports from one fact table and return the size of each."""
    return reports.profile_mart(create_warehouse_with_mart(spark, data_dir))


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and median price per pair of risk scores, to check the high-risk threshold."""
    return market.risk_score_distribution(build_fact_plan(spark, data_dir))


def keyword_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each searched series: listing count, high-risk share and typical official price per volume."""
    keywords = SEARCH_KEYWORDS.read(spark, data_dir)
    hits = SEARCH_HITS.read(spark, data_dir)
    return market.summarize_keywords(keywords, hits, build_fact_plan(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of eligible listings' prices per seller location."""
    return sketches.estimate_price_quantiles(
        features.filter_eligible_listings(build_fact_plan(spark, data_dir))
    )
