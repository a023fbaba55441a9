"""Queries on each listing's latest full item document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomescope.jobs import reports
from tomescope.operators import aspects, responses, sketches
from tomescope.sources.tables import ITEM_RESPONSES
from tomescope.sources.warehouse import Warehouse


def _read_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_latest_documents(ITEM_RESPONSES.read(spark, data_dir))


def _build_document_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.archive_responses(
        ITEM_RESPONSES.read(spark, data_dir), Warehouse.temporary(spark)
    )


def response_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each listing's latest document as JSON and read the archive back."""
    return _build_document_archive(spark, data_dir).drop("localized_aspects", "payload")


def aspects_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing's aspects into name-value pairs."""
    return aspects.explode_aspects(_read_latest_documents(spark, data_dir))


def aspect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit structured aspect coverage across listings and return the saved summary."""
    return reports.audit_aspects(
        ITEM_RESPONSES.read(spark, data_dir), Warehouse.temporary(spark)
    )


def aspect_top_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 aspect names and top 10 category paths by frequency."""
    return aspects.top_counts(_read_latest_documents(spark, data_dir))


def aspect_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten listings with a 'Features' aspect and ten with no aspects, for manual review."""
    return aspects.examples(_read_latest_documents(spark, data_dir))


def aspect_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of five aspects in the archive, with example titles."""
    return aspects.profile_aspect_values(_build_document_archive(spark, data_dir))


def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of top-level document fields to detect schema drift in marketplace responses."""
    return aspects.count_top_level_fields(_read_latest_documents(spark, data_dir))


def approx_frequent_aspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aspect values with at least 0.2% support using a frequent-items sketch."""
    return sketches.find_frequent_aspect_values(aspects_map(spark, data_dir))
