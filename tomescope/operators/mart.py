"""Build the fact table of prices, volumes and risk scores for listings of novels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tomescope.operators.analysis import add_analysis_columns, with_text_risk
from tomescope.operators.staging import get_current_novels, stage

MART_COLUMNS = (
    "item_id",
    "title",
    "title_length",
    "title_word_count",
    "currency",
    "condition",
    "seller_location",
    "is_boxset",
    "is_special_edition",
    "boxset_side_story_edition_included",
    "standalone_side_story_edition",
    "price",
    "price_per_volume",
    "volume_number",
    "volume_number_end",
    "volume_count",
    "text_risk_score",
    "price_risk_score",
    "total_risk_score",
    "risk_category",
    "volume_confidence",
)


def facts(listings: DataFrame) -> DataFrame:
    """Build fact rows from listings already deduplicated to one version each. Requires no shuffle."""
    return add_analysis_columns(stage(listings)).select(*MART_COLUMNS)


def build_text_risk_facts(raw: DataFrame) -> DataFrame:
    """Return the fact table's listings with only text columns, price and `text_risk_score`. Does not read aspects."""
    return with_text_risk(
        get_current_novels(raw, ["description", "condition", "price"])
    )


def build_legacy_facts(listings: DataFrame) -> DataFrame:
    """Build fact rows in the legacy 20-column schema, for consumers that have not migrated yet.

    In that schema '#6' is not parsed as a volume, and `total_risk_score` contains only the price score.
    `risk_category` is based on the combined text and price score in both schemas.
    """
    fact_rows = add_analysis_columns(stage(listings), hash_volumes=False).select(
        *MART_COLUMNS
    )
    return fact_rows.withColumn("total_risk_score", col("price_risk_score")).drop(
        "price_risk_score"
    )
