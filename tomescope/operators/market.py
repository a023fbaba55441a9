"""Market summaries that combine risk and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tomescope.functions.risk import HIGH_RISK
from tomescope.operators.features import is_eligible
from tomescope.operators.quantiles import MEDIAN, exact_quantiles, summary_statistics
from tomescope.sources.scratch import materialize


def risk_score_distribution(facts: DataFrame) -> DataFrame:
    """Return the listing count, share and median price for each risk score pair (six are possible)."""
    score_cols = [
        "text_risk_score",
        "price_risk_score",
        "total_risk_score",
        "risk_category",
    ]
    share = col("listings") / F.sum("listings").over(Window.partitionBy())
    return summary_statistics(facts, score_cols, "price", MEDIAN).select(
        *score_cols,
        "listings",
        share.alias("share"),
        col("median").alias("median_price"),
    )


def summarize_keywords(
    keywords: DataFrame, hits: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return listing counts, high-risk share and median official price per volume for each search keyword."""
    price_per_volume = col("price_per_volume")
    listings = facts.select(
        "item_id",
        "risk_category",
        when(is_eligible() & (price_per_volume > 0), price_per_volume).alias(
            "official_price"
        ),
    )
    distinct_hits = (
        hits.filter(col("item_id").isNotNull())
        .select("keyword_id", "item_id")
        .distinct()
    )
    price_counts = materialize(
        distinct_hits.join(listings, "item_id", "left")
        .groupBy("keyword_id", "risk_category", "official_price")
        .count()
    )
    keyword_counts = price_counts.groupBy("keyword_id").agg(
        F.sum("count").alias("found"),
        F.sum(when(col("risk_category").isNotNull(), col("count"))).alias("in_mart"),
        F.sum(when(col("risk_category") == HIGH_RISK, col("count"))).alias("high_risk"),
    )
    medians = exact_quantiles(
        price_counts, ["keyword_id"], "official_price", MEDIAN, weight="count"
    )
    summary = keywords.join(keyword_counts, "keyword_id", "left").join(
        medians, "keyword_id", "left"
    )
    return summary.fillna(0, ["found", "in_mart", "high_risk"]).select(
        "keyword_id",
        "keyword",
        "found",
        "in_mart",
        "high_risk",
        try_divide("high_risk", "in_mart").alias("high_risk_share"),
        col("median").alias("median_price_per_volume"),
    )
