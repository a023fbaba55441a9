"""Queries on listing text and the classifiers trained on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tomescope.functions.risk import CHEAP_PRICE, risk_label
from tomescope.operators import mart, metrics, staging
from tomescope.operators.features import filter_test_rows
from tomescope.sources.literals import create_literal_df
from tomescope.sources.tables import ITEM_RESPONSES, RAW_LISTINGS, STOP_WORDS
from tomescope.sources.warehouse import Warehouse


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well cheapness alone predicts suspect wording: the bar for the text classifiers."""
    low_price_score = CHEAP_PRICE / (CHEAP_PRICE + col("price"))
    priced = mart.build_text_risk_facts(RAW_LISTINGS.read(spark, data_dir)).filter(
        col("price").isNotNull()
    )
    scored = priced.select(
        risk_label(col("text_risk_score")).alias("label"),
        low_price_score.alias("probability"),
    )
    return metrics.binary_metrics(scored)
