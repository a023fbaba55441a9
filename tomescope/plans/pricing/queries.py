"""Queries for training and evaluating the fair-price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tomescope.jobs import refresh
from tomescope.models import encoding, intervals
from tomescope.operators import baselines, features, metrics
from tomescope.plans.starting_points import build_fact_plan, create_warehouse_with_mart
from tomescope.sources.scratch import materialize
from tomescope.sources.tables import ITEM_RESPONSES
from tomescope.sources.warehouse import Warehouse

_FIXED_HYPERPARAMETERS = ("row_fraction", "feature_fraction")


def _build_feature_sets(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return features.feature_sets(model_eligible(spark, data_dir), *extra_cols)


def _build_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    required_cols = [
        *metrics.DETAIL_COLUMNS,
        *baselines.COMPARABLE_GROUP_COLUMNS,
        "volume_tier",
        "price",
        "split",
    ]
    return baselines.predict_from_comparables(
        materialize(
            _build_feature_sets(spark, data_dir, "volume_tier").select(required_cols)
        )
    )


def model_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely official listings that have a trusted volume, with condition and set size encoded."""
    return features.filter_eligible_listings(build_fact_plan(spark, data_dir))


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's non-zero features after one-hot encoding and robust scaling."""
    return encoding.encode_features(
        materialize(_build_feature_sets(spark, data_dir).drop("title"))
    )


def baseline_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typical training listing used as the baseline for what-if predictions."""
    return features.build_typical_listing(
        features.train_rows(_build_feature_sets(spark, data_dir))
    )


def fold_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the price distribution in each cross-validation fold."""
    return features.profile_fold_prices(
        features.train_rows(_build_feature_sets(spark, data_dir))
    )


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test listing's price from comparable training listings and compute the errors."""
    return metrics.compute_prediction_errors(
        _build_baseline_predictions(spark, data_dir)
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the comparables baseline, which any model should beat."""
    return metrics.regression_metrics(prediction_diagnostics(spark, data_dir))


def price_error_by_set_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the comparables baseline on single volumes and each set size, to find where it underperforms."""
    return metrics.regression_metrics(
        _build_baseline_predictions(spark, data_dir), ["volume_tier"]
    )


def top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten test listings with the largest errors under the comparables baseline."""
    return metrics.largest_errors(prediction_diagnostics(spark, data_dir))


def fold_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each feature as the only predictor and report whether the best one's lead is within noise."""
    scores = baselines.cross_validate_single_features(
        features.train_rows(_build_feature_sets(spark, data_dir))
    )
    return metrics.rank_cv_candidates(scores, ["candidate"], decimals=6).drop("is_best")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline and return row counts and metrics."""
    return refresh.full_refresh(data_dir, Warehouse.temporary(spark))


def ingest_to_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs, train both models, and return each listing's splits and held-out predictions."""
    return refresh.ingest_to_models(data_dir, Warehouse.temporary(spark))


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an 80% fair-price interval for each test listing and classify its asking price against it."""
    feature_sets = materialize(_build_feature_sets(spark, data_dir).drop("title"))
    model = intervals.fit_intervals(features.train_rows(feature_sets))
    return intervals.classify_prices(model, features.filter_test_rows(feature_sets))
