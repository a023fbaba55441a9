"""Baseline price predictions from comparable listings, used to benchmark fitted models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
)

from tomescope.operators.features import FEATURES, FOLDS, filter_test_rows, train_rows
from tomescope.operators.quantiles import MEDIAN, exact_quantiles
from tomescope.operators.relational import materialize_and_join_lookup, melt
from tomescope.sources.scratch import materialize

COMPARABLE_GROUP_COLUMNS = ("seller_location", "volume_tier_encoded")


def predict_from_comparables(
    feature_sets: DataFrame, group_cols: Sequence[str] = COMPARABLE_GROUP_COLUMNS
) -> DataFrame:
    """Predict test prices as the group's median training price, or the overall median for unseen groups.

    Scans `feature_sets` several times, so pass a materialized table.
    """
    train = train_rows(feature_sets)
    group_medians = exact_quantiles(train, group_cols, "price", MEDIAN).drop("n")
    overall_median = (
        exact_quantiles(train, [], "price", MEDIAN).select("median").scalar()
    )
    joined = materialize_and_join_lookup(
        filter_test_rows(feature_sets),
        group_medians,
        group_cols,
        spread_by="item_id",
        how="left",
    )
    predictions = joined.withColumns(
        {"actual": col("price"), "predicted": coalesce("median", overall_median)}
    )
    return predictions.filter(col("predicted").isNotNull()).drop("median")


def _compute_out_of_fold_medians(
    price_counts: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """For each group and `fold`, compute the median price of the group's rows in the other folds."""
    other_folds = array_remove(sequence(lit(0), lit(FOLDS - 1)), col("fold"))
    out_of_fold = price_counts.withColumn("fold", explode(other_folds))
    return exact_quantiles(
        out_of_fold, [*group_cols, "fold"], "price", {output_col: 0.5}, weight="count"
    ).drop("n")


def cross_validate_single_features(
    train: DataFrame, candidates: Sequence[str] = FEATURES
) -> DataFrame:
    """Cross-validate each feature as a standalone predictor, returning negative MAE per candidate and fold.

    Each prediction is the out-of-fold median price for the row's feature value, or the overall out-of-fold
    median for unseen values. All candidates and folds are scored together from pre-aggregated price counts.
    """
    feature_values = {name: col(name).cast("string") for name in candidates}
    group_cols = ["candidate", "feature_value"]
    price_counts = materialize(
        melt(train, ["fold", "price"], feature_values, *group_cols)
        .groupBy(*group_cols, "fold", "price")
        .count()
    )
    group_medians = _compute_out_of_fold_medians(price_counts, group_cols, "median")
    # Each candidate's counts cover all rows, so any one of them gives the overall medians (one row per fold).
    overall_medians = _compute_out_of_fold_medians(
        price_counts.filter(col("candidate") == candidates[0]), [], "overall"
    )

    abs_error = F.abs(col("price") - coalesce("median", "overall"))
    return (
        materialize_and_join_lookup(
            price_counts,
            group_medians,
            [*group_cols, "fold"],
            spread_by="price",
            how="left",
        )
        .join(broadcast(overall_medians), "fold")
        .groupBy("candidate", "fold")
        .agg((-F.sum(abs_error * col("count")) / F.sum("count")).alias("score"))
    )
