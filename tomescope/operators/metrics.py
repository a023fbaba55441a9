"""Exact evaluation metrics for the predictions of one or more models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    greatest,
    least,
    lit,
    log,
    rank,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tomescope.operators.ordering import with_exclusive_running_sum, global_top_k

REGRESSION_METRICS = ("r2", "mae", "mape", "smape", "rmse")
DETAIL_COLUMNS = ("item_id", "title", "is_boxset", "is_special_edition", "volume_count")
DECISION_THRESHOLD = 0.5

_SMALLEST_PROBABILITY = 1e-15


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute R2, MAE, MAPE (a fraction), SMAPE (a percentage) and RMSE of `predicted` against `actual`.

    R2 is null for fewer than two rows. If all actual values are equal it is 1 for a perfect fit, else 0.
    """
    actual = col("actual")
    predicted = col("predicted")
    abs_error = F.abs(actual - predicted)
    mse = avg(abs_error * abs_error)
    r2 = (
        when(count("*") < 2, None)
        .when(F.min(actual) == F.max(actual), (F.max(abs_error) == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(actual)))
    )
    symmetric_error = _divide_or_zero(abs_error, (F.abs(actual) + F.abs(predicted)) / 2)
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("test_rows"),
        r2.alias("r2"),
        avg(abs_error).alias("mae"),
        avg(try_divide(abs_error, F.abs(actual))).alias("mape"),
        (100 * avg(symmetric_error)).alias("smape"),
        sqrt(mse).alias("rmse"),
    )


def compute_prediction_errors(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each prediction with its listing details, residual, absolute error and absolute percentage error."""
    residual = F.round(col("actual") - col("predicted"), 6)
    return predictions.select(
        *group_cols,
        *DETAIL_COLUMNS,
        "actual",
        "predicted",
        residual.alias("residual"),
        F.abs(residual).alias("abs_error"),
        try_divide(100 * F.abs(residual), "actual").alias("ape_pct"),
    )


def largest_errors(prediction_errors: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` listings with the largest absolute prediction error."""
    top_errors = global_top_k(
        prediction_errors, [desc("abs_error"), asc("item_id")], k, "error_rank"
    )
    return top_errors.select("error_rank", *prediction_errors.columns)


def rank_cv_candidates(
    fold_scores: DataFrame, candidate_cols: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Rank cross-validated candidates by mean `score` and flag intervals that overlap the best candidate's.

    A candidate's interval is its mean plus or minus the population standard deviation across folds.
    Means are ranked at `decimals` places if given, and ties for best are broken by name. The
    unpartitioned ranking windows process only one row per candidate.
    """
    mean = col("mean_score")
    std = col("std_score")
    min_score = F.min("score")
    max_score = F.max("score")
    candidate_stats = fold_scores.groupBy(*candidate_cols).agg(
        # Clamp the mean: floating-point error can push the mean of equal scores just outside their range.
        least(greatest(avg("score"), min_score), max_score).alias("mean_score"),
        stddev_pop("score").alias("std_score"),
        min_score.alias("min_score"),
        max_score.alias("max_score"),
        (max_score - min_score).alias("score_range"),
    )
    score_order = desc(mean if decimals is None else F.round(mean, decimals))
    rank_window = Window.orderBy(score_order, *candidate_cols)
    best_lower = first(mean - std).over(rank_window)
    best_upper = first(mean + std).over(rank_window)
    return candidate_stats.withColumns(
        {
            "score_rank": rank().over(Window.orderBy(score_order)),
            "is_best": row_number().over(rank_window) == 1,
            "overlaps_best": (mean + std >= best_lower) & (mean - std <= best_upper),
        }
    )


def predicted_label(probability: Column) -> Column:
    return (probability > DECISION_THRESHOLD).cast("int")


def cross_entropy(
    label: Column, probability: Column, positive_weight: float = 1.0
) -> Column:
    """Return the class-weighted negative log probability of the true label."""
    true_class_probability = when(label == 1, probability).otherwise(1 - probability)
    weight = when(label == 1, positive_weight).otherwise(1.0)
    return -weight * log(greatest(true_class_probability, lit(_SMALLEST_PROBABILITY)))


def binary_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = (), positive_weight: float = 1.0
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1, AUC and log loss from `probability` and `label`.

    `auc` is the exact fraction of correctly ranked (positive, negative) pairs, with ties counting as half. It
    uses a running count of negatives over the distinct probabilities instead of enumerating pairs.
    `auc_thresholded` ranks by the predicted 0/1 label instead. `positive_weight` affects only `log_loss`.
    """
    probability = col("probability")
    positives = col("positives")
    negatives = col("negatives")
    label_counts = predictions.groupBy(*group_cols, probability).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    predicted = predicted_label(probability)

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    positive_loss = positives * cross_entropy(lit(1), probability, positive_weight)
    negative_loss = negatives * cross_entropy(lit(0), probability)
    totals = (
        with_exclusive_running_sum(
            label_counts, group_cols, ["probability"], "negatives", "negatives_below"
        )
        .groupBy(*group_cols)
        .agg(
            sum_or_zero(positives * predicted).alias("tp"),
            sum_or_zero(negatives * predicted).alias("fp"),
            sum_or_zero(negatives * (1 - predicted)).alias("tn"),
            sum_or_zero(positives * (1 - predicted)).alias("fn"),
            F.sum(positives * (col("negatives_below") + negatives / 2)).alias(
                "ordered_pairs"
            ),
            F.sum(positive_loss + negative_loss).alias("loss"),
        )
    )
    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))
    listing_count = tp + fp + tn + fn
    return totals.select(
        *group_cols,
        listing_count.alias("listings"),
        tp,
        fp,
        tn,
        fn,
        _divide_or_zero(tp + tn, listing_count).alias("accuracy"),
        _divide_or_zero(tp, tp + fp).alias("precision"),
        _divide_or_zero(tp, tp + fn).alias("recall"),
        _divide_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        try_divide("ordered_pairs", (tp + fn).cast("double") * (tn + fp)).alias("auc"),
        ((try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2).alias(
            "auc_thresholded"
        ),
        try_divide("loss", listing_count).alias("log_loss"),
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
