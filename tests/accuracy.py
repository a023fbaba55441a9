"""Reference evaluation metrics, implemented independently of the library."""

from __future__ import annotations

import numpy as np
import pandas as pd


def reference_metrics(actual, predicted) -> dict:
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    abs_error = np.abs(actual - predicted)
    return {
        "test_rows": len(actual),
        "r2": float(1 - (abs_error**2).sum() / ((actual - actual.mean()) ** 2).sum()),
        "mae": float(abs_error.mean()),
        "mape": float((abs_error / actual).mean()),
        "smape": float(200 * (abs_error / (actual + np.abs(predicted))).mean()),
        "rmse": float(np.sqrt((abs_error**2).mean())),
    }


def median_percentage_error(predictions: pd.DataFrame) -> float:
    return (
        (predictions.actual - predictions.predicted).abs() / predictions.actual
    ).median()


def pairwise_auc(predictions: pd.DataFrame) -> float:
    positives, negatives = (
        predictions.probability[predictions.label == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
