"""Fair-price prediction intervals: conditional price quantiles calibrated on held-out data.

A random forest is trained on most folds to predict log price. On the remaining folds, a shallow decision tree
groups listings by the forest's expected absolute error, and the exact residual quantiles in each leaf become
that leaf's offsets. Low-error listings therefore get narrow intervals and high-error listings get wide ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log1p, when

from tomescope.models.price import RandomForest, TrainingSet
from tomescope.operators.features import SEED
from tomescope.operators.quantiles import exact_quantiles
from tomescope.sources.scratch import checkpoint

INTERVAL_COLUMNS = ("price_low", "price_mid", "price_high")
DEFAULT_QUANTILE_LEVELS = (0.1, 0.5, 0.9)

_CALIBRATION_FOLDS = (3, 4)
_SPREAD_TREE_DEPTH = 4
_MIN_RESIDUALS_PER_LEAF = 200


def fit_intervals(
    train_df: DataFrame,
    quantile_levels: tuple[float, float, float] = DEFAULT_QUANTILE_LEVELS,
    forest: RandomForest = RandomForest(),
) -> PipelineModel | None:
    """Fit a model that adds `INTERVAL_COLUMNS`, or return None for empty input. Pass a materialized DataFrame."""
    if not 0 <= quantile_levels[0] <= quantile_levels[1] <= quantile_levels[2] <= 1:
        raise ValueError("the three levels must ascend between 0 and 1")
    is_calibration = col("fold").isin(*_CALIBRATION_FOLDS)
    n_total, n_calibration = train_df.agg(count("*"), count_if(is_calibration)).first()
    if n_total == 0:
        return None
    can_split = 0 < n_calibration < n_total
    fit_df, calibration_df = (
        (train_df.filter(~is_calibration), train_df.filter(is_calibration))
        if can_split
        else (train_df, train_df)
    )

    training_set = TrainingSet.prepare(fit_df, layout=forest.layout)
    point_model = training_set.fit(forest)
    residual = log1p("price") - col("log_price")
    residuals_df = checkpoint(
        point_model.transform(
            forest.layout.deal(calibration_df, training_set.encoding)
        ).select("features", residual.alias("residual"), F.abs(residual).alias("miss"))
    )
    spread_tree = DecisionTreeRegressor(
        labelCol="miss",
        predictionCol="expected_miss",
        leafCol="leaf",
        maxDepth=_SPREAD_TREE_DEPTH,
        minInstancesPerNode=_MIN_RESIDUALS_PER_LEAF,
        seed=SEED,
    ).fit(residuals_df)

    # Safe to collect: one row per leaf, so at most 2 ** _SPREAD_TREE_DEPTH rows.
    offsets_df = exact_quantiles(
        spread_tree.transform(residuals_df),
        ["leaf"],
        "residual",
        dict(zip(INTERVAL_COLUMNS, quantile_levels)),
    )
    leaf_offsets = offsets_df.collect()

    def build_bound_sql(column: str) -> str:
        when_clauses = " ".join(
            f"WHEN {row['leaf']!r}d THEN {row[column]!r}d" for row in leaf_offsets
        )
        return f"expm1(log_price + CASE leaf {when_clauses} END) AS {column}"

    interval_transformer = SQLTransformer(
        statement=f"SELECT *, {', '.join(map(build_bound_sql, INTERVAL_COLUMNS))} FROM __THIS__"
    )
    return PipelineModel([*point_model.stages, spread_tree, interval_transformer])


def classify_prices(model: PipelineModel | None, listings_df: DataFrame) -> DataFrame:
    """Return each listing's prediction interval and whether its price is below, within or above it."""
    if model is None:
        intervals_df = listings_df.withColumns(
            dict.fromkeys(INTERVAL_COLUMNS, lit(None).cast("double"))
        ).limit(0)
    else:
        intervals_df = model.transform(listings_df)
    price = col("price")
    verdict = when(price < col("price_low"), "below").when(
        price > col("price_high"), "above"
    )
    return intervals_df.select(
        "item_id",
        price.alias("actual"),
        *INTERVAL_COLUMNS,
        verdict.otherwise("within").alias("verdict"),
    )
