"""Feature importance and partial dependence for fitted price models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lag,
    lit,
    min_by,
    struct,
    substring_index,
    when,
)

from tomescope.functions.expressions import percent
from tomescope.models.encoding import get_feature_names
from tomescope.models.price import predict
from tomescope.operators.features import FEATURES
from tomescope.operators.ordering import with_row_number
from tomescope.operators.relational import melt
from tomescope.sources.literals import create_literal_df
from tomescope.sources.scratch import create_scratch_folder

# Partial dependence grids: flags and volume count use fixed values; the rest use every value seen in training.
FLAG_SWEEPS = ("is_special_edition", "is_boxset")
VOLUME_COUNT_SWEEP = range(1, 46)
OBSERVED_SWEEPS = ("seller_location", "condition_encoded")


def _extract_tree_splits(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    """Return one row per tree split with its feature index, cover (training row count) and gain (error reduction)."""
    if model is None:
        return create_literal_df(spark, [], "position int, cover double, gain double")
    ensembles = [
        stage
        for stage in model.stages
        if isinstance(stage, (GBTRegressionModel, RandomForestRegressionModel))
    ]
    if not ensembles:
        raise ValueError("feature importance needs a tree model")
    # PySpark does not expose tree nodes, so read them from the saved model's Parquet data.
    path = f"{create_scratch_folder(spark)}/trees"
    ensembles[0].save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("nodeData.*")
    cover = col("impurityStats")[0]
    return nodes_df.filter(col("leftChild") >= 0).select(
        col("split.featureIndex").alias("position"),
        cover.alias("cover"),
        (col("gain") * cover).alias("gain"),
    )


def compute_feature_importance(
    model: PipelineModel | None, feature_names: Sequence[str], train_df: DataFrame
) -> DataFrame:
    """Compute each encoded feature's importance as its percentage share of split count, mean gain and mean cover.

    `feature_names` must be in feature vector order. Indicators in `train_df` too rare to be encoded are marked unused.
    """
    spark = train_df.sparkSession
    split_stats_df = (
        _extract_tree_splits(spark, model)
        .groupBy("position")
        .agg(
            F.count("*").alias("split_count"),
            avg("gain").alias("gain"),
            avg("cover").alias("cover"),
        )
    )
    pct_columns = [
        F.round(
            percent(col(metric), F.sum(metric).over(Window.partitionBy())), 2
        ).alias(name)
        for name, metric in {
            "gain_pct": "gain",
            "weight_pct": "split_count",
            "cover_pct": "cover",
        }.items()
    ]
    names_df = create_literal_df(
        spark, enumerate(feature_names), "position int, feature string"
    )
    used_features_df = split_stats_df.join(names_df, "position").select(
        "feature", "split_count", *pct_columns
    )
    importance_df = (
        get_feature_names(train_df).join(used_features_df, "feature", "left").fillna(0)
    )
    ranked_df = with_row_number(
        importance_df.withColumn("order", -col("gain_pct")),
        [],
        ["order", "feature"],
        "gain_rank",
    )
    return ranked_df.select(
        *used_features_df.columns,
        (col("split_count") == 0).alias("unused"),
        col("gain_rank").cast("int"),
    )


def compute_partial_dependence(
    model: PipelineModel | None, train_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Predict the price of the single listing in `baseline_df`, varying one feature at a time.

    For flags, `delta` on the 'true' row is the change in predicted price from enabling the flag.
    """
    baseline_row = baseline_df.first()
    feature = col("feature")
    value = col("feature_value")

    fixed_grid = [(name, flag) for name in FLAG_SWEEPS for flag in ("false", "true")]
    fixed_grid += [("volume_count", str(count)) for count in VOLUME_COUNT_SWEEP]
    observed_columns = {name: col(name).cast("string") for name in OBSERVED_SWEEPS}
    grid_df = create_literal_df(
        train_df.sparkSession, fixed_grid, "feature string, feature_value string"
    ).unionByName(
        melt(train_df, [], observed_columns, "feature", "feature_value").distinct()
    )

    def build_feature_column(name: str):
        data_type = baseline_df.schema[name].dataType
        return when(feature == name, value.try_cast(data_type)).otherwise(
            lit(baseline_row[name]).cast(data_type)
        )

    predictions_df = predict(
        model,
        grid_df.withColumns({name: build_feature_column(name) for name in FEATURES}),
    )
    # Only a flag's two rows share a window partition, which avoids shuffling all locations to one task.
    flag_window = Window.partitionBy(
        feature, when(~feature.isin(*FLAG_SWEEPS), value)
    ).orderBy(value)
    delta = col("predicted") - lag("predicted").over(flag_window)
    return predictions_df.select(feature, value, "predicted", delta.alias("delta"))


def summarize_feature_effects(
    importance_df: DataFrame,
    dependence_df: DataFrame,
    baseline_prediction_df: DataFrame,
) -> DataFrame:
    """Return each unencoded feature's total importance and the values with the lowest and highest predicted price.

    `baseline_prediction_df` is a single row with the `predicted` price of the unmodified baseline listing.
    """
    totals_df = importance_df.groupBy(
        substring_index("feature", "=", 1).alias("feature")
    ).agg(
        F.count("*").alias("encoded_inputs"),
        F.sum("split_count").alias("split_count"),
        F.round(F.sum("gain_pct"), 2).alias("gain_pct"),
    )
    predicted = col("predicted")
    value = col("feature_value")
    extremes_df = dependence_df.groupBy("feature").agg(
        min_by(value, struct(predicted, value)).alias("lowest_value"),
        F.min(predicted).alias("lowest_price"),
        min_by(value, struct(-predicted, value)).alias("highest_value"),
        F.max(predicted).alias("highest_price"),
    )
    return totals_df.withColumn(
        "baseline_price", baseline_prediction_df.select(predicted).scalar()
    ).join(extremes_df, "feature", "left")
