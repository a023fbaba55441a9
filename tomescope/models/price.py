"""Fair-price regressors. Each is trained on ln(1 + price) and predicts on the original price scale.

A fitted model is a plain `PipelineModel` that includes its encoding and scaling stages: it takes the
feature columns and adds `predicted`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log1p

from tomescope.models.encoding import MAX_INDICATORS, FeatureEncoding
from tomescope.models.training import (
    ROWS_PER_SHARD,
    SHARDS,
    fit_pipeline,
    repartition_into_shards,
    compute_shard_count,
)
from tomescope.operators.features import NUMERIC_FEATURES, SEED
from tomescope.sources.scratch import checkpoint

TREE_LOSSES = ("squared", "absolute")
# Tweedie variance power per loss: variance is proportional to the mean price raised to this power.
VARIANCE_POWERS = {"gamma": 2.0, "tweedie": 1.5}

# Cap the predicted log price so that even a linear model's most extreme price stays finite when squared.
MAX_LOG_PRICE = 300

_REGRESSOR_COLUMN_PARAMS = {"labelCol": "label", "predictionCol": "output"}
SPLIT_CANDIDATES = 64
# Trees store one bin per feature per row, so rows with more features than this count as multiple rows in shard sizing.
_INPUTS_PER_ROW = 100


def _build_price_transformer() -> Transformer:
    """Build a transformer that adds `log_price` and `predicted` from the regressor output."""
    log_price_sql = f"least(output, {MAX_LOG_PRICE}d)"
    select_sql = f"{log_price_sql} AS log_price, expm1({log_price_sql}) AS predicted"
    return SQLTransformer(statement=f"SELECT *, {select_sql} FROM __THIS__")


@dataclass(frozen=True)
class TrainingLayout:
    """Partitioning and feature vector settings for a regressor's training data.

    Each pass runs in `shards` tasks, or a multiple of that if tasks would exceed `rows_per_shard` rows. A tree leaf
    needs at least `min_listings` listings, so rarer indicators can never be split on and are excluded from the feature
    vector. `max_indicators` limits the size of that vector.
    """

    shards: int = SHARDS
    min_listings: int = 5
    max_indicators: int = MAX_INDICATORS
    rows_per_shard: int = ROWS_PER_SHARD

    def deal(self, listings_df: DataFrame, encoding: FeatureEncoding) -> DataFrame:
        """Repartition listings so that the data per task stays bounded as the row and feature counts grow."""
        weighted_row_count = listings_df.count() * max(
            1, len(encoding.names) / _INPUTS_PER_ROW
        )
        return repartition_into_shards(
            listings_df,
            compute_shard_count(weighted_row_count, self.shards, self.rows_per_shard),
        )


class Regressor(Protocol):
    name: ClassVar[str]
    layout: TrainingLayout

    def stages(self) -> list[Estimator | Transformer]:
        """Return the unfitted pipeline stages that compute `predicted` from `features`."""


@dataclass(frozen=True)
class Linear:
    """Least-squares linear regression with an intercept."""

    name: ClassVar[str] = "linear"

    layout: TrainingLayout = TrainingLayout(min_listings=1)

    def stages(self) -> list[Estimator | Transformer]:
        # A column's one-hot indicators sum to 1, so a tiny ridge penalty is needed for a unique solution.
        return [
            LinearRegression(regParam=1e-8, **_REGRESSOR_COLUMN_PARAMS),
            _build_price_transformer(),
        ]


@dataclass(frozen=True)
class RandomForest:
    name: ClassVar[str] = "random_forest"

    trees: int = 30
    max_depth: int = 9
    seed: int = SEED
    layout: TrainingLayout = TrainingLayout()

    def stages(self) -> list[Estimator | Transformer]:
        forest = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.layout.min_listings,
            featureSubsetStrategy="0.6",
            maxBins=SPLIT_CANDIDATES,
            seed=self.seed,
            **_REGRESSOR_COLUMN_PARAMS,
        )
        return [forest, _build_price_transformer()]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees. The defaults match the production price model.

    Spark's GBT supports only squared and absolute loss. For 'gamma' and 'tweedie', trees are trained with squared
    loss, then calibrated by a log-link GLM of price on the tree output, which minimizes the corresponding deviance.
    """

    name: ClassVar[str] = "boosted_trees"

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    loss: str = "absolute"
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    seed: int = SEED
    layout: TrainingLayout = TrainingLayout()

    def __post_init__(self) -> None:
        if self.loss not in (*TREE_LOSSES, *VARIANCE_POWERS):
            raise ValueError(
                f"loss must be one of {(*TREE_LOSSES, *VARIANCE_POWERS)}, not {self.loss!r}"
            )

    def stages(self) -> list[Estimator | Transformer]:
        booster = GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.layout.min_listings,
            stepSize=self.learning_rate,
            lossType=self.loss if self.loss in TREE_LOSSES else "squared",
            subsamplingRate=self.row_fraction,
            featureSubsetStrategy=(
                "all" if self.feature_fraction == 1 else str(self.feature_fraction)
            ),
            maxBins=SPLIT_CANDIDATES,
            seed=self.seed,
            **_REGRESSOR_COLUMN_PARAMS,
        )
        if self.loss in TREE_LOSSES:
            return [booster, _build_price_transformer()]
        calibrator = GeneralizedLinearRegression(
            family="tweedie",
            variancePower=VARIANCE_POWERS[self.loss],
            linkPower=0.0,
            featuresCol="tree_output",
            labelCol="target",
            predictionCol="predicted",
        )
        return [
            booster,
            VectorAssembler(inputCols=["output"], outputCol="tree_output"),
            calibrator,
        ]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data with one row per listing, reusable across regressors that share a layout."""

    encoding: FeatureEncoding
    encoder: PipelineModel
    rows: DataFrame

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        target_column: str = "price",
        numeric_features: Sequence[str] = NUMERIC_FEATURES,
        scale_features: bool = True,
        layout: TrainingLayout = TrainingLayout(),
    ) -> TrainingSet | None:
        """Fit and apply the feature encoding, or return None for empty input. Scans `train_df` three times."""
        encoding = FeatureEncoding.fit(
            train_df, numeric_features, layout.min_listings, layout.max_indicators
        )
        if encoding is None:
            return None
        encoding = encoding if scale_features else encoding.unscaled()
        encoder = encoding.pipeline()
        encoded_df = encoder.transform(layout.deal(train_df, encoding)).select(
            "features",
            col(target_column).alias("target"),
            log1p(target_column).alias("label"),
        )
        return cls(encoding, encoder, checkpoint(encoded_df))

    def fit(self, regressor: Regressor) -> PipelineModel:
        return PipelineModel(
            [*self.encoder.stages, *fit_pipeline(regressor.stages(), self.rows).stages]
        )


def fit(training_set: TrainingSet | None, regressor: Regressor) -> PipelineModel | None:
    """Fit the regressor, or return None if there is no training set."""
    return training_set.fit(regressor) if training_set else None


def predict_or_null(model: PipelineModel | None, listings_df: DataFrame) -> DataFrame:
    """Add a `predicted` column, which is null if `model` is None. `listings_df` must contain the feature columns."""
    if model is None:
        return listings_df.withColumn("predicted", lit(None).cast("double"))
    return model.transform(listings_df).select(*listings_df.columns, "predicted")


def predict(model: PipelineModel | None, listings_df: DataFrame) -> DataFrame:
    """Like `predict_or_null`, but return an empty DataFrame if `model` is None."""
    return predict_or_null(model, listings_df if model else listings_df.limit(0))


def predict_prices(model: PipelineModel | None, listings_df: DataFrame) -> DataFrame:
    """Like `predict`, but also add each listing's price as `actual`."""
    return predict(model, listings_df).withColumn("actual", col("price"))
