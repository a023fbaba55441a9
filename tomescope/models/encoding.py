"""One-hot encoding and robust scaling of the price features, fitted on training data only.

Spark's `RobustScaler` uses approximate quartiles and zeroes out features with an interquartile range (IQR) of 0,
which includes most indicators. This module uses exact quartiles and leaves those features unscaled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tomescope.operators.features import (
    BOOLEAN_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    train_rows,
)
from tomescope.operators.quantiles import exact_quantiles
from tomescope.operators.relational import materialize_and_join_lookup
from tomescope.sources.scratch import materialize

# Every task holds the whole model in memory, so the number of features must be bounded.
MAX_INDICATORS = 100_000

# A misparsed range can produce an infinite volume count, which Spark's estimators reject.
_INFINITY_REPLACEMENT = 1e15


def _indicator_name_sql(column: str) -> str:
    """Build a SQL expression for the name of a row's one-hot indicator, such as 'currency=USD'."""
    return f"concat('{column}=', {column})"


def _finite_double_sql(column: str) -> str:
    """Build a SQL expression that casts a column to double and replaces null, NaN and +inf with a finite value."""
    return f"if(double({column}) < double('inf'), double({column}), {_INFINITY_REPLACEMENT}d)"


def _unpivot_features(
    listings_df: DataFrame, id_columns: Sequence[str], numeric_features: Sequence[str]
) -> DataFrame:
    """Unpivot each listing into one row per numeric feature, boolean feature and active indicator."""
    feature_values = [
        (lit(name), col(name).cast("double"))
        for name in (*numeric_features, *BOOLEAN_FEATURES)
    ]
    feature_values += [
        (F.expr(_indicator_name_sql(name)), lit(1.0)) for name in CATEGORICAL_FEATURES
    ]
    feature_structs = [
        struct(name.alias("feature"), value.alias("raw_value"))
        for name, value in feature_values
    ]
    return listings_df.select(*id_columns, inline(array(*feature_structs)))


def get_feature_names(train_df: DataFrame) -> DataFrame:
    """Return the distinct encoded `feature` names in the training data."""
    return (
        _unpivot_features(train_df, [], NUMERIC_FEATURES).select("feature").distinct()
    )


def _count_feature_values(
    train_df: DataFrame, numeric_features: Sequence[str]
) -> DataFrame:
    return materialize(
        _unpivot_features(train_df, [], numeric_features)
        .groupBy("feature", "raw_value")
        .count()
    )


def _compute_iqr_divisors(counts_df: DataFrame) -> DataFrame:
    """Compute the scaling `divisor` for each encoded `feature`: its IQR, or 1 if the IQR is zero or not finite.

    Zero counts for indicators are derived from the total listing count, without materializing a row per zero.
    """
    n_listings = (
        counts_df.filter(col("feature") == BOOLEAN_FEATURES[0])
        .agg(F.sum("count"))
        .scalar()
    )
    zero_counts_df = counts_df.filter(col("feature").contains("=")).select(
        "feature",
        lit(0.0).alias("raw_value"),
        (n_listings - col("count")).alias("count"),
    )
    all_counts_df = counts_df.unionByName(zero_counts_df).filter(col("count") > 0)
    quartiles_df = exact_quantiles(
        all_counts_df,
        ["feature"],
        "raw_value",
        {"q1": 0.25, "q3": 0.75},
        weight="count",
    )
    iqr = col("q3") - col("q1")
    is_valid_iqr = (iqr > 0) & (iqr < float("inf"))
    return quartiles_df.select(
        "feature", when(is_valid_iqr, iqr).otherwise(1.0).alias("divisor")
    )


def encode_features(features_df: DataFrame) -> DataFrame:
    """Return the raw and scaled values of each listing's non-zero encoded features. Unseen categories are ignored.

    Scans `features_df` twice, so pass a materialized DataFrame.
    """
    nonzero_df = _unpivot_features(
        features_df, ["item_id", "split"], NUMERIC_FEATURES
    ).filter(col("raw_value") != 0)
    divisors_df = _compute_iqr_divisors(
        _count_feature_values(train_rows(features_df), NUMERIC_FEATURES)
    )
    joined_df = materialize_and_join_lookup(
        nonzero_df, divisors_df, ["feature"], spread_by="item_id"
    )
    scaled_value = (col("raw_value") / col("divisor")).alias("scaled_value")
    return joined_df.select(
        "item_id", "feature", "split", "raw_value", "divisor", scaled_value
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Encoded feature names and their scaling divisors, in feature vector order."""

    columns: tuple[str, ...]
    indicators: tuple[str, ...]
    divisors: tuple[float, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.columns, *self.indicators)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_features: Sequence[str] = NUMERIC_FEATURES,
        min_listings: int = 1,
        max_indicators: int = MAX_INDICATORS,
    ) -> FeatureEncoding | None:
        """Fit the encoding on the training data, dropping indicators that occur in fewer than `min_listings` rows.

        Returns None for empty input. Raises ValueError if more than `max_indicators` indicators remain.
        """
        columns = (*numeric_features, *BOOLEAN_FEATURES)
        counts_df = _count_feature_values(train_df, numeric_features).filter(
            col("feature").isin(*columns) | (col("count") >= min_listings)
        )
        divisors = dict(
            _compute_iqr_divisors(counts_df).take(len(columns) + max_indicators + 1)
        )
        if not divisors:
            return None
        if len(divisors) > len(columns) + max_indicators:
            raise ValueError(
                f"over {max_indicators} currencies and locations: raise max_indicators or min_listings"
            )
        indicators = tuple(sorted(divisors.keys() - columns))
        return cls(
            columns,
            indicators,
            tuple(divisors[name] for name in (*columns, *indicators)),
        )

    def unscaled(self) -> FeatureEncoding:
        return FeatureEncoding(
            self.columns, self.indicators, (1.0,) * len(self.divisors)
        )

    def compact_features(self) -> tuple[Column, Column]:
        """Return the contents of the `features` vector as two arrays: scaled `columns` values and category names."""
        scaled_values = [
            F.expr(_finite_double_sql(name)) * (1 / divisor)
            for name, divisor in zip(self.columns, self.divisors)
        ]
        return array(*scaled_values), array(
            *[F.expr(_indicator_name_sql(name)) for name in CATEGORICAL_FEATURES]
        )

    def pipeline(self) -> PipelineModel:
        """Build the Spark ML pipeline that adds the `features` vector. Its stages are saved with the model."""
        input_exprs = {
            f"{name}_input": _finite_double_sql(name) for name in self.columns
        }
        select_exprs = [f"{expr} AS {name}" for name, expr in input_exprs.items()]
        select_exprs.append(
            f"array({', '.join(map(_indicator_name_sql, CATEGORICAL_FEATURES))}) AS categories"
        )
        scaling_vector = Vectors.dense([1 / divisor for divisor in self.divisors])
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
            )
        ]
        assembler_inputs = list(input_exprs)
        if self.indicators:
            stages.append(
                CountVectorizerModel.from_vocabulary(
                    list(self.indicators), "categories", "indicators"
                )
            )
            assembler_inputs.append("indicators")
        stages.append(
            VectorAssembler(inputCols=assembler_inputs, outputCol="raw_features")
        )
        stages.append(
            ElementwiseProduct(
                scalingVec=scaling_vector, inputCol="raw_features", outputCol="features"
            )
        )
        return PipelineModel(stages)
