"""Shared training utilities for partitioning data for iterative fits and keeping fitted models lightweight."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# Defaults for the minimum number of tasks per training pass and the approximate maximum rows per task.
SHARDS = 4
ROWS_PER_SHARD = 250_000


def compute_shard_count(n_rows: float, min_shards: int, rows_per_shard: int) -> int:
    """Return the smallest multiple of `min_shards` that keeps the average shard within `rows_per_shard` rows."""
    return min_shards * max(1, math.ceil(n_rows / (min_shards * rows_per_shard)))


def repartition_into_shards(listings_df: DataFrame, n_shards: int) -> DataFrame:
    """Hash-partition listings into `n_shards` partitions, each in a deterministic pseudorandom order.

    Partition assignment and row order depend only on hashes of `item_id`, so a seeded fit is reproducible regardless
    of input order or cluster size.
    """
    return listings_df.repartition(n_shards, "item_id").sortWithinPartitions(
        xxhash64("item_id"), "item_id"
    )


def fit_pipeline(
    stages: Sequence[Estimator | Transformer], train_df: DataFrame
) -> PipelineModel:
    """Fit a pipeline and drop its training summaries.

    A summary references the SparkSession, which would be serialized with every scoring task. In Spark 4.1, that
    fails once the session has used an `Observation`.
    """
    model = Pipeline(stages=list(stages)).fit(train_df)
    for stage in model.stages:
        if getattr(stage, "hasSummary", False):
            stage._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model
