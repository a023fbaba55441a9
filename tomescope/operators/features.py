"""Listing eligibility, feature engineering and the train/test split for the price model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    conv,
    count,
    count_if,
    desc,
    substring,
    when,
)

from tomescope.functions.expressions import case_when, seeded_hash
from tomescope.functions.risk import HIGH_RISK
from tomescope.operators.ordering import first_per_key
from tomescope.operators.quantiles import MEDIAN, exact_quantiles
from tomescope.operators.relational import filter_without_pushdown, melt
from tomescope.sources.scratch import materialize

# Risk scores are excluded to avoid target leakage: the price score is derived from the target.
NUMERIC_FEATURES = (
    "title_length",
    "title_word_count",
    "volume_count",
    "volume_tier_encoded",
    "condition_encoded",
)
CATEGORICAL_FEATURES = ("currency", "seller_location")
BOOLEAN_FEATURES = (
    "is_boxset",
    "is_special_edition",
    "boxset_side_story_edition_included",
    "standalone_side_story_edition",
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *BOOLEAN_FEATURES)
MISSING_CATEGORY = "None"

# Conditions from worst to best. Unknown conditions default to a mid-range rank.
CONDITION_RANKS = {
    "Acceptable": 1,
    "Used": 2,
    "Good": 3,
    "Very Good": 4,
    "Like New": 5,
    "New": 6,
    "Brand New": 7,
}
UNKNOWN_CONDITION_RANK = 3

# Inclusive volume count bounds per tier. Any other count, such as 5.5, falls into the largest tier.
VOLUME_TIERS = {"single_volume": (1, 1), "small_bundle": (2, 5), "medium_set": (6, 15)}
LARGEST_VOLUME_TIER = "complete_large_set"

SEED = 42
TRAIN_PERCENT = 80
FOLDS = 5


def is_eligible() -> Column:
    """Check that a fact row is plausibly official (not high risk) and its volume confidence is not low."""
    return (col("risk_category") != HIGH_RISK) & (col("volume_confidence") != "low")


def with_ordinal_codes(facts: DataFrame) -> DataFrame:
    """Add the volume tier and ordinal encodings of the condition and tier."""
    condition_cases = [
        (col("condition") == name, rank) for name, rank in CONDITION_RANKS.items()
    ]
    tier_predicates = [
        col("volume_count").between(*bounds) for bounds in VOLUME_TIERS.values()
    ]
    tier_codes = range(1, len(VOLUME_TIERS) + 1)
    return facts.withColumns(
        {
            "condition_encoded": case_when(condition_cases, UNKNOWN_CONDITION_RANK),
            "volume_tier": case_when(
                zip(tier_predicates, VOLUME_TIERS), LARGEST_VOLUME_TIER
            ),
            "volume_tier_encoded": case_when(
                zip(tier_predicates, tier_codes), len(VOLUME_TIERS) + 1
            ),
        }
    )


def filter_eligible_listings(facts: DataFrame) -> DataFrame:
    """Keep the fact rows that represent the market for official books and add their ordinal encodings."""
    return with_ordinal_codes(filter_without_pushdown(facts, is_eligible()))


def fill_missing_categories(listings: DataFrame) -> DataFrame:
    """Fill null currencies and locations with a placeholder category."""
    return listings.fillna(MISSING_CATEGORY, list(CATEGORICAL_FEATURES))


def with_split(
    listings: DataFrame, seed: int = SEED, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add `split`, and a cross-validation `fold` for training rows.

    Both are derived from a hash of `item_id`, so assignments are stable when the table grows or a task is retried.
    """
    digest = seeded_hash(col("item_id"), seed)

    def hash_bucket(start: int, num_buckets: int) -> Column:
        return (
            conv(substring(digest, start, 8), 16, 10).cast("bigint") % num_buckets
        ).cast("int")

    is_train = hash_bucket(1, 100) < train_percent
    return listings.withColumns(
        {
            "split": when(is_train, "train").otherwise("test"),
            "fold": when(is_train, hash_bucket(9, FOLDS)),
        }
    )


def feature_sets(eligible_listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the features, target, split and fold for eligible listings with a non-null price."""
    priced_listings = fill_missing_categories(
        eligible_listings.filter(col("price").isNotNull())
    )
    return with_split(
        priced_listings.select("item_id", "title", *FEATURES, "price", *extra_columns)
    )


def train_rows(listings: DataFrame) -> DataFrame:
    return listings.filter(col("split") == "train")


def filter_test_rows(listings: DataFrame) -> DataFrame:
    return listings.filter(col("split") == "test")


def build_typical_listing(train: DataFrame) -> DataFrame:
    """Return one row with the median of each numeric feature and the mode of each remaining feature."""
    feature_counts = materialize(train.groupBy(*FEATURES).count())
    numeric_cols = {name: col(name).cast("double") for name in NUMERIC_FEATURES}
    categorical_cols = {
        name: col(name).cast("string")
        for name in (*CATEGORICAL_FEATURES, *BOOLEAN_FEATURES)
    }

    medians = exact_quantiles(
        melt(feature_counts, ["count"], numeric_cols, "feature", "number"),
        ["feature"],
        "number",
        MEDIAN,
        "count",
    )
    category_counts = (
        melt(feature_counts, ["count"], categorical_cols, "feature", "label")
        .groupBy("feature", "label")
        .agg(F.sum("count").alias("n"))
    )
    modes = first_per_key(category_counts, ["feature"], [desc("n"), asc("label")])

    def pivot_feature(name: str, value_col: str) -> Column:
        return F.max(when(col("feature") == name, col(value_col)))

    return medians.unionByName(modes, allowMissingColumns=True).agg(
        *[pivot_feature(name, "median").alias(name) for name in numeric_cols],
        *[
            pivot_feature(name, "label").cast(train.schema[name].dataType).alias(name)
            for name in categorical_cols
        ],
    )


def profile_fold_prices(train: DataFrame) -> DataFrame:
    """Summarize prices per fold to check whether expensive listings are concentrated in one fold."""
    return train.groupBy("fold").agg(
        count("*").alias("listings"),
        avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
        count_if(col("price") > 200).alias("over_200"),
    )
