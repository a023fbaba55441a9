"""Test operators that distribute large groups across tasks against brute-force results on skewed data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.comparing import assert_same_rows, records
from tomescope.operators import metrics, ordering, quantiles, relational
from tomescope.sources.literals import create_literal_df

pytestmark = pytest.mark.usefixtures("many_partitions")

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "p10": 0.1,
    "median": 0.5,
    "p95": 0.95,
    "highest": 1.0,
}


def skewed_values() -> dict[str, list[float]]:
    rng = random.Random(7)
    return {
        "hot": [9.99] * 2000
        + [round(rng.lognormvariate(3, 1), 2) for _ in range(3000)],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(500)],
        "signed": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(501)
        ],
        "tiny": [5e-324, -5e-324, 0.0, -0.0, 1e-320],
        "pair": [1.0, 4.0],
        "": [3.0],
    }


@pytest.fixture
def values(spark):
    rows = [
        (group, value)
        for group, group_values in skewed_values().items()
        for value in group_values
    ]
    return create_literal_df(
        spark,
        [*rows, ("hot", None), ("unpriced", None), (None, 1.0)],
        "key string, x double",
    )


def test_quantiles_match_numpy(values):
    actual = {
        row.key: row
        for row in quantiles.exact_quantiles(
            values, ["key"], "x", QUANTILE_LEVELS
        ).collect()
    }
    assert actual.keys() == skewed_values().keys()
    for group, group_values in skewed_values().items():
        assert actual[group].n == len(group_values)
        expected = np.quantile(group_values, list(QUANTILE_LEVELS.values()))
        assert [actual[group][name] for name in QUANTILE_LEVELS] == pytest.approx(
            expected, rel=1e-13, abs=0
        )


def test_frequency_weighted_quantiles_match_unaggregated_quantiles(values):
    weighted_df = quantiles.exact_quantiles(
        values.groupBy("key", "x").count(),
        ["key"],
        "x",
        QUANTILE_LEVELS,
        weight="count",
    )
    assert_same_rows(
        records(weighted_df),
        records(quantiles.exact_quantiles(values, ["key"], "x", QUANTILE_LEVELS)),
    )


def test_global_quantiles_of_all_null_input_return_one_null_row(values):
    result_df = quantiles.exact_quantiles(
        values.filter("key = 'unpriced'"), [], "x", quantiles.MEDIAN
    )
    assert records(result_df) == [{"n": 0, "median": None}]


def test_row_numbers_and_running_sums_span_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabc"), position, rng.randint(0, 9))
        for position in rng.sample(range(10**6), 3000)
    ]
    df = create_literal_df(spark, rows, "key string, place int, size bigint")

    expected_row_numbers = set()
    expected_sums = set()
    row_counts = Counter()
    running_sums = Counter()
    for key, position, size in sorted(rows):
        row_counts[key] += 1
        expected_row_numbers.add((key, position, size, row_counts[key]))
        expected_sums.add((key, position, size, running_sums[key]))
        running_sums[key] += size
    assert (
        set(ordering.with_row_number(df, ["key"], ["place"], "number").collect())
        == expected_row_numbers
    )
    assert (
        set(
            ordering.with_exclusive_running_sum(
                df, ["key"], ["place"], "size", "before"
            ).collect()
        )
        == expected_sums
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("limit_bytes", [0, relational.BROADCAST_LIMIT_BYTES])
def test_lookup_join_matches_plain_join_above_and_below_broadcast_limit(
    spark, how, limit_bytes
):
    df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 == 0, 0).when(col("id") > 9, col("id"))
    )
    lookup_df = spark.range(0, 4000, 2).select(
        col("id").alias("key"), (col("id") * 2).alias("figure")
    )
    joined_df = relational.materialize_and_join_lookup(
        df, lookup_df, ["key"], "id", how, limit_bytes
    )
    assert_same_rows(records(joined_df), records(df.join(lookup_df, "key", how)))
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("SortMergeJoin" in plan) == ("_salt" in plan) == (limit_bytes <= 0)


@pytest.mark.parametrize("hot_key", [5, None])
def test_salted_join_distributes_hot_key_with_mismatched_key_types(spark, hot_key):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).cast("int")
    df = spark.range(60_000).withColumn("key", join_key)
    lookup_df = spark.range(-5, 60_000).select(
        when(col("id") > -5, col("id")).otherwise(2**40).alias("key")
    )
    joined_df = relational.join_salted(
        df, lookup_df.withColumn("figure", col("key")), ["key"], "id", "left"
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("figure"))
        .collect()
    )
    _, row_counts, match_counts = zip(*partition_stats)
    assert sum(row_counts) == 60_000 and sum(match_counts) == (
        60_000 if hot_key else 40_000
    )
    assert len(row_counts) == 7 and max(row_counts) < 1.3 * min(row_counts)


def test_join_skips_salting_for_uniform_keys(spark):
    joined_df = relational.join_salted(
        spark.range(5000), spark.range(0, 5000, 2), ["id"], "id"
    )
    assert (
        joined_df.count() == 2500
        and "_salt" not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_auc_matches_pairwise_reference(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("xy"), rng.randint(0, 1), rng.choice([0.5, 0.0, 1.0, rng.random()]))
        for _ in range(600)
    ]
    rows += [("one class", 1, 0.9)]
    scores = defaultdict(list)
    for model, label, probability in rows:
        scores[model, label].append(probability)

    predictions_df = create_literal_df(
        spark, rows, "model string, label int, probability double"
    )
    actual = {
        row.model: row
        for row in metrics.binary_metrics(predictions_df, ["model"]).collect()
    }
    for model in "xy":
        margins = np.subtract.outer(scores[model, 1], scores[model, 0])
        assert actual[model].auc == pytest.approx((np.sign(margins).mean() + 1) / 2)
    assert actual["one class"].auc is None and actual["one class"].recall == 1


@pytest.mark.parametrize(
    ("pairs", "r2"),
    [
        ([(2, 1)], None),
        ([(2, 2), (2, 2)], 1),
        ([(2, 2), (2, 3)], 0),
        ([(1, 2), (3, 3)], 0.5),
    ],
)
def test_r2_handles_degenerate_variance(spark, pairs, r2):
    assert (
        metrics.regression_metrics(
            create_literal_df(spark, pairs, "actual double, predicted double")
        )
        .first()
        .r2
        == r2
    )


def test_tied_candidates_share_a_rank_and_only_one_is_best(spark):
    scores = [
        ("b", -1.0),
        ("b", -3.0),
        ("a", -2.0),
        ("a", -2.0),
        ("c", -9.0),
        ("c", -8.0),
    ]
    ranked_df = metrics.rank_cv_candidates(
        create_literal_df(spark, scores, "name string, score double"), ["name"]
    )
    assert sorted(
        ranked_df.select("name", "score_rank", "is_best", "overlaps_best").collect()
    ) == [
        ("a", 1, True, True),
        ("b", 1, False, True),
        ("c", 3, False, False),
    ]
