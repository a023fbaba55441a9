"""Data quality checks, row count reports and rule coverage reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    getbit,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tomescope.functions.expressions import case_when
from tomescope.functions.risk import HIGH_RISK, LOW_RISK
from tomescope.operators import analysis, features
from tomescope.operators.relational import filter_without_pushdown, melt, union_all

_MAX_FAILURES_SHOWN = 20


class DataQualityError(ValueError):
    """Raised when a data test fails, stopping the job before it publishes any output."""


@dataclass(frozen=True)
class AcceptedValues:
    """A test that a column contains only the given values or null. `severity` is 'fail' or 'warn'."""

    column: str
    values: tuple[str, ...]
    severity: str = "fail"


ANALYSIS_TESTS = (AcceptedValues("risk_category", (HIGH_RISK, LOW_RISK)),)
MART_TESTS = (
    *ANALYSIS_TESTS,
    AcceptedValues("volume_confidence", analysis.CONFIDENCE_LEVELS),
    AcceptedValues("condition", tuple(features.CONDITION_RANKS), severity="warn"),
)


def check_accepted_values(
    df: DataFrame, layer: str, tests: Sequence[AcceptedValues]
) -> DataFrame:
    """Run the tests in one pass, returning a count and `status` per tested column and distinct non-null value."""
    found_value = col("found_value")
    unpivoted = melt(
        df,
        [],
        {test.column: col(test.column) for test in tests},
        "column_name",
        "found_value",
    )
    counts = (
        unpivoted.filter(found_value.isNotNull())
        .groupBy("column_name", found_value)
        .agg(count("*").alias("listings"))
    )
    violations = [
        (
            (col("column_name") == test.column) & ~found_value.isin(*test.values),
            test.severity,
        )
        for test in tests
    ]
    return counts.select(
        lit(layer).alias("layer"), "*", case_when(violations, "pass").alias("status")
    )


def check_features(listings: DataFrame) -> DataFrame:
    """Count invalid training values: negative prices or volume counts, and null features or targets."""
    failure_counts = {
        "negative_price": count_if(col("price") < 0),
        "null_feature": sum(count_if(col(name).isNull()) for name in features.FEATURES),
        "negative_volume_count": count_if(col("volume_count") < 0),
        "null_price": count_if(col("price").isNull()),
    }
    totals = listings.agg(
        count("*").alias("checked_rows"), *_alias_columns(failure_counts)
    )
    checks = totals.unpivot(
        "checked_rows", list(failure_counts), "check_name", "failures"
    )
    status = when(col("failures") == 0, "pass").otherwise("fail")
    return checks.select(
        "check_name", "failures", "checked_rows", status.alias("status")
    )


def require_passed(report: DataFrame) -> None:
    """Raise `DataQualityError` listing the failed rows if any `status` in the report is 'fail'."""
    failed_rows = (
        report.filter(col("status") == "fail").drop("status").take(_MAX_FAILURES_SHOWN)
    )
    if failed_rows:
        raise DataQualityError(
            "data tests failed: " + "; ".join(str(row.asDict()) for row in failed_rows)
        )


def check_key_alignment(
    datasets: Mapping[str, DataFrame], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compare distinct `item_id`s between pairs of named datasets, scanning each dataset once."""
    tagged_ids = union_all(
        df.select("item_id", lit(1 << index).alias("sets"))
        for index, df in enumerate(datasets.values())
    )
    id_bitmasks = (
        tagged_ids.filter(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(bit_or("sets").alias("sets"))
    )
    in_dataset = {
        name: getbit("sets", lit(index)) == 1 for index, name in enumerate(datasets)
    }
    comparisons = [
        struct(
            lit(f"{left}_{right}").alias("pair"),
            count_if(in_dataset[left]).alias("left_ids"),
            count_if(in_dataset[right]).alias("right_ids"),
            count_if(in_dataset[left] & ~in_dataset[right]).alias("only_left"),
            count_if(in_dataset[right] & ~in_dataset[left]).alias("only_right"),
        )
        for left, right in pairs
    ]
    report = id_bitmasks.agg(array(*comparisons).alias("pairs")).select(inline("pairs"))
    return report.withColumn("aligned", col("only_left") + col("only_right") == 0)


def require_aligned(datasets: Mapping[str, DataFrame]) -> None:
    """Raise `DataQualityError` unless all datasets contain the same `item_id`s."""
    first, *others = datasets
    report = check_key_alignment(datasets, [(first, other) for other in others])
    require_passed(
        report.withColumn("status", when(col("aligned"), "pass").otherwise("fail"))
    )


def compute_row_count_funnel(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the rows retained and dropped at each stage from the raw table to the training set."""
    version_counts = raw.groupBy("item_id").count()
    is_eligible = features.is_eligible()
    is_eligible_with_price = is_eligible & col("price").isNotNull()
    raw_stages = {
        "raw": F.sum("count"),
        "with_id": F.sum(when(col("item_id").isNotNull(), col("count"))),
        "latest": count("item_id"),
    }
    fact_stages = {
        "mart": count("*"),
        "low_risk": count_if(col("risk_category") == LOW_RISK),
        "eligible": count_if(is_eligible),
        "priced": count_if(is_eligible_with_price),
        "train": count_if(is_eligible_with_price & (col("split") == "train")),
    }
    stages = [*raw_stages, *fact_stages]
    totals = (
        version_counts.agg(*_alias_columns(raw_stages))
        .unionByName(
            features.with_split(facts).agg(*_alias_columns(fact_stages)),
            allowMissingColumns=True,
        )
        .agg(*[coalesce(F.sum(stage), lit(0)).alias(stage) for stage in stages])
    )
    steps = [
        struct(
            lit(step).alias("step"),
            lit(stage).alias("stage"),
            col(stage).alias("row_count"),
            (col(previous_stage) - col(stage)).alias("dropped"),
            try_divide(stage, "raw").alias("share_of_raw"),
        )
        for step, (previous_stage, stage) in enumerate(
            zip(["raw", *stages], stages), start=1
        )
    ]
    return totals.select(inline(array(*steps)))


def volume_source_coverage(listings: DataFrame) -> DataFrame:
    """Count how often each tier extracts a volume and how often it supplies the resolved volume."""
    conditions = {source: col(source).isNotNull() for source in analysis.START_SOURCES}
    conditions["none"] = coalesce(*analysis.START_SOURCES).isNull()
    source_stats = [
        struct(
            lit(source).alias("source"),
            count_if(condition).alias("found"),
            count_if(col("decided_by") == source).alias("decided"),
            try_divide(count_if(condition), count("*")).alias("found_share"),
        )
        for source, condition in conditions.items()
    ]
    resolved = listings.withColumn(
        "decided_by", coalesce(analysis.resolve_volume_source(), lit("none"))
    )
    return resolved.agg(array(*source_stats).alias("sources")).select(inline("sources"))


def review_queue(listings: DataFrame) -> DataFrame:
    """Return listings whose title and description volumes conflict, with the values parsed from both."""
    volume_cols = [
        *analysis.TITLE_DESCRIPTION_COLUMN_PAIRS.keys(),
        *analysis.TITLE_DESCRIPTION_COLUMN_PAIRS.values(),
    ]
    return filter_without_pushdown(listings, analysis.has_volume_conflict()).select(
        "item_id", "title", *volume_cols
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
