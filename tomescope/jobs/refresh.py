"""End-to-end batch pipeline: ingestion, fact table, data quality tests, feature sets, training and evaluation."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tomescope.jobs import ingestion, layers, pricing, text_risk
from tomescope.models.price import BoostedTrees, Regressor
from tomescope.operators.features import filter_test_rows, train_rows
from tomescope.operators.metrics import REGRESSION_METRICS
from tomescope.sources.outputs import Output
from tomescope.sources.tables import STOP_WORDS
from tomescope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORTED_FACTS = ("price", "volume_count", "volume_confidence", "risk_category")


def _run_stage(
    resume: bool, name: str, output: Output, source: str, build: Callable[[], object]
) -> str:
    """Build `output` and return its version. When resuming, skip the build if it was already built from `source`."""
    if resume and output.source() == source:
        log.info("%s: up to date", name)
    else:
        try:
            build()
        except Exception:
            log.error("%s: failed", name)
            raise
        log.info("%s: published at %s", name, output.path())
    return output.current().version


def full_refresh(
    data_dir: str,
    warehouse: Warehouse,
    regressor: Regressor = BoostedTrees(),
    resume: bool = False,
) -> DataFrame:
    """Run each stage on the previous stage's published output and return a single row of counts and metrics.

    Reads listings from the warehouse if any have been ingested, otherwise from `data_dir`. The first failure
    stops the run. With `resume`, a stage is skipped if its published output was built from the current input
    version. Use this to continue an interrupted run with the same settings.
    """
    raw_df, latest_df, source_version = layers.listing_source(data_dir, warehouse)
    report = warehouse.report(pricing.METRICS_REPORT, "json")
    run_stage = partial(_run_stage, resume)
    mart_version = run_stage(
        "fact table",
        warehouse.mart,
        source_version,
        lambda: layers.publish_mart(latest_df, warehouse, source_version),
    )
    features_version = run_stage(
        "feature sets",
        warehouse.feature_sets,
        mart_version,
        lambda: pricing.prepare_feature_sets(warehouse),
    )
    model_version = run_stage(
        "price model",
        warehouse.price_model,
        features_version,
        lambda: pricing.train_model(warehouse, regressor),
    )
    run_stage(
        "evaluation", report, model_version, lambda: pricing.evaluate_model(warehouse)
    )

    outputs = {
        "raw_rows": raw_df,
        "mart_rows": warehouse.mart.read(),
        "train_rows": train_rows(warehouse.feature_sets.read()),
        "test_rows": filter_test_rows(warehouse.feature_sets.read()),
        "prediction_rows": pricing.read_predictions(warehouse),
    }
    row_counts = [
        df.agg(count("*")).scalar().alias(name) for name, df in outputs.items()
    ]
    return report.read().select(*row_counts, *REGRESSION_METRICS)


def ingest_to_models(
    data_dir: str,
    warehouse: Warehouse,
    regressor: Regressor = BoostedTrees(),
    resume: bool = False,
) -> DataFrame:
    """Ingest landed data, then run `full_refresh` and train the text classifier on the resulting listings.

    Returns each fact row's split assignment for both models, with predictions for held-out rows.
    """
    ingestion.ingest(data_dir, warehouse)
    full_refresh(data_dir, warehouse, regressor, resume)
    listings_df, _, source_version = layers.listing_source(data_dir, warehouse)
    scores_report = warehouse.report(text_risk.SCORES_REPORT)
    stop_words_df = STOP_WORDS.read(warehouse.spark, data_dir)
    train_classifier = partial(
        text_risk.train_on_listings,
        listings_df,
        stop_words_df,
        warehouse,
        source_version,
    )
    _run_stage(
        resume, "text classifier", scores_report, source_version, train_classifier
    )

    dfs = [
        warehouse.mart.read().select("item_id", *_REPORTED_FACTS),
        listings_df.select("item_id", "last_run_id"),
        warehouse.feature_sets.read().select(
            "item_id", col("split").alias("price_split")
        ),
        pricing.read_predictions(warehouse).select(
            "item_id", col("predicted").alias("predicted_price")
        ),
        scores_report.read().withColumnsRenamed(
            {"split": "text_split", "probability": "risk_probability"}
        ),
    ]
    return reduce(lambda acc, df: acc.join(df, "item_id", "left"), dfs).select(
        "item_id",
        "last_run_id",
        *_REPORTED_FACTS,
        "price_split",
        "text_split",
        "predicted_price",
        "risk_probability",
    )
