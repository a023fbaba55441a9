"""Streaming jobs that produce high-risk listing alerts and fetch health metrics from item responses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, hour, timestamp_add
from pyspark.sql.streaming import StreamingQuery

from tomescope.functions.risk import HIGH_RISK
from tomescope.operators import analysis, responses, staging
from tomescope.operators.relational import filter_without_pushdown
from tomescope.sources.warehouse import Warehouse
from tomescope.streaming import runner

ALERT_TYPES = {
    "fetch_id": "bigint",
    "item_id": "string",
    "fetched_at": "timestamp_ntz",
    "title": "string",
    "price": "double",
    "text_risk_score": "int",
    "price_risk_score": "int",
    "total_risk_score": "int",
}


def _deduplicate_by_fetch_id(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by `fetch_id`, regardless of how late duplicates arrive.

    On a stream, `dropDuplicates` shuffles before dropping rows, so a heavily duplicated key would cause
    skew. Deduplicating each Arrow batch first limits the shuffle to one row per key per batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["fetch_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return responses.drop_duplicate_fetches(
        rows.mapInArrow(deduplicate_batches, rows.schema)
    )


def risk_alerts(item_responses: DataFrame) -> DataFrame:
    """Return one row per high-risk fetch. Deduplication runs last, so state is kept only for alerts."""
    analysed = analysis.add_analysis_columns(
        staging.stage(responses.parse_items(item_responses))
    )
    high_risk = filter_without_pushdown(analysed, col("risk_category") == HIGH_RISK)
    return _deduplicate_by_fetch_id(high_risk.select(*ALERT_TYPES))


def start_alert_stream(
    item_responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each alert to the warehouse exactly once; the file sink's metadata log makes replays idempotent."""
    writer = (
        risk_alerts(item_responses)
        .writeStream.format("parquet")
        .option("path", warehouse.alert_folder)
    )
    return runner.start(writer, "risk_alerts", warehouse, interval)


def read_alerts(warehouse: Warehouse) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in ALERT_TYPES.items())
    return warehouse.spark.read.schema(schema).parquet(warehouse.alert_folder)


def compute_hourly_health(item_responses: DataFrame) -> DataFrame:
    """Count processed and rejected fetches per hour of fetch time. Payloads are dropped before the shuffle."""
    fetched_at = col("fetched_at")
    reason = col("reason")
    # Avoid `date_trunc`, which converts through the session time zone and is affected by daylight-saving gaps.
    hour_start = timestamp_add(
        "HOUR", hour(fetched_at), fetched_at.cast("date").cast("timestamp_ntz")
    )
    outcomes = responses.classify(item_responses).select(
        "fetch_id", hour_start.alias("hour_start"), reason
    )
    return (
        _deduplicate_by_fetch_id(outcomes)
        .groupBy("hour_start")
        .agg(
            count("*").alias("responses"),
            count_if(reason.isNull()).alias("processed"),
            *[
                count_if(reason == name).alias(name)
                for name in responses.REJECTION_REASONS
            ],
        )
    )


def start_health_stream(
    item_responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the hourly fetch counts. Each batch upserts the updated totals, so replays are idempotent."""
    counts = compute_hourly_health(item_responses)
    runner.create_if_missing(warehouse.fetch_health, counts)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        warehouse.fetch_health.upsert(batch)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return runner.start(writer, "fetch_health", warehouse, interval)
