"""Shared helpers for starting streaming queries."""

from __future__ import annotations

import threading
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tomescope.session import is_local
from tomescope.sources.literals import create_literal_df
from tomescope.sources.outputs import KeyedTable
from tomescope.sources.warehouse import Warehouse

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that the session has not configured.

    These jobs accept arbitrarily late data, so no watermark evicts state. RocksDB stores it on disk
    rather than on the heap. Spark never coalesces state partitions, so local mode uses one per core.
    """
    defaults = {_STATE_STORE_SETTING: _ROCKSDB_PROVIDER}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def start(
    writer: DataStreamWriter, name: str, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    """Start or resume a query. It triggers every `interval` if set, or processes all available input and stops."""
    spark = warehouse.spark
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    )
    # A query copies the session's settings on start, so the overrides can be unset immediately afterwards.
    with _QUERY_START_LOCK, ExitStack() as stack:
        for setting, value in _get_state_store_settings(spark).items():
            spark.conf.set(setting, value)
            stack.callback(spark.conf.unset, setting)
        return writer.start()


def create_if_missing(table: KeyedTable, stream: DataFrame) -> None:
    """Create an empty table with the stream's schema if none exists, so it is readable before the first batch."""
    if not table.exists():
        table.replace(create_literal_df(table.spark, [], stream.schema.simpleString()))
