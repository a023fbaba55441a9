"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression costs several JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse a few hundred generated classes, which exceeds the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable per-session class loaders so streams and their micro-batches share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The defaults do not affect results, so any other session also works."""
    builder = SparkSession.builder.appName("tomescope").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"
