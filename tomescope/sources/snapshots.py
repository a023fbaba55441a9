"""JSON Lines backups of parsed listings, stored under `listings_TIMESTAMP/run=RUN_ID/`."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tomescope.functions.documents import json_to_variant
from tomescope.operators.responses import ITEM_COLUMNS, with_aspect_count
from tomescope.sources import filesystem

# The aspects are stored as a nested array; declaring them as a string reads them back as JSON text.
SNAPSHOT_SCHEMA = (
    "fetch_id bigint, run_id bigint, fetched_at timestamp_ntz, requested_id string, item_id string, "
    "title string, price double, currency string, condition string, seller_location string, "
    "description string, localized_aspects string"
)
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_snapshots(items: DataFrame, folder: str) -> str:
    """Back up parsed listings as one new snapshot per run and return the path. Existing snapshots are preserved."""
    path = f"{folder}/listings_{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}"
    records = items.select(*ITEM_COLUMNS).withColumns(
        {
            "localized_aspects": json_to_variant(col("localized_aspects")),
            "run": col("run_id"),
        }
    )
    records.write.options(**JSON_OPTIONS).partitionBy("run").json(path)
    return path


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete snapshot of each run."""
    latest_path_by_run = {}
    for name in filesystem.list_names(spark, folder):
        backup_path = f"{folder}/{name}"
        if filesystem.exists(spark, f"{backup_path}/_SUCCESS"):
            latest_path_by_run |= {
                run: f"{backup_path}/{run}"
                for run in filesystem.list_names(spark, backup_path)
            }
    reader = spark.read.schema(SNAPSHOT_SCHEMA).options(mode="FAILFAST", **JSON_OPTIONS)
    return with_aspect_count(reader.json(list(latest_path_by_run.values())))
