"""Storage layout for job outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tomescope.sources.outputs import KeyedTable, Output, Table
from tomescope.sources.scratch import create_scratch_folder


class Warehouse:
    """The tables, models, reports and stream checkpoints under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        root = str(root).rstrip("/")
        self.spark = spark
        self.root = root

        self.listings = KeyedTable(spark, f"{root}/raw/listings", key="item_id")
        self.new_listing_ids = KeyedTable(
            spark, f"{root}/raw/new_listing_ids", key="item_id"
        )
        self.load_counts = Table(spark, f"{root}/raw/load_counts")
        self.archive = Output(spark, f"{root}/raw/response_archive")
        self.backup_folder = f"{root}/raw/backups"

        self.mart = KeyedTable(spark, f"{root}/marts/listings", key="item_id")
        self.feature_sets = Table(spark, f"{root}/marts/price_feature_sets")
        self.appraisals = Table(spark, f"{root}/marts/appraisals")

        self.price_model = Output(spark, f"{root}/models/price")
        self.tuned_price_model = Output(spark, f"{root}/models/price_tuned")
        self.vocabulary = Table(spark, f"{root}/models/vocabulary")
        self.text_classifier = Output(spark, f"{root}/models/text_classifier")
        self.text_network = Output(spark, f"{root}/models/text_network")

        self.fetch_health = KeyedTable(
            spark, f"{root}/monitoring/fetch_health", key="hour_start"
        )
        self.alert_folder = f"{root}/monitoring/risk_alerts"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def keyed_tables(self) -> list[KeyedTable]:
        return [
            output for output in vars(self).values() if isinstance(output, KeyedTable)
        ]

    def report(self, name: str, file_format: str = "parquet") -> Table:
        return Table(self.spark, f"{self.root}/reports/{name}", file_format)

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/stream_checkpoints/{name}"
