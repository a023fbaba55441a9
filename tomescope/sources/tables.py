"""Input tables and their declared schemas.

Each table is stored in the data folder as `NAME.parquet`, either a single file or a folder of files.
Timestamps are timezone-naive and represent UTC.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast rows from another source, such as a database, to the declared schema."""
        return rows.select(
            [
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ]
        )

    def fingerprint(self, spark: SparkSession, data_dir: str) -> str:
        """Return a fingerprint that changes when any of the table's files change. Reads only file metadata."""
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(data_dir))
        )
        count, digest = files.agg(
            F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{count} files, digest {digest}"

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Stream the table's files as they arrive, at most `files_per_batch` per micro-batch."""
        # The file source rejects a plain file path, but accepts a glob that matches a file or a folder.
        escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(data_dir))
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, the source stops tracking and skips files more than a week older than the latest one.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{escaped_dir}/{{{self.name}.parquet}}"
        )


RAW_LISTINGS = InputTable(
    "raw_listings",
    "item_id string, title string, price double, currency string, condition string, "
    "seller_location string, description string, localized_aspects string, created_at timestamp_ntz",
)
ITEM_RESPONSES = InputTable(
    "item_responses",
    "fetch_id bigint, run_id bigint, item_id string, fetched_at timestamp_ntz, http_status int, "
    "payload string",
)
SEARCH_HITS = InputTable(
    "search_hits",
    "search_id bigint, hit_rank int, run_id bigint, keyword_id bigint, search_term string, "
    "item_id string, searched_at timestamp_ntz",
)
SEARCH_KEYWORDS = InputTable("search_keywords", "keyword_id bigint, keyword string")
INGEST_RUNS = InputTable("ingest_runs", "run_id bigint, started_at timestamp_ntz")
STOP_WORDS = InputTable("stop_words", "word string")

ALL_TABLES = (
    RAW_LISTINGS,
    ITEM_RESPONSES,
    SEARCH_HITS,
    SEARCH_KEYWORDS,
    INGEST_RUNS,
    STOP_WORDS,
)
