"""Read and write JSON archives of complete item documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    make_valid_utf8,
    regexp_extract,
    timestamp_add,
    unix_micros,
    xxhash64,
)

from tomescope.functions.documents import json_to_variant, parse_strict_json
from tomescope.functions.text import safe_name
from tomescope.operators.relational import filter_without_pushdown
from tomescope.operators.responses import (
    DOCUMENT_COLUMNS,
    DOCUMENT_SCHEMA,
    document_columns,
)
from tomescope.sources.snapshots import JSON_OPTIONS

ARCHIVE_SCHEMA = (
    "safe_name string, fetch_id bigint, fetched_at timestamp_ntz, document string"
)


def write_archive(documents: DataFrame, folder: str) -> None:
    """Write complete documents as JSON Lines, keyed by `safe_name`.

    Each file holds many documents, since one file per listing would overwhelm the file system.
    """
    document = json_to_variant(col("payload")).alias("document")
    documents.select("safe_name", "fetch_id", "fetched_at", document).write.options(
        **JSON_OPTIONS
    ).json(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's JSON files, ignoring other file types."""
    records = (
        spark.read.schema(ARCHIVE_SCHEMA)
        .options(pathGlobFilter="*.json", **JSON_OPTIONS)
        .json(folder)
    )
    parsed = records.withColumnRenamed("document", "payload").withColumn(
        "document", parse_strict_json(col("payload"), DOCUMENT_SCHEMA)
    )
    return parsed.withColumns(document_columns(col("document"))).select(
        *DOCUMENT_COLUMNS
    )


def find_documents(
    spark: SparkSession, folder: str, item_ids: Sequence[str]
) -> DataFrame:
    """Return the archived documents for `item_ids`, pushing a `safe_name` filter down to the scan."""
    name_filter = col("safe_name").isin(
        [safe_name(lit(item_id)) for item_id in item_ids]
    )
    return filter_without_pushdown(
        read_archive(spark, folder).filter(name_filter),
        col("item_id").isin(list(item_ids)),
    )


def read_document_files(spark: SparkSession, folder: str, run_id: int) -> DataFrame:
    """Read a folder of per-listing JSON files as successful responses for `run_id`.

    The file modification time is used as the fetch time. Malformed files are rejected like any invalid response.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    payload = make_valid_utf8(col("content").cast("string"))
    file_stem = regexp_extract("path", r"([^/]*)\.json$", 1)
    return files.select(
        xxhash64("path", lit(run_id)).alias("fetch_id"),
        lit(run_id).cast("bigint").alias("run_id"),
        coalesce(get_json_object(payload, "$.itemId"), file_stem).alias("item_id"),
        timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch).alias(
            "fetched_at"
        ),
        lit(200).alias("http_status"),
        payload.alias("payload"),
    )
