"""Parse and validate the marketplace's listing detail responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, json_array_length, lit, when

from tomescope.functions.documents import parse_strict_json
from tomescope.functions.markup import strip_html
from tomescope.functions.text import parse_decimal, safe_name
from tomescope.operators.ordering import first_per_key
from tomescope.operators.relational import filter_without_pushdown
from tomescope.operators.staging import CONTENT_COLUMNS

# Aspects are declared as a string to preserve their JSON, including order, duplicates and extra fields.
DOCUMENT_SCHEMA = (
    "struct<itemId: string, title: string, condition: string, categoryPath: string, "
    "price: struct<value: string, currency: string>, itemLocation: struct<country: string>, "
    "description: string, localizedAspects: string>"
)

REJECTION_REASONS = ("no_response", "http_error", "malformed", "no_item_id")
ITEM_COLUMNS = (
    "fetch_id",
    "run_id",
    "fetched_at",
    "requested_id",
    "item_id",
    *CONTENT_COLUMNS,
)
DOCUMENT_COLUMNS = (
    "item_id",
    "safe_name",
    "fetch_id",
    "fetched_at",
    "title",
    "category_path",
    "localized_aspects",
    "payload",
)

_HTTP_OK = 200


def document_columns(document: Column) -> dict[str, Column]:
    """Return the flattened columns of a parsed item document. The description is still HTML."""
    return {
        "item_id": document["itemId"],
        "title": document["title"],
        "price": parse_decimal(document["price"]["value"]),
        "currency": document["price"]["currency"],
        "condition": document["condition"],
        "seller_location": document["itemLocation"]["country"],
        "description": document["description"],
        "localized_aspects": coalesce(document["localizedAspects"], lit("[]")),
        "category_path": document["categoryPath"],
    }


def classify(responses: DataFrame) -> DataFrame:
    """Add the parsed `document` and a rejection `reason`, which is null for valid responses."""
    status = col("http_status")
    document = col("document")
    rejection_reason = (
        when(status.isNull(), "no_response")
        .when(status != _HTTP_OK, "http_error")
        .when(document.isNull(), "malformed")
        .when(document["itemId"].isNull(), "no_item_id")
    )
    parsed_payload = parse_strict_json(
        when(status == _HTTP_OK, col("payload")), DOCUMENT_SCHEMA
    )
    return responses.withColumn("document", parsed_payload).withColumn(
        "reason", rejection_reason
    )


def get_rejected_fetches(responses: DataFrame) -> DataFrame:
    """Return one row per fetch that ingestion must skip, with the rejection reason."""
    rejected_df = filter_without_pushdown(
        classify(responses), col("reason").isNotNull()
    )
    return rejected_df.select(
        "fetch_id", "run_id", "item_id", "http_status", "reason"
    ).distinct()


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten valid responses, renaming the request's `item_id` to `requested_id`.

    Duplicates are kept and descriptions are still HTML, so callers can drop rows before running the
    expensive `with_plain_description`. Requires no shuffle and supports streaming DataFrames.
    """
    valid_df = filter_without_pushdown(classify(responses), col("reason").isNull())
    flattened_df = valid_df.withColumnRenamed("item_id", "requested_id").withColumns(
        document_columns(col("document"))
    )
    return flattened_df.select(*ITEM_COLUMNS, "category_path", "payload")


def with_plain_description(items: DataFrame) -> DataFrame:
    return items.withColumn("description", strip_html(col("description")))


def with_aspect_count(items: DataFrame) -> DataFrame:
    return items.withColumn("aspect_count", json_array_length("localized_aspects"))


def drop_duplicate_fetches(responses: DataFrame) -> DataFrame:
    """Deduplicate by `fetch_id`; rows that share one are exact duplicates."""
    return responses.dropDuplicates(["fetch_id"])


def parse_items(fetches: DataFrame) -> DataFrame:
    """Parse valid responses into the raw listings schema, with fetch metadata."""
    return with_aspect_count(
        with_plain_description(flatten_responses(fetches).select(*ITEM_COLUMNS))
    )


def get_latest_fetches(items: DataFrame) -> DataFrame:
    """Return the latest row for each listing from flattened responses."""
    return first_per_key(items, ["item_id"], [desc("fetched_at"), desc("fetch_id")])


def get_latest_items(responses: DataFrame) -> DataFrame:
    """Return each listing's latest valid response, with its description as plain text."""
    return with_plain_description(
        get_latest_fetches(flatten_responses(responses)).select(*ITEM_COLUMNS)
    )


def get_latest_documents(responses: DataFrame) -> DataFrame:
    """Return each listing's latest valid response, with its full `payload` and a filename-safe id."""
    latest_df = get_latest_fetches(flatten_responses(responses))
    return latest_df.withColumn("safe_name", safe_name(col("item_id"))).select(
        *DOCUMENT_COLUMNS
    )
