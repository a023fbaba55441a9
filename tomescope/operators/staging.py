"""The staging layer: one cleaned, current row per listing of a novel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_first,
    desc_nulls_last,
    length,
    trim,
    upper,
    when,
)

from tomescope.functions import products, volumes
from tomescope.functions.documents import first_aspect, parse_aspects
from tomescope.functions.text import capitalize_words, word_count
from tomescope.operators.ordering import first_per_key

# Listing fields that a seller can edit.
CONTENT_COLUMNS = (
    "title",
    "price",
    "currency",
    "condition",
    "seller_location",
    "description",
    "localized_aspects",
)

# Maps output column to aspect name, for the aspects that downstream layers use.
ASPECT_COLUMNS = {
    "aspect_book_title": "Book Title",
    "aspect_issue_number": "Issue Number",
    "aspect_unit_of_sale": "Unit of Sale",
}

STAGED_COLUMNS = (
    "item_id",
    *CONTENT_COLUMNS,
    "fetched_at",
    "is_boxset",
    *ASPECT_COLUMNS,
    "title_length",
    "title_word_count",
)

_TIE_BREAKERS = (
    "title",
    "description",
    "condition",
    "currency",
    "seller_location",
    "localized_aspects",
)


def get_latest_versions(
    raw_listings: DataFrame, content_cols: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Return `item_id`, `content_cols` and `created_at` for the latest version of each listing.

    A null timestamp counts as latest. Ties are broken by highest price and then by the other columns,
    so the result never depends on row order. Tie-breakers after the last one in `content_cols` cannot
    affect the result and are skipped, which keeps unused long text columns out of the scan and shuffle.
    """
    n_tie_breakers = max(
        (
            position
            for position, name in enumerate(_TIE_BREAKERS, start=1)
            if name in content_cols
        ),
        default=0,
    )
    sort_order = [
        desc_nulls_first("created_at"),
        desc_nulls_last("price"),
        *map(asc, _TIE_BREAKERS[:n_tie_breakers]),
    ]
    latest_df = first_per_key(
        raw_listings.filter(col("item_id").isNotNull()), ["item_id"], sort_order
    )
    return latest_df.select("item_id", *content_cols, "created_at")


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Normalize the content columns that are present and rename `created_at` to `fetched_at`.

    Sets invalid prices to null, trims text, and standardizes the case of codes and conditions.
    """
    normalizers = {
        "title": trim,
        "price": lambda price: when((price > 0) & (price < float("inf")), price),
        "currency": lambda code: upper(trim(code)),
        "condition": lambda condition: capitalize_words(trim(condition)),
        "seller_location": lambda code: upper(trim(code)),
        "description": trim,
    }
    cleaned_listings = listings.withColumns(
        {
            name: normalizers[name](col(name))
            for name in listings.columns
            if name in normalizers
        }
    )
    return cleaned_listings.withColumnRenamed("created_at", "fetched_at")


def filter_novels(cleaned_listings: DataFrame) -> DataFrame:
    """Drop comics, merchandise and listings without a title."""
    return cleaned_listings.filter(products.is_novel(col("title")))


def get_current_novels(raw_listings: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Return the latest cleaned novel listings, limiting content columns to the title and `extra_cols`."""
    return filter_novels(
        normalize_listings(get_latest_versions(raw_listings, ["title", *extra_cols]))
    )


def get_excluded_products(cleaned_listings: DataFrame) -> DataFrame:
    """Return the listings that `filter_novels` drops, with the exclusion reason."""
    title = col("title")
    excluded_listings = cleaned_listings.filter(~products.is_novel(title))
    return excluded_listings.select(
        "item_id", title, products.exclusion_reason(title).alias("reason")
    )


def with_aspects(listings: DataFrame) -> DataFrame:
    """Add `ASPECT_COLUMNS` from one JSON parse; `aspects_malformed` flags non-null input that is not an array."""
    aspects_json = col("localized_aspects")
    aspects = col("_aspects")
    columns = {
        column: first_aspect(aspects, name) for column, name in ASPECT_COLUMNS.items()
    }
    columns["aspects_malformed"] = aspects_json.isNotNull() & aspects.isNull()
    return (
        listings.withColumn("_aspects", parse_aspects(aspects_json))
        .withColumns(columns)
        .drop("_aspects")
    )


def with_title_features(cleaned_listings: DataFrame) -> DataFrame:
    """Add the title length, title word count and box set flag."""
    title = col("title")
    return cleaned_listings.withColumns(
        {
            "title_length": length(title),
            "title_word_count": word_count(title),
            "is_boxset": volumes.is_boxset(title),
        }
    )


def stage(listings: DataFrame) -> DataFrame:
    """Clean, filter and enrich listings row by row; other columns pass through.

    Deduplicate to the latest versions first: a listing whose latest version is merchandise must not
    fall back to an older one.
    """
    return with_title_features(
        with_aspects(filter_novels(normalize_listings(listings)))
    )
