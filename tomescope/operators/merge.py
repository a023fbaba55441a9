"""Compute the upserts that merge fetched listings into the stored listings table.

In addition to the raw columns, each stored row tracks the fetch that last wrote it, the run that supplied its
`created_at`, and whether it was `imported` in the initial load rather than fetched. Merge decisions use only
these narrow metadata columns; stored content is read only in the rare case that a listing just needs backdating.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, least, lit, max_by, struct, when

from tomescope.operators.staging import CONTENT_COLUMNS, get_latest_versions

LISTING_COLUMNS = ("item_id", *CONTENT_COLUMNS, "created_at")
LAST_FETCH_TYPES = {
    "last_run_id": "bigint",
    "last_fetched_at": "timestamp_ntz",
    "last_fetch_id": "bigint",
}
ORIGIN_COLUMNS = ("created_at", "first_run_id")
STORED_COLUMNS = (*LISTING_COLUMNS, *LAST_FETCH_TYPES, "first_run_id", "imported")


class MergePrecedence(NamedTuple):
    """Sort keys for a listing's fetches: the max `version` supplies the content, the min `origin` sets `created_at`."""

    version: tuple[str, ...]
    origin: tuple[str, ...]


BY_TIME = MergePrecedence(
    ("last_fetched_at", "last_fetch_id"), ("created_at", "first_run_id")
)
BY_RUN = MergePrecedence(
    ("last_run_id", "last_fetched_at", "last_fetch_id"), ("first_run_id", "created_at")
)


def build_initial_rows(raw: DataFrame) -> DataFrame:
    """Build the initial load from the latest version of each listing in an existing raw table."""
    null_metadata = {
        name: lit(None).cast(dtype)
        for name, dtype in (LAST_FETCH_TYPES | {"first_run_id": "bigint"}).items()
    }
    return (
        get_latest_versions(raw)
        .withColumns({**null_metadata, "imported": lit(True)})
        .select(*STORED_COLUMNS)
    )


def deduplicate_fetches(
    items: DataFrame,
    key_cols: Sequence[str] = ("item_id",),
    content: Sequence[str] = CONTENT_COLUMNS,
) -> DataFrame:
    """Return one row per key, with `content` from the latest fetch and the origin (time and run) from the earliest."""
    last_fetch_cols = [
        col(name.removeprefix("last_")).alias(name) for name in LAST_FETCH_TYPES
    ]
    latest = max_by(
        struct(*content, *last_fetch_cols), struct("fetched_at", "fetch_id")
    )
    origin = F.min(
        struct(
            col("fetched_at").alias("created_at"), col("run_id").alias("first_run_id")
        )
    )
    return (
        items.groupBy(*key_cols)
        .agg(latest.alias("latest"), origin.alias("origin"))
        .select(*key_cols, "latest.*", "origin.*")
    )


def deduplicate_fetches_per_run(
    items: DataFrame, content: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Apply `deduplicate_fetches` per run, taking each listing's origin from the first run that contains it."""
    run_window = Window.partitionBy("item_id").orderBy("run_id")
    latest_per_run = deduplicate_fetches(items, ["item_id", "run_id"], content)
    return latest_per_run.withColumns(
        {name: first(name).over(run_window) for name in ORIGIN_COLUMNS}
    )


def build_overwrite_upserts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Build upserts that unconditionally overwrite stored rows with a deduplicated batch, tagged by `action`.

    A stored `created_at` is preserved, even if it is null.
    """
    is_stored = col("imported").isNotNull()
    upserts = _join_stored_versions(stored, batch, BY_TIME, "left").withColumns(
        {
            **_origin_columns(
                when(is_stored, col("old_origin")).otherwise(struct(*BY_TIME.origin))
            ),
            "imported": coalesce("imported", lit(False)),
            "action": when(is_stored, "update").otherwise("insert"),
        }
    )
    return upserts.drop("old_version", "old_origin")


def newer_rows(
    stored: DataFrame, batch: DataFrame, order: MergePrecedence
) -> DataFrame:
    """Build upserts for new or newer rows in a deduplicated batch. Imported listings keep their `created_at`.

    Together with `backdated`, this makes the merge idempotent and independent of batch order.
    """
    is_newer = col("old_version.last_fetch_id").isNull() | (
        struct(*order.version) > col("old_version")
    )
    is_imported = coalesce("imported", lit(False))
    origin = when(is_imported, col("old_origin")).otherwise(
        least(struct(*order.origin), "old_origin")
    )
    upserts = _join_stored_versions(stored, batch, order, "left").filter(is_newer)
    return upserts.withColumns(
        {**_origin_columns(origin), "imported": is_imported}
    ).drop("old_version", "old_origin")


def backdated(stored: DataFrame, batch: DataFrame, order: MergePrecedence) -> DataFrame:
    """Return keys and origins of deduplicated rows that are no newer than the stored row but have an earlier origin."""
    matched = _join_stored_versions(
        stored.filter(~col("imported")), batch, order, "inner"
    )
    needs_backdating = (struct(*order.version) <= col("old_version")) & (
        struct(*order.origin) < col("old_origin")
    )
    return (
        matched.filter(needs_backdating)
        .select(batch.columns)
        .drop(*CONTENT_COLUMNS, *LAST_FETCH_TYPES)
    )


def build_origin_upserts(stored: DataFrame, origins: DataFrame) -> DataFrame:
    """Build upserts that apply the new origins from `backdated` to the stored rows."""
    return stored.drop(*ORIGIN_COLUMNS).join(origins, "item_id")


def _join_stored_versions(
    stored: DataFrame, batch: DataFrame, order: MergePrecedence, how: str
) -> DataFrame:
    version = struct(*order.version).alias("old_version")
    origin = struct(*order.origin).alias("old_origin")
    return batch.join(
        stored.select("item_id", "imported", version, origin), "item_id", how
    )


def _origin_columns(origin: Column) -> dict[str, Column]:
    return {name: origin[name] for name in ORIGIN_COLUMNS}
