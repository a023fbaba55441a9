"""Streaming jobs that upsert listings and discover new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tomescope.operators import merge, responses
from tomescope.operators.relational import build_key_filter
from tomescope.sources.outputs import COMPACTION_THRESHOLD
from tomescope.sources.scratch import materialize, materialized
from tomescope.sources.warehouse import Warehouse
from tomescope.streaming import runner


def upsert_response_batch(batch: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a micro-batch into the listings table in a single commit.

    The table records which fetch wrote each row, so replayed or late batches are safe and the stream is
    stateless. Only the batch's listings are looked up and written; the lookup reads just their version columns.
    """
    table = warehouse.listings
    table.compact(COMPACTION_THRESHOLD)
    with materialized(
        responses.with_plain_description(
            merge.deduplicate_fetches(responses.flatten_responses(batch))
        )
    ) as incoming:
        existing = table.read(incoming)
        with materialized(
            merge.backdated(existing, incoming, merge.BY_TIME)
        ) as origin_updates:
            upserts = merge.newer_rows(existing, incoming, merge.BY_TIME)
            table.upsert(
                upserts.unionByName(
                    merge.build_origin_upserts(
                        table.read(origin_updates), origin_updates
                    )
                )
            )


def upsert_listings(
    item_responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert a response stream into the listings table, handling late, duplicate and out-of-order records."""
    writer = item_responses.writeStream.foreachBatch(
        lambda batch, _: upsert_response_batch(batch, warehouse)
    )
    return runner.start(writer, "upsert_listings", warehouse, interval)


def get_earliest_hits(hits: DataFrame) -> DataFrame:
    """Return the earliest search hit for each listing. Streaming state is one small row per listing."""
    hit = struct(
        col("searched_at").alias("first_seen_at"),
        "search_id",
        "hit_rank",
        "run_id",
        "search_term",
    )
    earliest = (
        hits.filter(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.min(hit).alias("hit"))
    )
    return earliest.select(
        "item_id", "hit.first_seen_at", "hit.run_id", "hit.search_term"
    )


def discover_listings(
    hits: DataFrame,
    known_listings: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the earliest search hit for each listing not in `known_listings`.

    Known IDs are deduplicated and materialized once at startup as a sorted lookup table for the micro-batches.
    """
    earliest_hits = get_earliest_hits(hits)
    runner.create_if_missing(warehouse.new_listing_ids, earliest_hits)
    distinct_ids = known_listings.select("item_id").distinct()
    known_ids = materialize(
        distinct_ids.repartitionByRange("item_id").sortWithinPartitions("item_id")
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        warehouse.new_listing_ids.compact(COMPACTION_THRESHOLD)
        with materialized(batch) as batch_hits:
            matched_ids = known_ids.transform(
                build_key_filter(batch_hits.select("item_id"))
            )
            warehouse.new_listing_ids.upsert(
                batch_hits.join(matched_ids, "item_id", "left_anti")
            )

    writer = earliest_hits.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return runner.start(writer, "new_listing_ids", warehouse, interval)
