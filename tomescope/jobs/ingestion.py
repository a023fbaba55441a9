"""Load fetched listings into the warehouse's raw listings table."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    xxhash64,
)

from tomescope.concurrency import run_concurrently
from tomescope.operators import merge, responses, search
from tomescope.sources import filesystem
from tomescope.sources.literals import create_literal_df
from tomescope.sources.outputs import COMPACTION_THRESHOLD, KeyedTable
from tomescope.sources.scratch import materialize
from tomescope.sources.snapshots import write_snapshots
from tomescope.sources.tables import ITEM_RESPONSES, RAW_LISTINGS, SEARCH_HITS
from tomescope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_COUNTS_SCHEMA = "run_id bigint, responses bigint, loaded bigint, skipped bigint, listings_written bigint, input_digest bigint"


@dataclass(frozen=True)
class LoadedRun:
    """Load statistics for one run. `skipped` counts fetches that were unusable or had no matching search hit.

    `input_digest` is a fingerprint of the fetches and search hits that had landed at load time.
    """

    run_id: int
    responses: int
    loaded: int
    skipped: int
    listings_written: int
    input_digest: int = field(default=0, compare=False, repr=False)


@dataclass(frozen=True)
class UpsertCounts:
    inserted: int
    updated: int


def import_listings(raw_df: DataFrame, warehouse: Warehouse) -> None:
    """Initialise the listings table from an existing raw table. Does nothing if the listings table exists."""
    if not warehouse.listings.exists():
        warehouse.listings.replace(
            merge.build_initial_rows(RAW_LISTINGS.conform(raw_df))
        )


def upsert_fetches(responses_df: DataFrame, warehouse: Warehouse) -> UpsertCounts:
    """Upsert the latest usable response for each listing into the listings table in a single commit."""
    batch_df = responses.with_plain_description(
        merge.deduplicate_fetches(responses.flatten_responses(responses_df))
    )
    changes_df = warehouse.listings.upsert(
        merge.build_overwrite_upserts(warehouse.listings.read(), batch_df)
    )
    action = col("action")
    counts = UpsertCounts(
        *changes_df.agg(
            count_if(action == "insert"), count_if(action == "update")
        ).first()
    )
    log.info("inserted %d listings and updated %d", counts.inserted, counts.updated)
    return counts


def load_runs(
    hits_df: DataFrame, responses_df: DataFrame, warehouse: Warehouse
) -> list[LoadedRun]:
    """Back up and load every run that is new or has new responses or hits, with one commit per run.

    The inputs must contain all landed data for a run. Reloading a run never overwrites a later one, so late-arriving
    responses, interruptions and restarts all produce the same table as a single load. All pending runs are parsed,
    backed up and staged together. Returns their load statistics, which are persisted after the commits.
    """
    listings_table = warehouse.listings
    counts_table = warehouse.load_counts
    loaded_runs = (
        {row.run_id: LoadedRun(*row) for row in counts_table.read().collect()}
        if counts_table.exists()
        else {}
    )
    pending_runs = {
        run_id: (n_responses, digest)
        for run_id, n_responses, digest in sorted(
            _summarize_landed_runs(hits_df, responses_df).collect()
        )
        if run_id not in loaded_runs or loaded_runs[run_id].input_digest != digest
    }
    if counts_table.exists() and not pending_runs:
        return []

    hits_df, responses_df = (
        df.filter(col("run_id").isin(list(pending_runs)))
        for df in (hits_df, responses_df)
    )
    items_df = materialize(
        responses.parse_items(search.filter_queued_fetches(hits_df, responses_df))
    )
    steps = (
        lambda: _compute_load_stats(items_df, pending_runs),
        lambda: _stage_changes(items_df, listings_table),
        lambda: _try_backup(items_df, warehouse),
    )
    runs, staging_path, _ = run_concurrently(
        warehouse.spark, lambda step: step(), steps
    )
    try:
        for run in runs:
            if filesystem.exists(
                warehouse.spark,
                listings_table.locate(
                    partition_path := f"{staging_path}/run_id={run.run_id}"
                ),
            ):
                listings_table.apply(partition_path)
            loaded_runs[run.run_id] = run
            log.info("%s", run)
    finally:
        counts_table.replace(
            create_literal_df(
                warehouse.spark, map(astuple, loaded_runs.values()), _COUNTS_SCHEMA
            ).coalesce(1)
        )
    listings_table.compact(COMPACTION_THRESHOLD)
    return runs


def ingest(data_dir: str, warehouse: Warehouse) -> list[LoadedRun]:
    """Initialise the listings table if needed, then load the pending runs from `data_dir`."""
    spark = warehouse.spark
    import_listings(RAW_LISTINGS.read(spark, data_dir), warehouse)
    return load_runs(
        SEARCH_HITS.read(spark, data_dir),
        ITEM_RESPONSES.read(spark, data_dir),
        warehouse,
    )


def _summarize_landed_runs(hits_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the response count and a digest of fetch and search hit IDs per run with responses. Reads only IDs."""
    ids_df = responses_df.select("run_id", "fetch_id").unionByName(
        hits_df.select("run_id", "item_id"), allowMissingColumns=True
    )
    agg_exprs = count("fetch_id").alias("responses"), bit_xor(
        xxhash64("fetch_id", "item_id")
    )
    return (
        ids_df.distinct().groupBy("run_id").agg(*agg_exprs).filter(col("responses") > 0)
    )


def _compute_load_stats(
    items_df: DataFrame, pending_runs: dict[int, tuple[int, int]]
) -> list[LoadedRun]:
    counts_df = items_df.groupBy("run_id").agg(count("*"), count_distinct("item_id"))
    counts_by_run = {run_id: counts for run_id, *counts in counts_df.collect()}
    runs = []
    for run_id, (n_responses, digest) in pending_runs.items():
        n_loaded, n_listings = counts_by_run.get(run_id, (0, 0))
        runs.append(
            LoadedRun(
                run_id,
                n_responses,
                n_loaded,
                n_responses - n_loaded,
                n_listings,
                digest,
            )
        )
    return runs


def _stage_changes(items_df: DataFrame, table: KeyedTable) -> str:
    """Stage the changes, partitioned by `run_id`. Runs with no changes produce no partition."""
    backdated_df = materialize(
        merge.backdated(
            table.read(),
            merge.deduplicate_fetches_per_run(items_df, content=()),
            merge.BY_RUN,
        )
    )
    newer_df = merge.newer_rows(
        table.read(), merge.deduplicate_fetches_per_run(items_df), merge.BY_RUN
    )
    return table.stage(
        newer_df.unionByName(
            merge.build_origin_upserts(table.read(backdated_df), backdated_df)
        ),
        ["run_id"],
    )


def _try_backup(items_df: DataFrame, warehouse: Warehouse) -> None:
    """Write a best-effort backup. Errors are logged and must not fail the load."""
    try:
        if not items_df.isEmpty():
            log.info(
                "backup written to %s",
                write_snapshots(items_df, warehouse.backup_folder),
            )
    except Exception:
        log.warning("the backup failed; loading without it", exc_info=True)
