"""Tests for ingestion jobs: load counts, backups, interruptions and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, reference_rows, records
from tests.samples import at, document, create_df, hit, make_listing, make_response
from tomescope.jobs import ingestion
from tomescope.jobs.ingestion import LoadedRun
from tomescope.operators.merge import LISTING_COLUMNS
from tomescope.sources.snapshots import read_snapshots
from tomescope.sources.tables import ITEM_RESPONSES, RAW_LISTINGS, SEARCH_HITS


@pytest.fixture
def landed(spark, odd_dir, warehouse):
    """Import the raw listings into the warehouse and return the search hits and item responses."""
    ingestion.import_listings(RAW_LISTINGS.read(spark, odd_dir), warehouse)
    return SEARCH_HITS.read(spark, odd_dir), ITEM_RESPONSES.read(spark, odd_dir)


def assert_fully_loaded(warehouse, data_dir: str) -> None:
    listings_df = warehouse.listings.read().select(*LISTING_COLUMNS, "last_run_id")
    assert_same_rows(records(listings_df), reference_rows("ingest_listings", data_dir))


def test_import_casts_listings_to_declared_schema(spark, warehouse):
    raw_df = create_df(spark, RAW_LISTINGS, [make_listing("a")])
    exported_df = raw_df.withColumns(
        {"price": raw_df.price.cast("decimal(12, 2)"), "row_id": raw_df.item_id}
    )
    ingestion.import_listings(exported_df, warehouse)
    assert warehouse.listings.read().select(*LISTING_COLUMNS).dtypes == raw_df.dtypes


def test_each_run_is_counted_backed_up_and_loaded_once(spark, landed, warehouse):
    runs = ingestion.load_runs(*landed, warehouse)
    assert [(run.run_id, run.loaded, run.skipped) for run in runs] == [
        (1, 9, 29),
        (2, 17, 3),
        (9, 0, 1),
    ]
    backups_df = read_snapshots(spark, warehouse.backup_folder)
    assert dict(backups_df.groupBy("run_id").count().collect()) == {1: 9, 2: 17}

    state = warehouse.listings.current()
    assert ingestion.load_runs(*landed, warehouse) == []
    assert warehouse.listings.current() == state


def test_restart_after_interruption_between_runs_matches_full_load(
    landed, warehouse, odd_dir, monkeypatch
):
    original_apply = warehouse.listings.apply

    def interrupt_second_run(folder):
        if folder.endswith("run_id=2"):
            raise KeyboardInterrupt
        original_apply(folder)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse.listings, "apply", interrupt_second_run)
        ingestion.load_runs(*landed, warehouse)
    assert {row.last_run_id for row in warehouse.listings.read().collect()} == {None, 1}
    assert [row.run_id for row in warehouse.load_counts.read().collect()] == [1]

    assert [run.run_id for run in ingestion.load_runs(*landed, warehouse)] == [2, 9]
    assert_fully_loaded(warehouse, odd_dir)


def test_incremental_load_of_hits_and_responses_matches_full_load(
    spark, landed, warehouse, odd_dir
):
    hits_df, responses_df = landed
    ingestion.load_runs(
        hits_df.filter("hit_rank % 2 = 0"),
        responses_df.filter("fetch_id % 2 = 0 or run_id = 2"),
        warehouse,
    )
    ingestion.load_runs(hits_df, responses_df, warehouse)
    assert_fully_loaded(warehouse, odd_dir)
    counts_df = warehouse.load_counts.read().drop("input_digest")
    assert_same_rows(records(counts_df), reference_rows("ingest_load_counts", odd_dir))
    assert dict(
        read_snapshots(spark, warehouse.backup_folder)
        .groupBy("run_id")
        .count()
        .collect()
    ) == {1: 9, 2: 17}


def test_late_arriving_response_updates_created_at_without_overwriting_later_run(
    spark, warehouse
):
    ingestion.import_listings(create_df(spark, RAW_LISTINGS, []), warehouse)
    hits_df = create_df(spark, SEARCH_HITS, [hit(run, 1, "a", run) for run in (1, 2)])
    response_rows = [
        make_response(run, "a", document("a", f"Run {run}"), run, hour)
        for run, hour in ((2, 5), (1, 9))
    ]
    ingestion.load_runs(
        hits_df, create_df(spark, ITEM_RESPONSES, response_rows[:1]), warehouse
    )
    assert ingestion.load_runs(
        hits_df, create_df(spark, ITEM_RESPONSES, response_rows), warehouse
    ) == [LoadedRun(1, 1, 1, 0, 1)]
    assert warehouse.listings.read().select(
        "title", "last_run_id", "created_at"
    ).collect() == [("Run 2", 2, at(9))]


def test_backup_failure_logs_warning_without_failing_load(
    landed, warehouse, odd_dir, caplog
):
    Path(warehouse.backup_folder).write_text("a file where the folder should be")
    ingestion.load_runs(*landed, warehouse)
    assert "backup failed" in caplog.text
    assert_fully_loaded(warehouse, odd_dir)


def test_upsert_is_idempotent(landed, warehouse):
    _, responses_df = landed
    assert ingestion.upsert_fetches(responses_df, warehouse) == ingestion.UpsertCounts(
        inserted=6, updated=5
    )
    rows_after_first_upsert = records(warehouse.listings.read())
    assert ingestion.upsert_fetches(responses_df, warehouse) == ingestion.UpsertCounts(
        inserted=0, updated=11
    )
    assert_same_rows(records(warehouse.listings.read()), rows_after_first_upsert)
