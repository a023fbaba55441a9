"""Tests for atomic writes, JSON storage and the shared scratch folder."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, md5, raise_error

from tests.comparing import assert_same_rows, records
from tests.samples import (
    aspects,
    document,
    create_df,
    edge_case_responses,
    make_response,
)
from tomescope.operators import responses
from tomescope.sources import archive, filesystem, scratch, snapshots
from tomescope.sources.literals import create_literal_df
from tomescope.sources.outputs import DELETED, KeyedTable, MissingOutputError, Output
from tomescope.sources.tables import ITEM_RESPONSES


def create_changes_df(spark, **values):
    """Create a DataFrame of key-value changes. A value of None marks the key for deletion."""
    df = create_literal_df(spark, values.items(), "key string, value int")
    return (
        df.withColumn(DELETED, col("value").isNull()) if None in values.values() else df
    )


def content(df) -> dict:
    pairs = df.collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "key", max_change_sets=2)
    table.replace(create_changes_df(spark, a=1, b=2), source="first")
    return table


def test_read_before_first_commit_raises(spark, tmp_path):
    with pytest.raises(MissingOutputError):
        KeyedTable(spark, str(tmp_path), "key").read()


@pytest.mark.parametrize("change", ["replace", "upsert"])
def test_failed_write_or_audit_leaves_table_unchanged(spark, table, change):
    def fail_audit(_):
        raise ValueError("audit")

    with pytest.raises(Exception, match="made-up failure"):
        getattr(table, change)(
            table.read().filter(raise_error("made-up failure").isNull())
        )
    with pytest.raises(ValueError, match="audit"):
        getattr(table, change)(create_changes_df(spark, a=9), fail_audit)
    assert content(table.read()) == {"a": 1, "b": 2}


def test_replace_fails_on_concurrent_commit(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(
            table.read(), audit=lambda _: table.upsert(create_changes_df(spark, c=3))
        )
    assert content(table.read()) == {"a": 1, "b": 2, "c": 3}


def test_reader_keeps_snapshot_after_replace(spark, table):
    snapshot_df = table.read()
    snapshot_folder = table.path()
    table.replace(create_changes_df(spark, c=3))
    assert (content(snapshot_df), content(table.read())) == ({"a": 1, "b": 2}, {"c": 3})
    assert table.unused_folders() == [snapshot_folder]


def test_changes_apply_in_order_across_merges_and_compaction(spark, table):
    expected = {"a": 1, "b": 2}
    for changes in [
        {"a": None, "c": 3},
        {"c": 4, "d": 5},
        {"d": None},
        {"e": 6, "x": None},
        {"d": 7},
    ]:
        table.upsert(create_changes_df(spark, **changes))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert content(table.read()) == expected
        assert len(table.current().folders) <= 3
    assert content(
        table.read(create_changes_df(spark, a=0, b=0, d=0).select("key"))
    ) == {"b": 2, "d": 7}
    table.compact()
    assert content(table.read()) == expected
    assert len(table.current().folders) == 1 and table.source() == "first"


def test_small_upserts_do_not_rewrite_large_change_set_or_base_data(spark, tmp_path):
    def generate_df(num_rows: int):
        return spark.range(num_rows).select(
            md5(col("id").cast("string")).alias("key"), lit(num_rows).alias("value")
        )

    table = KeyedTable(spark, str(tmp_path), "key", max_change_sets=3)
    table.replace(generate_df(20_000))
    table.upsert(generate_df(5000))
    large_folders = table.current().folders
    for value in range(4):
        table.upsert(create_changes_df(spark, a=value))
        table.compact(min_share=0.5)
    assert (
        table.current().folders[:2] == large_folders
        and len(table.current().folders) == 4
    )
    table.compact(min_share=0.1)
    assert len(table.current().folders) == 1
    assert content(table.read().groupBy("value").count()) == {
        20_000: 15_000,
        5000: 5000,
        3: 1,
    }


def test_changed_since_returns_incremental_changes(spark, table):
    table.upsert(create_changes_df(spark, a=3))
    version = table.current().version
    assert content(table.changed_since(version)) == {}
    table.upsert(create_changes_df(spark, c=4))
    assert content(table.changed_since(version)) == {"c": 4}
    for value in (5, 6):
        table.upsert(create_changes_df(spark, d=value))
    assert {"c": 4, "d": 6}.items() <= content(table.changed_since(version)).items()

    version = table.current().version
    table.compact()
    table.upsert(create_changes_df(spark, e=7))
    assert content(table.changed_since(version)) == {"e": 7}
    table.replace(create_changes_df(spark, z=0))
    assert table.changed_since(version) is None


def test_current_returns_latest_commit(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    for number in range(1, 20):
        with output.publishing(number=number):
            pass
        assert output.current().notes == {"number": number}


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    filesystem.create_text(spark, str(tmp_path / "commit"), "é")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, str(tmp_path / "commit"), "other")
    assert filesystem.read_text(spark, str(tmp_path / "commit")) == "é"


def read_json_records(folder) -> list[dict]:
    return [
        json.loads(line)
        for file in Path(folder).rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def test_snapshots_nest_aspects_and_restore_latest_complete_copy_per_run(
    spark, tmp_path
):
    items_df = responses.parse_items(
        responses.drop_duplicate_fetches(
            create_df(spark, ITEM_RESPONSES, edge_case_responses())
        )
    )
    first_snapshot = snapshots.write_snapshots(items_df, str(tmp_path))
    written_records = read_json_records(first_snapshot)
    snapshots.write_snapshots(items_df.filter("run_id = 2"), str(tmp_path))
    incomplete_partition = tmp_path / "listings_99990101_000000_000000" / "run=1"
    incomplete_partition.mkdir(parents=True)
    (incomplete_partition / "part-0.json").write_text('{"fetch_id": 1')

    assert read_json_records(first_snapshot) == written_records
    assert all(
        isinstance(record["localized_aspects"], list) for record in written_records
    )
    assert_same_rows(
        records(snapshots.read_snapshots(spark, str(tmp_path))), records(items_df)
    )


def test_archive_preserves_all_keys_and_ignores_non_json_files(spark, tmp_path):
    payloads = [
        document("a|b", seller={"name": None}),
        document("a/b"),
        '{"itemId": "c", "x": 1, "x": 2}',
    ]
    responses_df = create_df(
        spark,
        ITEM_RESPONSES,
        [make_response(n, "x", payload) for n, payload in enumerate(payloads)],
    )
    folder = tmp_path / "archive"
    archive.write_archive(responses.get_latest_documents(responses_df), str(folder))
    (folder / "notes.txt").write_text("not JSON")

    archived_df = archive.read_archive(spark, str(folder))
    assert [
        json.loads(row.payload) for row in archived_df.orderBy("fetch_id").collect()
    ] == list(map(json.loads, payloads))
    assert {
        row.item_id for row in archived_df.filter("safe_name = 'a_b'").collect()
    } == {"a|b", "a/b"}
    assert [
        row.item_id
        for row in archive.find_documents(spark, str(folder), ["a/b", "z"]).collect()
    ] == ["a/b"]


def test_document_files_are_read_as_responses(spark, tmp_path):
    pretty_json = json.dumps(
        json.loads(document("v1|1|0", localizedAspects=aspects(("Genre", "é")))),
        indent=2,
    )
    (tmp_path / "v1_1_0.json").write_text(pretty_json)
    (tmp_path / "cut.json").write_text(pretty_json[:30])
    (tmp_path / "notes.txt").write_text("not JSON")
    responses_df = archive.read_document_files(spark, str(tmp_path), run_id=7)
    assert responses.parse_items(responses_df).select(
        "item_id", "run_id", "aspect_count"
    ).collect() == [("v1|1|0", 7, 1)]
    assert responses.get_rejected_fetches(responses_df).select(
        "item_id", "reason"
    ).collect() == [("cut", "malformed")]


def test_intermediate_tables_use_session_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({scratch.CHECKPOINT_DIR_SETTING: str(tmp_path)})
    with scratch.materialized(spark.range(3)) as df:
        assert df.count() == 3 and all(
            str(tmp_path) in file for file in df.inputFiles()
        )
    assert list(tmp_path.iterdir()) == []


def test_materialized_result_survives_intermediate_table_cleanup(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(
            scratch.materialize_result(spark, lambda: spark.range(3))
        )
        intermediate_dfs.append(
            scratch.materialize(intermediate_dfs[0].filter("id > 0"))
        )
        return intermediate_dfs[1]

    result_df = scratch.materialize_result(spark, build)
    assert not any(
        filesystem.exists(spark, file)
        for df in intermediate_dfs
        for file in df.inputFiles()
    )
    assert result_df.count() == scratch.materialize(result_df).count() == 2


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
