"""Tests for stored tables, including their consistency after interrupted writes."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.operators.ledger import failed_links, flat_records
from placeharvest.operators.ordering import with_position
from placeharvest.plans.page_store import PageStore
from placeharvest.sources import filesystem, store
from placeharvest.sources.ledger import Ledger
from placeharvest.sources.tables import read_table
from tests.support.frames import Stop, assert_rows, rows, stop
from tests.support.odd_tables import START


def test_uncommitted_writes_are_not_visible(spark, tmp_path, monkeypatch):
    table = store.Table(spark, tmp_path / "a [b] {c}", "id bigint, note string")
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.append(spark.range(9).withColumn("note", F.assert_true(F.col("id") < 8)))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(filesystem, "write_bytes", stop)
        table.replace(spark.range(5))
    assert_rows(table.read(), [(0, None), (1, None)])
    assert (table.version(), len(table.unused_folders())) == (1, 2)


def test_replace_can_read_from_the_same_table(spark, tmp_path):
    table = store.Table(spark, tmp_path, "id bigint")
    snapshot_df = table.append(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert_rows(table.read(), [(10,), (11,), (0,)])
    assert_rows(snapshot_df, [(0,), (1,)])


def test_upserts_keep_latest_row_and_compact_by_size_tier(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMMITS_PER_MERGE", 2)
    schema = "key string, value int"
    table = store.KeyedTable(spark, tmp_path, schema, ["key"])
    for value, keys in enumerate(
        [["a", "b", None], ["b"], [None, "c"], ["c"], ["d"], ["b"]]
    ):
        table.upsert(cluster.local_table(spark, [(key, value) for key in keys], schema))
    assert_rows(table.read(), [("a", 0), ("b", 5), (None, 2), ("c", 3), ("d", 4)])
    assert_rows(table.read(after_version=4), [("b", 5), ("d", 4)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    with pytest.raises(ValueError, match="version 6"):
        table.upsert(table.read(), version=6)


def test_deleted_keys_stay_deleted_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMMITS_PER_MERGE", 2)
    table = store.KeyedTable(spark, tmp_path, "id bigint", ["id"], block_by=["id"])
    table.upsert(spark.range(6))
    for deleted_id in range(5):
        table.revise(
            spark.range(deleted_id, deleted_id + 2),
            spark.range(deleted_id + 1, deleted_id + 2),
        )
        assert_rows(table.read(), zip(range(deleted_id + 1, 6)))


def test_concurrent_commit_of_same_version_raises_write_conflict(
    spark, tmp_path, monkeypatch
):
    slow_writer, fast_writer = (
        store.Table(spark, tmp_path, "id bigint") for _ in range(2)
    )
    mark_committed = slow_writer._mark_committed

    def commit_after_concurrent_write(name):
        fast_writer.append(spark.range(1))
        mark_committed(name)

    monkeypatch.setattr(slow_writer, "_mark_committed", commit_after_concurrent_write)
    with pytest.raises(store.WriteConflict):
        slow_writer.append(spark.range(5))
    assert_rows(slow_writer.read(), [(0,)])


def test_folder_count_stays_bounded_after_fifty_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMMITS_PER_MERGE", 4)
    monkeypatch.setattr(store, "GRACE_VERSIONS", 2)
    preexisting_df = store.Table(spark, tmp_path / "clock", "id bigint").append(
        spark.range(1)
    )
    ledger = Ledger(spark, tmp_path / "a")
    clock_table = store.Table(spark, tmp_path / "clock", "id bigint")
    shared_dir = Path(cluster.get_shared_folder(spark).removeprefix("file:"))
    initial_paths = set(shared_dir.iterdir())
    row_df = spark.range(0, 1, 1, 1)
    for batch_id in range(50):
        with cluster.scratch_space(spark):
            ledger.record(
                row_df if batch_id else with_position(row_df, [], ["id"]),
                ledger.begin_run(),
            )
            clock_table.replace(row_df)
    assert_rows(ledger.read().select("run_id"), zip(range(1, 51)))
    assert set(shared_dir.iterdir()) == initial_paths
    # Of the ledger's 65 commits, 5 are live and 8 were superseded only two versions ago.
    expected_counts = {
        "a": 13 + 2,
        "a/_commits": 13,
        "a/_runs": 1,
        "clock": 4 + 1,
        "clock/_commits": 4,
    }
    assert {
        folder: len(list((tmp_path / folder).iterdir())) for folder in expected_counts
    } == expected_counts
    assert_rows(preexisting_df, [(0,)])


def test_incremental_compaction_preserves_views_and_counts(spark, tmp_path, data_root):
    entries_df = read_table(spark, data_root / "sf0.001", "run_ledger")
    bulk_ledger = Ledger(spark, tmp_path / "a")
    incremental_ledger = Ledger(spark, tmp_path / "b")
    bulk_ledger.append(entries_df)
    for run_filter in ("run_id < 9", "run_id >= 9"):
        incremental_ledger.append(entries_df.filter(run_filter))
        incremental_ledger.compact()
    assert_rows(
        incremental_ledger.compact().drop("poi"),
        rows(bulk_ledger.compact().drop("poi")),
    )
    for view in (failed_links, flat_records):
        assert_rows(view(incremental_ledger.read()), rows(view(entries_df)))


def test_page_store_keeps_latest_successful_page_regardless_of_merge_order(
    spark, tmp_path
):
    schema = "url string, response_id bigint, fetched_at timestamp, http_status int, body binary"
    old_df, new_df, failed_df = (
        cluster.local_table(
            spark, [("u", day, START + timedelta(day), *response)], schema
        )
        for day, response in enumerate([(200, b"old"), (200, b"new"), (None, b"error")])
    )
    page_store = PageStore(spark, tmp_path)
    assert [
        page_store.merge(batch_df).count()
        for batch_df in (new_df, failed_df, old_df, new_df, old_df)
    ] == [1, 1, 1, 0, 0]
    uncompacted_df = page_store.read()
    page_store.compact()
    for pages_df in (uncompacted_df, page_store.read()):
        actual_df = pages_df.select("first_checked_at", "last_status", "body")
        assert_rows(actual_df, [(START, None, b"new")])


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_folder(session)


def test_scratch_space_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with cluster.scratch_space(spark) as location:
        scratch_dir = Path(location.removeprefix("file:"))
        retained_df = cluster.keep(cluster.stash(spark.range(1)))
        assert location.startswith(spark.sparkContext.getCheckpointDir()) and any(
            scratch_dir.iterdir()
        )
    assert not scratch_dir.exists()
    assert_rows(retained_df, [(0,)])
