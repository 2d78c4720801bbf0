"""Tests for streaming jobs with restarts, replayed batches, duplicates and late-arriving data."""

import os
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from placeharvest.cluster import local_table
from placeharvest.plans.scrape import Scraper, ScrapeState
from placeharvest.sources import tree_stream
from placeharvest.streaming import micro_batches
from placeharvest.streaming.changes import PlaceChanges
from placeharvest.streaming.host_health import HostHealth
from placeharvest.streaming.overdue import OverdueLinks
from placeharvest.streaming.places import PlaceRecords
from placeharvest.streaming.progress import SourceProgress
from placeharvest.streaming.scrape import StreamingScraper, scrape_queue
from tests.support.frames import assert_rows, stop, write_tree
from tests.support.odd_tables import START, render_place_page
from tests.support.site import make_detail_bytes, read_exported_files, make_link_list

INPUT_SCHEMAS = {
    "link_rows": "source_file string, row_no bigint, link string, listed_at timestamp",
    "run_ledger": (
        "source_file string, row_no bigint, run_id bigint, status string, attempts int,"
        " logged_at timestamp"
    ),
    "http_responses": (
        "response_id bigint, url string, fetched_at timestamp, http_status int, elapsed_ms int,"
        " body binary"
    ),
}


def timestamp_on_day(day: float):
    return START + timedelta(day)


def make_visit(
    response_id: int,
    day: float,
    name: str = "",
    city: str = "",
    status: int | None = 200,
):
    return (
        response_id,
        "u",
        timestamp_on_day(day),
        status,
        10 * response_id,
        render_place_page(name, city).encode(),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a table's directory and return a streaming DataFrame that reads it."""

    def append_rows(table: str, *rows: tuple):
        table_dir = str(tmp_path / table)
        local_table(spark, rows, INPUT_SCHEMAS[table]).coalesce(1).write.parquet(
            table_dir, mode="append"
        )
        return micro_batches.read_stream(spark, table_dir, table)

    return append_rows


@pytest.fixture
def with_replay(monkeypatch):
    """Fail a streaming query after its batch is applied, then restart it to replay that batch."""
    original_start = micro_batches.start

    def start_failing_query(stream, apply_batch, *args):
        return original_start(
            stream, lambda *batch_args: stop(apply_batch(*batch_args)), *args
        )

    def run_with_replay(start_query, *streams):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(micro_batches, "start", start_failing_query)
            start_query(*streams).awaitTermination()
        start_query(*streams).awaitTermination()

    return run_with_replay


@pytest.fixture
def scraper(spark, site, tmp_path):
    return Scraper(ScrapeState(spark, tmp_path / "state"), site.web(), tmp_path / "out")


def test_queued_rows_are_attempted_once(scraper, site, deliver, with_replay):
    ok_row = ("x", 1, "http://s/a", timestamp_on_day(9))
    failing_row = ("x", 2, "http://s/b?404", timestamp_on_day(9))
    with_replay(
        scrape_queue, scraper, deliver("link_rows", ok_row, ok_row, failing_row)
    )
    link_stream = deliver(
        "link_rows",
        failing_row,
        ("x", 3, "NA", timestamp_on_day(9)),
        ("x", 4, "http://s/c", timestamp_on_day(-900)),
    )
    scrape_queue(scraper, link_stream).awaitTermination()
    entries_df = scraper.state.ledger.read().select("row_no", "listed_at", "poi.name")
    assert_rows(
        entries_df,
        [
            (1, timestamp_on_day(9), "a"),
            (2, timestamp_on_day(9), None),
            (4, timestamp_on_day(-900), "c"),
        ],
    )
    assert site.counts() == dict(a=1, b=3, c=1)


@pytest.mark.parametrize("tracked_files", [tree_stream.TRACKED_FILES, 3])
def test_new_files_are_read_once_regardless_of_name_or_mtime(
    scraper, site, tmp_path, with_replay, monkeypatch, tracked_files
):
    monkeypatch.setattr(tree_stream, "TRACKED_FILES", tracked_files)
    write_tree(
        tmp_path, {"in/_x": make_link_list("a", "b"), "in/empty": "", "in/late": ""}
    )
    with_replay(StreamingScraper(scraper, ["in"], tmp_path).start)

    # Corrupt the processed file but preserve its size and mtime. It would be rejected if reread.
    processed_file = tmp_path / "in/_x"
    original_stat = (tmp_path / "in/_x").stat()
    processed_file.write_bytes(b"\xff" * original_stat.st_size)
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_tree(
        tmp_path, {"in/late": make_link_list("d"), "in/.old/y": make_link_list("c")}
    )
    os.utime(tmp_path / "in/.old/y", (0, 0))
    for _ in range(2):
        StreamingScraper(scraper, ["in"], tmp_path).catch_up()
    assert site.counts() == dict(a=1, b=1, c=1, d=1)
    expected = {
        "_x": make_detail_bytes("a", "b"),
        "y": make_detail_bytes("c"),
        "late": make_detail_bytes("d"),
    }
    assert read_exported_files(tmp_path / "out") == expected
    assert_rows(scraper.state.rejected_inputs.read(), [("file", "in/empty", "empty")])
    n_batches = len(list(tmp_path.glob("state/*/checkpoint/commits/[0-9]")))
    assert n_batches == (3 if tracked_files == 3 else 2)


def test_tree_source_starts_from_any_working_directory(tmp_path):
    script = f"""if True:
        import sys
        sys.path.append({str(Path(__file__).parents[1])!r})
        from pyspark.sql import SparkSession
        from placeharvest.sources.tree_stream import read_tree

        builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
        writer = read_tree(builder.getOrCreate(), ["in"]).writeStream.trigger(availableNow=True)
        writer.foreachBatch(lambda rows, _: print(rows.first()[1])).start().awaitTermination()
    """
    working_dir = write_tree(tmp_path, {"in/.x": ""})
    result = subprocess.run(
        [sys.executable, "-c", script], cwd=working_dir, capture_output=True, text=True
    )
    assert result.stdout.split()[-1:] == ["in/.x"], result.stderr[-3000:]


def test_place_records_are_deduplicated_and_partitioned_by_day(
    spark, tmp_path, deliver, with_replay
):
    job = PlaceRecords(spark, tmp_path / "state")
    first_batch = [
        make_visit(1, 40, "a"),
        make_visit(1, 40, "a"),
        make_visit(2, 40),
        make_visit(3, 40, "b", status=404),
    ]
    with_replay(job.start, deliver("http_responses", *first_batch))
    job.start(
        deliver("http_responses", *first_batch, make_visit(4, 0, city="c"))
    ).awaitTermination()
    assert_rows(
        job.read().select("response_id", "day"),
        [(1, timestamp_on_day(40).date()), (4, timestamp_on_day(0).date())],
    )
    assert_rows(job.quarantined().select("response_id"), [(2,)])
    assert (tmp_path / "state/records/day=2025-03-01").is_dir()


def test_place_records_prune_day_partitions_outside_the_batch(spark, tmp_path, deliver):
    job = PlaceRecords(spark, tmp_path / "state")
    first_visit = make_visit(1, 0, "a")
    far_future_visit = make_visit(3, 4096, "c")
    job.start(
        deliver("http_responses", first_visit, make_visit(2, 1, "b"))
    ).awaitTermination()
    # Corrupt the second day's partition so that any batch that reads it fails.
    partition_file = max((tmp_path / "state/records").glob("day=*/*.parquet"))
    original_bytes = partition_file.read_bytes()
    partition_file.write_bytes(b"not parquet")
    job.start(
        deliver("http_responses", first_visit, far_future_visit)
    ).awaitTermination()
    partition_file.write_bytes(original_bytes)
    assert_rows(
        job.read().select("response_id", "name"), [(1, "a"), (2, "b"), (3, "c")]
    )


def test_late_visit_updates_and_retracts_changes(spark, tmp_path, deliver, with_replay):
    job = PlaceChanges(spark, tmp_path / "state")

    def read_change_feed():
        return job.read().select("response_id", "field", "old_value", "new_value")

    first_batch = [
        make_visit(1, 1, "a", "x"),
        make_visit(2, 2, "b", "x"),
        make_visit(5, 5, "d", "y"),
        make_visit(6, 6, "d", "z"),
    ]
    job.start(deliver("http_responses", *first_batch)).awaitTermination()
    unaffected_changes = [(2, "name", "a", "b"), (6, "city", "y", "z")]
    assert_rows(
        read_change_feed(),
        [*unaffected_changes, (5, "name", "b", "d"), (5, "city", "x", "y")],
    )
    with_replay(
        job.start,
        deliver(
            "http_responses",
            make_visit(9, 3, "c", "y"),
            make_visit(8, 4),
            first_batch[1],
        ),
    )
    assert_rows(
        read_change_feed(),
        [
            *unaffected_changes,
            (9, "name", "b", "c"),
            (9, "city", "x", "y"),
            (5, "name", "c", "d"),
        ],
    )


def test_late_responses_are_aggregated_by_event_hour(
    spark, tmp_path, deliver, with_replay
):
    job = HostHealth(spark, tmp_path / "state")
    first_batch = [make_visit(1, 0), make_visit(9, 90)]
    with_replay(job.start, deliver("http_responses", *first_batch))
    late_responses = [make_visit(2, 0.04, status=429), make_visit(3, 0.01, status=None)]
    job.start(
        deliver("http_responses", *first_batch, *late_responses)
    ).awaitTermination()
    assert_rows(
        job.read(),
        [
            (None, timestamp_on_day(0), 3, 1, 1, 1, 20),
            (None, timestamp_on_day(90), 1, 1, 0, 0, 90),
        ],
    )


def test_retried_rows_update_failed_and_ok_counts(
    spark, tmp_path, deliver, with_replay
):
    job = SourceProgress(spark, tmp_path / "state")
    first_batch = [
        ("x", 1, 1, "failed", 3, timestamp_on_day(1)),
        ("x", 9_000, 5, "ok", 1, timestamp_on_day(5)),
        ("y", 1, 1, "?", 2, timestamp_on_day(1)),
    ]
    job.start(deliver("run_ledger", *first_batch)).awaitTermination()
    assert_rows(
        job.read(),
        [
            ("x", 1, 1, 4, 9_000, timestamp_on_day(5)),
            ("y", 0, 1, 2, 1, timestamp_on_day(1)),
        ],
    )
    second_batch = [
        first_batch[0],
        ("x", 1, 2, "ok", 2, timestamp_on_day(2)),
        ("x", 9_000, 4, "failed", 3, timestamp_on_day(4)),
    ]
    with_replay(job.start, deliver("run_ledger", *second_batch))
    assert_rows(
        job.read(),
        [
            ("x", 2, 0, 9, 9_000, timestamp_on_day(5)),
            ("y", 0, 1, 2, 1, timestamp_on_day(1)),
        ],
    )


def test_overdue_rows_are_flagged_then_cleared_by_late_arriving_entry(
    spark, tmp_path, deliver, with_replay
):
    job = OverdueLinks(spark, tmp_path / "state")

    def make_streams(listed_day_by_row: dict, attempt_day_by_row: dict):
        link_rows = [
            ("x", row_no, f"u{row_no}" if row_no else None, timestamp_on_day(day))
            for row_no, day in listed_day_by_row.items()
        ]
        entries = [
            ("x", row_no, 1, "failed", 3, timestamp_on_day(day))
            for row_no, day in attempt_day_by_row.items()
        ]
        return deliver("link_rows", *link_rows), deliver("run_ledger", *entries)

    job.start(*make_streams({1: 7, 2: 7, 3: 8}, {4: 11})).awaitTermination()
    assert_rows(job.read().select("row_no"), [(1,), (2,)])
    with_replay(job.start, *make_streams({4: 7, 0: 11.5}, {2: 10}))
    overdue_df = job.read().select("row_no", "due_at", "first_attempt_at")
    assert_rows(
        overdue_df,
        [
            (1, timestamp_on_day(10), None),
            (3, timestamp_on_day(11), None),
            (4, timestamp_on_day(10), timestamp_on_day(11)),
        ],
    )
