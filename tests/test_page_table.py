"""Test scan and shuffle costs of lookups in the bucketed page table, using synthetic bodies."""

import re
from pathlib import Path

import pytest

from placeharvest import cluster
from placeharvest.operators import fetching, membership
from placeharvest.sources.pages import PageTable, ScannedPages
from placeharvest.sources.recorded_web import RecordedWeb
from tests.support.frames import (
    assert_rows,
    get_scanned_split_sizes,
    configured,
    get_query_plan,
    rows,
    count_scanned_rows,
)
from tests.test_page_shuffles import PAGE_COLUMN_PATTERN, find_exchanges


def responses(spark, id_range: range):
    return spark.range(id_range.start, id_range.stop, id_range.step).selectExpr(
        "id response_id",
        "concat('u', id div 2) url",
        "timestamp_seconds(id) fetched_at",
        "if(id % 10 = 9, 404, 200) http_status",
        "string(null) error",
        "string(null) redirect_to",
        "binary(string(transform(sequence(1, 8), n -> sha2(string(8 * id + n), 512)))) body",
    )


@pytest.fixture(scope="module")
def recording(spark):
    return cluster.stash(
        responses(spark, range(8000)).union(responses(spark, range(0, 8000, 7)))
    )


@pytest.fixture(scope="module")
def table(spark, recording, tmp_path_factory):
    path = tmp_path_factory.mktemp("pages") / "it's [1] 100%"
    PageTable(spark, path, n_buckets=32).add(recording)
    return PageTable(spark, path)


def ids(spark, response_ids):
    return cluster.local_table(spark, zip(response_ids), "response_id bigint")


@pytest.mark.parametrize(
    "wanted", [[None], [7, 7, 9, -1, 2**40], [*range(0, 9000, 3), 0, None]]
)
def test_pick_returns_each_requested_page_once(spark, recording, table, wanted):
    body_by_id = dict(
        rows(recording.filter("http_status = 200").select("response_id", "body"))
    )
    selected_df = table.pick(ids(spark, wanted)).select("response_id", "body")
    assert_rows(
        selected_df, [(n, body_by_id[n]) for n in set(wanted) if n in body_by_id]
    )
    assert not spark.catalog.listTables()


def test_small_batch_uses_bucket_pruning(spark, recording, table):
    links_df = cluster.local_table(
        spark, [("u5",), ("u1000",), ("unknown",)], "link string"
    )
    outcomes_df, pages_df = RecordedWeb(recording, table).fetch(links_df)
    assert_rows(
        pages_df.select("response_id"), rows(outcomes_df.select("response_id").dropna())
    )
    pruned_sizes = get_scanned_split_sizes(pages_df)
    full_sizes = get_scanned_split_sizes(table.read())
    assert (len(pruned_sizes), len(full_sizes)) == (2, 32) and sum(pruned_sizes) < sum(
        full_sizes
    ) / 12


def test_duplicate_response_ids_scan_one_bucket(spark, table):
    assert len(get_scanned_split_sizes(table.pick(ids(spark, [7] * 5000)))) == 1


def test_batch_spanning_all_buckets_uses_row_group_pruning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("placeharvest.sources.pages.ROW_GROUP_BYTES", 1 << 17)
    table = PageTable(spark, tmp_path, n_buckets=2)
    table.add(responses(spark, range(0, 60_000, 2)))
    requested_ids = range(0, 60_000, 2000)
    selected_df = table.pick(ids(spark, requested_ids))
    assert_rows(selected_df.select("response_id"), zip(requested_ids))
    assert sum(get_scanned_split_sizes(selected_df)) == sum(
        get_scanned_split_sizes(table.read())
    )
    # A row group holds about 128 of these 30,000 pages.
    assert count_scanned_rows(selected_df) <= 150 * len(requested_ids)

    monkeypatch.setattr("placeharvest.sources.pages.MAX_LISTED_IDS", 10)
    assert_rows(
        table.pick(ids(spark, requested_ids)).select("response_id"), zip(requested_ids)
    )


@pytest.mark.parametrize("n_partitions", [4, 200])
def test_large_batch_does_not_shuffle_or_sort_bodies(
    spark, table, monkeypatch, n_partitions
):
    monkeypatch.setattr(membership, "MAX_WORDS", 1)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
    with configured(spark, large_input_conf):
        plan = table.pick(ids(spark, range(5000)))._jdf.queryExecution().executedPlan()
    assert not any(
        PAGE_COLUMN_PATTERN.search(exchange.output().toString())
        for exchange in find_exchanges(plan)
    )
    assert PAGE_COLUMN_PATTERN.search(plan.toString()) and not re.search(
        "Sort|Broadcast", plan.toString()
    )


def test_lookup_pages_prunes_body_column(spark, recording, table):
    links_df = spark.range(3990, 4010).selectExpr("concat('u', id) link")
    result_df = fetching.lookup_pages(links_df, table)
    assert "body" not in get_query_plan(result_df)
    assert_rows(
        result_df, rows(fetching.lookup_pages(links_df, ScannedPages(recording)))
    )


def test_page_table_ingests_new_responses_incrementally(spark, tmp_path):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.parquet")
        }

    assert_rows(PageTable(spark, tmp_path).pick(ids(spark, [1])), [])
    PageTable(spark, tmp_path).catch_up(responses(spark, range(5)))
    mtimes_before = get_file_mtimes()
    PageTable(spark, tmp_path).catch_up(responses(spark, range(5)))
    assert get_file_mtimes() == mtimes_before
    PageTable(spark, tmp_path).catch_up(responses(spark, range(7)))
    PageTable(spark, tmp_path).add(responses(spark, range(10)))
    assert_rows(PageTable(spark, tmp_path).read().select("response_id"), zip(range(9)))
