"""Reports on small synthetic inputs with hand-computed results: ties, nulls and boundary values."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeharvest.queries import ledger, links, pages, places, scrape, web
from placeharvest.schemas import TABLES
from tests.support.frames import assert_rows
from tests.support.odd_tables import START


def timestamp_at(seconds: float):
    return START + timedelta(seconds=seconds)


def listed(row_no, link="http://h/x", source="s", second=0):
    return dict(
        source_file=source, row_no=row_no, link=link, listed_at=timestamp_at(second)
    )


def make_ledger_entry(
    row_no, link="http://h/x", source="s", run=1, status="ok", second=0, **overrides
):
    row = dict(source_file=source, row_no=row_no, link=link, run_id=run, status=status)
    return row | dict(attempts=1, logged_at=timestamp_at(second)) | overrides


def record(row_no, name, city=None, district=None, phone=None, kind=None, **overrides):
    poi = dict(
        name=name,
        address=dict(city=city, district=district),
        phone_number=phone,
        type=kind,
    )
    return make_ledger_entry(
        row_no, **{"link": f"http://h/{row_no}", "poi": poi} | overrides
    )


def make_response(response_id, url, status, second=0, host="h", **overrides):
    row = dict(response_id=response_id, url=url, host=host, http_status=status)
    return row | dict(fetched_at=timestamp_at(second)) | overrides


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes input tables, duplicating each row, and returns their folder."""

    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
            pq.write_table(
                pa.Table.from_pylist(rows * 2, schema), tmp_path / f"{name}.parquet"
            )
        return tmp_path

    return write_tables


def test_pending_range_ends_only_at_completed_valid_row(spark, tables):
    rows = [
        listed(1),
        listed(2, "NA"),
        listed(5),
        listed(6),
        listed(7),
        listed(3, source="new"),
    ]
    data_dir = tables(
        link_rows=rows,
        run_ledger=[make_ledger_entry(2), make_ledger_entry(6, status="failed")],
    )
    assert_rows(
        links.pending_ranges(spark, data_dir),
        [("s", 1, 5, 2, True), ("s", 7, 7, 1, False), ("new", 3, 3, 1, False)],
    )


def test_fetch_waves_allow_three_links_per_host_and_break_ties_by_link(spark, tables):
    rows = [listed(n, f"http://h/{name}", second=5) for n, name in enumerate("dcba", 1)]
    rows += [
        listed(5, "http://h/d"),
        listed(6, "no url"),
        listed(7, "http://G/"),
        listed(8),
    ]
    assert_rows(
        links.plan_fetch_waves(
            spark, tables(link_rows=rows, run_ledger=[make_ledger_entry(8)])
        ),
        [
            ("http://h/d", "h", 2, timestamp_at(0), 1, 1),
            ("http://h/a", "h", 1, timestamp_at(5), 1, 2),
            ("http://h/b", "h", 1, timestamp_at(5), 1, 3),
            ("http://h/c", "h", 1, timestamp_at(5), 2, 1),
            ("http://G/", "g", 1, timestamp_at(0), 1, 1),
        ],
    )


def test_source_progress_counts_latest_entry_per_row(spark, tables):
    rows = [listed(1), listed(2), listed(3, None), listed(1, source="new")]
    entries = [
        make_ledger_entry(2),
        make_ledger_entry(2, run=4, status="failed"),
        make_ledger_entry(9),
    ]
    entries += [make_ledger_entry(1, source="old", status="OK")]
    assert_rows(
        ledger.source_progress(spark, tables(link_rows=rows, run_ledger=entries)),
        [
            ("s", 3, 2, 1, 1, 1, 9, 4),
            ("new", 1, 1, 1, 0, 0, 0, None),
            ("old", 0, 0, 0, 0, 1, 1, 1),
        ],
    )


def test_run_summary_counts_recovered_rows_across_nonconsecutive_runs(spark, tables):
    entries = [
        make_ledger_entry(1, status="failed", attempts=3),
        make_ledger_entry(2, second=4),
        make_ledger_entry(2, run=2, second=5),
    ]
    entries += [
        make_ledger_entry(1, run=7, second=9, attempts=2),
        make_ledger_entry(1, source="t", run=7, second=8),
    ]
    assert_rows(
        ledger.run_summary(spark, tables(run_ledger=entries)),
        [
            (1, 1, 2, 1, 1, 4, 2, 0, timestamp_at(0), timestamp_at(4)),
            (2, 1, 1, 1, 0, 1, 0, 0, timestamp_at(5), timestamp_at(5)),
            (7, 2, 2, 2, 0, 3, 1, 1, timestamp_at(8), timestamp_at(9)),
        ],
    )


def test_ledger_audit_distinguishes_list_edits_from_appends(spark, tables):
    rows = [listed(1, "b"), listed(2, None), listed(3, "c"), listed(5, "b")]
    entries = [
        make_ledger_entry(1, "a"),
        make_ledger_entry(2, "b"),
        make_ledger_entry(3, "C"),
        make_ledger_entry(3, "c", run=2),
        make_ledger_entry(4, "d"),
    ]
    data_dir = tables(
        link_rows=rows, run_ledger=[*entries, make_ledger_entry(1, source="gone")]
    )
    assert_rows(
        ledger.audit_ledger_links(spark, data_dir),
        [
            ("s", 1, "link_changed", "a", "b", None),
            ("s", 2, "link_changed", "b", None, 1),
            ("s", 4, "row_gone", "d", None, None),
        ],
    )


def test_fill_rates_count_garbled_and_blank_values_but_not_phone_placeholder(
    spark, tables
):
    entries = [record(1, "a�", " ", phone="无，"), make_ledger_entry(2), record(3, "c")]
    data_dir = tables(
        run_ledger=[*entries, make_ledger_entry(3, run=2, status="failed")]
    )
    empty = [
        ("s", name, 2, 0, 0, 0.0)
        for name in ("district", "street", "phone_number", "type")
    ]
    filled = [("s", "name", 2, 1, 1, 0.5), ("s", "city", 2, 1, 0, 0.5)]
    assert_rows(ledger.field_fill_rates(spark, data_dir), filled + empty)


def test_refresh_writes_links_older_than_336_hours_in_batches_of_1000(
    spark, tables, tmp_path
):
    due = [f"http://h/{n:04}" for n in range(1001)]
    entries = [make_ledger_entry(n, link, second=-1e-6) for n, link in enumerate(due)]
    entries += [
        make_ledger_entry(-1, "on the limit"),
        make_ledger_entry(-2, "never", status="failed", second=336 * 3600),
    ]
    actual = ledger.refresh_due_links(
        spark, tables(run_ledger=entries), tmp_path / "out"
    )
    expected = [
        (link, timestamp_at(-1e-6), n // 1000 + 1, n % 1000 + 1)
        for n, link in enumerate(due)
    ]
    assert_rows(actual, expected)
    files = [
        path.read_text("utf-8-sig").split()
        for path in sorted((tmp_path / "out").iterdir())
    ]
    assert files == [["link", *due[:1000]], ["link", due[1000]]]


def test_charset_audit_reads_header_charset_and_groups_null_hosts(spark, tables):
    responses = [
        make_response(
            1, "u", 200, content_type="a; CHARSET= 'GBK'; charset=b", body=b"\xb5\xea"
        ),
        make_response(2, "u", 200, content_type="charset=gbk", body="�".encode()),
        make_response(3, "u", 200, host=None),
        make_response(4, "u", 404, body=b"\xff"),
    ]
    audit = pages.charset_audit(spark, tables(http_responses=responses))
    assert_rows(audit, [("h", "gbk", 2, 1, 0.5), (None, "", 1, 0, 0.0)])


def test_rollup_distinguishes_unknown_values_from_subtotals(spark, tables):
    entries = [
        record(1, "n", "c", "d", "1", "t"),
        record(2, "n", "c", "d"),
        record(3, "", "c"),
    ]
    assert_rows(
        places.place_counts_rollup(
            spark, tables(run_ledger=[*entries, record(4, "m", None, "d")])
        ),
        [
            (3, "c", "d", "t", 1, 1, 1),
            (3, "c", "d", "", 1, 0, 1),
            (3, "", "d", "", 1, 0, 1),
            (2, "c", "d", None, 2, 1, 1),
            (2, "", "d", None, 1, 0, 1),
            (1, "c", None, None, 2, 1, 1),
            (1, "", None, None, 1, 0, 1),
            (0, None, None, None, 3, 1, 2),
        ],
    )


def test_top_five_types_break_ties_by_name(spark, tables):
    kinds = ["z、 z、、a", "z　、b、c", "d、e", None]
    entries = [record(n, "name", "c", kind=kind) for n, kind in enumerate(kinds)]
    tied_rows = [("c", kind, rank, 1, 0.25) for rank, kind in enumerate("abcd", 2)]
    top_types = places.top_types_per_city(spark, tables(run_ledger=entries))
    assert_rows(top_types, [("c", "z", 1, 2, 0.5), *tied_rows])


def test_stored_page_lookup_returns_latest_200_and_breaks_ties_by_id(spark, tables):
    responses = [
        make_response(1, "u", 200, 5, body=b"abc"),
        make_response(2, "u", 200, 5),
        make_response(3, "u", 200),
    ]
    rows = [listed(1, "u"), listed(2, "U")]
    data_dir = tables(
        link_rows=rows, http_responses=[*responses, make_response(4, "u", 404, 9)]
    )
    assert_rows(
        scrape.lookup_stored_pages(spark, data_dir),
        [
            ("s", 1, "u", 200, 2, timestamp_at(5), 0),
            ("s", 2, "U", 404, None, None, None),
        ],
    )


def test_link_is_dead_since_first_of_trailing_404_or_410_responses(spark, tables):
    responses = [
        make_response(n, "a", s, n)
        for n, s in enumerate([404, 200, 301, 404, 503, 410, None])
    ]
    responses += [make_response(10, "b", 404), make_response(11, "b", 200)]
    responses += [make_response(12, "c", 404), make_response(13, "d", 404)]
    rows = [listed(n, link) for n, link in enumerate("aabc")]
    assert_rows(
        web.dead_links(spark, tables(link_rows=rows, http_responses=responses)),
        [
            ("a", 410, 2, timestamp_at(3), timestamp_at(1), 2),
            ("c", 404, 1, timestamp_at(0), None, 1),
        ],
    )


def test_retry_window_is_60_seconds_inclusive(spark, tables):
    responses = [
        make_response(1, "a", 503),
        make_response(2, "a", 302, 60, redirect_to="x"),
    ]
    responses += [make_response(3, "b", 503), make_response(4, "b", 200, 60.000001)]
    responses += [
        make_response(5, "c", None, host=None),
        make_response(6, "c", 302, redirect_to=""),
    ]
    assert_rows(
        web.retry_yield(spark, tables(http_responses=responses)),
        [
            ("h", 503, 2, 1, 1, 1.0),
            (None, None, 1, 1, 0, 0.0),
            ("h", 302, 1, 0, 0, None),
        ],
    )


def test_outage_requires_four_consecutive_failures(spark, tables):
    statuses = [500, 500, 500, 499, 500, None, 503, 599, 200]
    responses = [
        make_response(n, url, s, n // 2)
        for n, (url, s) in enumerate(zip("aaabccdee", statuses))
    ]
    responses += [make_response(n, "f", 500, host=None) for n in range(10, 15)]
    responses += [make_response(n, "g", None, n, host="g") for n in range(20, 24)]
    data_dir = tables(http_responses=responses)
    assert_rows(
        web.host_outages(spark, data_dir),
        [
            ("h", 4, timestamp_at(2), timestamp_at(3), 4, 3, timestamp_at(4)),
            ("g", 20, timestamp_at(20), timestamp_at(23), 4, 1, None),
        ],
    )
    assert_rows(
        web.links_hit_by_outages(spark, data_dir),
        [
            ("c", "h", timestamp_at(2), timestamp_at(2), timestamp_at(3)),
            ("d", "h", timestamp_at(3), timestamp_at(2), timestamp_at(3)),
            ("g", "g", timestamp_at(23), timestamp_at(20), timestamp_at(23)),
        ],
    )


def test_redirects_resolve_up_to_30_hops(spark, tables):
    responses = [
        make_response(n, f"u{n}", 301, redirect_to=f"u{n - 1}") for n in range(1, 32)
    ]
    redirects = {"into": "loop", "loop": "loop", "lost": "nowhere", "u0": "stale"}
    responses += [
        make_response(-n, url, 302, redirect_to=redirects[url])
        for n, url in enumerate(redirects, 1)
    ]
    chain = [
        (f"u{n}", "resolved" if n <= 30 else "too_long", "u0", n, 404)
        for n in range(1, 32)
    ]
    loops = [(url, "loop", None, None, None) for url in ("into", "loop")]
    assert_rows(
        web.resolve_redirects(
            spark, tables(http_responses=[*responses, make_response(0, "u0", 404)])
        ),
        [*chain, *loops, ("lost", "unknown", "nowhere", 1, None)],
    )
