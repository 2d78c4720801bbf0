"""Incremental run costs: bytes written, bytes parsed, rows joined and requests repeated.

The site is synthetic, as are the partial writes that simulate a writer crash.
"""

import random
import zlib

import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeharvest.cluster import local_table
from placeharvest.operators import links
from placeharvest.plans.export import DetailExport
from placeharvest.plans.scrape import Scraper, ScrapeState
from placeharvest.sources import blocks, filesystem, text_files
from placeharvest.sources.journal import Journal
from placeharvest.sources.ledger import Ledger
from placeharvest.sources.list_offsets import ListOffsets
from placeharvest.sources.listing import scan_files
from tests.support.frames import (
    Stop,
    assert_rows,
    rows,
    count_scanned_rows,
    stop,
    write_tree,
)
from tests.support.model import parse_link_file
from tests.support.site import make_detail_bytes, read_exported_files, make_link_list

ROW_KEY_SCHEMA = "source_file string, row_no bigint"
BLANK_RECORD = b",,,,,\r\n"


def entries(spark, first_row, last_row):
    return spark.range(first_row, last_row + 1).selectExpr(
        "'x' source_file", "id row_no", "1L run_id", "'ok' status"
    )


@pytest.fixture
def parsed(monkeypatch):
    """Record the number of bytes passed to the parser for each link file."""
    parsed_bytes = {}
    original_split = blocks.split_into_blocks

    def spy_split(files, first_byte):
        parsed_bytes.update(rows(files.select("file", files.n_bytes - first_byte)))
        return original_split(files, first_byte)

    monkeypatch.setattr(blocks, "split_into_blocks", spy_split)
    return parsed_bytes


def test_export_appends_in_place_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    ledger = Ledger(spark, tmp_path / "ledger")
    export = DetailExport(ledger, tmp_path / "out")
    ledger.append(entries(spark, 1, 30_000))
    export.refresh()
    file = next(tmp_path.glob("out/*/detail_x"))
    inode = file.stat().st_ino

    ledger.append(entries(spark, 30_001, 30_001))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(export.manifest, "_mark_committed", stop)
        export.refresh()
    assert file.read_bytes() == make_detail_bytes() + BLANK_RECORD * 30_001
    with file.open("ab") as stream:
        stream.write(b"a torn record that is longer than what follows")
    ledger.append(entries(spark, 30_002, 30_002))
    export.refresh()

    expected = make_detail_bytes() + BLANK_RECORD * 30_002
    assert file.read_bytes() == expected and file.stat().st_ino == inode
    stats_df = export.manifest.read().selectExpr(
        "n_lines", "n_bytes", "crc32", "size(pieces)"
    )
    assert_rows(stats_df, [(30_002, len(expected), zlib.crc32(expected), 2)])


@pytest.mark.parametrize("can_append", [True, False])
def test_copies_existing_bytes_only_if_append_is_unsupported(
    tmp_path, monkeypatch, can_append
):
    write_tree(tmp_path, {"file": b"k" * 10**6, "spool": b"new"})
    folder = f"file:{tmp_path}"
    read_sizes = []
    read_range = filesystem.read_range
    piece = dict(
        file="f", location=f"{folder}/file", keep_bytes=10**6, seam="", piece_no=0
    )
    piece |= dict(spool=f"{folder}/spool", start=0, end=3, n_lines=1, last_line=1)

    def spy_read_range(location, start, end):
        read_sizes.append(end - start)
        return read_range(location, start, end)

    monkeypatch.setattr(filesystem, "read_range", spy_read_range)
    if not can_append:
        monkeypatch.setattr(filesystem, "open_after", lambda *_: None)
    list(text_files._assemble_files(b"header", folder, iter([piece])))
    assert (tmp_path / "file").read_bytes() == b"k" * 10**6 + b"new"
    assert sum(read_sizes) == (3 if can_append else 10**6 + 3)


def test_rerun_parses_only_changed_input(spark, site, tmp_path, parsed):
    def rerun(**link_files):
        parsed.clear()
        write_tree(tmp_path / "in", link_files)
        scraper = Scraper(ScrapeState(spark, tmp_path / "state"), site.web())
        run = scraper.scrape_folders(["in"], tmp_path)
        rejected = rows(scraper.state.rejected_inputs.read().select("path", "reason"))
        return sorted(rows(run.entries.select("row_no", "poi.name"))), sorted(rejected)

    truncated = make_link_list("c") + '"http://s/d'
    expected_rejected = [("in/bad", "no_link_column"), ("in/cut", "open_quote")]
    first_run = rerun(
        grows=make_link_list("a"), edited='link\n""\n', cut=truncated, bad="url\n"
    )
    assert first_run == ([(1, "a")], expected_rejected)
    assert rerun() == ([], expected_rejected) and not parsed
    third_run = rerun(
        grows=make_link_list("a") + "http://s/b",
        edited=make_link_list("e"),
        cut=f'{truncated}"',
    )
    assert third_run == (
        [(1, "c"), (1, "e"), (2, "b"), (2, "d")],
        expected_rejected[:1],
    )
    assert parsed == {
        "in/grows": 10,
        "in/edited": len(make_link_list("e")),
        "in/cut": len(truncated) + 1,
    }


def test_incremental_parse_matches_full_parse_at_any_offset(spark, tmp_path, parsed):
    rng = random.Random(1)
    headers = [b"link\n", b"x,link\r\n", b'\xef\xbb\xbf\n"a\n",link\r']
    tokens = [b'"', b",", b"\n", b"\n", b"\r\n", b"\r", b" ", b"a", "甲﻿".encode()]
    paths = [f"in/{n}" for n in range(300)]
    full_contents = {
        path: rng.choice(headers) + b"".join(rng.choices(tokens, k=30))
        for path in paths
    }
    sizes = {
        path: sorted(rng.choices(range(len(data) + 9), k=3))
        for path, data in full_contents.items()
    }
    offsets, loaded = ListOffsets(spark, tmp_path / "offsets"), {}
    for step in range(3):
        contents = {
            path: data[: sizes[path][step]] for path, data in full_contents.items()
        }
        link_files = offsets.changes(
            scan_files(spark, ["in"], write_tree(tmp_path, contents))
        ).unread
        loaded |= {
            (path, row_no): link for path, row_no, link in rows(link_files.load())
        }
        offsets.advance(link_files)
        reference = {
            path: parse_link_file(content) for path, content in contents.items()
        }
        assert_rows(
            offsets.read().select("source_file", "reason"),
            [(p, reference[p][0]) for p in reference],
        )
        expected = {
            (p, n): link for p in reference for n, link in enumerate(reference[p][1], 1)
        }
        assert {
            key: link for key, link in loaded.items() if not reference[key[0]][0]
        } == expected
    assert any(n_bytes < len(contents[path]) for path, n_bytes in parsed.items())


def test_bitmap_filter_matches_anti_join(spark):
    rng = random.Random(2)
    boundary_values = [
        centre + n for centre in (0, 32_768, -32_768, 2**62) for n in range(-20, 20)
    ]
    row_numbers = {*boundary_values, -(2**63), 2**63 - 1, *range(1000, 200_000, 97)}
    all_keys = [(source, n) for source in ("a", "b", "new") for n in row_numbers]
    done_keys = rng.choices(all_keys[: 2 * len(row_numbers)], k=3000) + [("gone", 1)]
    pending_df = links.pending_links(
        local_table(spark, all_keys, ROW_KEY_SCHEMA),
        local_table(spark, done_keys, ROW_KEY_SCHEMA),
    )
    assert_rows(pending_df, set(all_keys) - set(done_keys))


def test_resuming_reads_one_row_per_bucket(spark, tmp_path):
    state = ScrapeState(spark, tmp_path)
    state.ledger.append(entries(spark, 1, 100_000))
    keys_df = entries(spark, 1, 100_003).select("source_file", "row_no")
    assert count_scanned_rows(state.pending(keys_df)) == 4
    state.ledger.append(entries(spark, 100_002, 100_002))
    assert_rows(state.pending(keys_df), [("x", 100_001), ("x", 100_003)])
    assert state.done_rows.read().count() == 4


@pytest.mark.parametrize("requests_per_task", [1, 2])
def test_crash_repeats_only_unflushed_requests(
    spark, site, tmp_path, requests_per_task
):
    names = [f"p{number}" for number in range(40)]
    link_rows = [("x", n, f"http://s/{name}") for n, name in enumerate(names)]
    options = dict(
        max_in_flight=1, links_per_flush=4, requests_per_task=requests_per_task
    )

    def scrape(web, rows_per_commit):
        scraper = Scraper(
            ScrapeState(spark, tmp_path / "state"), web, tmp_path, rows_per_commit
        )
        scraper.scrape_links(
            local_table(spark, link_rows, f"{ROW_KEY_SCHEMA}, link string")
        )

    with pytest.raises(Exception, match="exited unexpectedly"):
        scrape(site.web(dies_after=23, **options), None)
    assert site.counts().total() == 23
    scrape(site.web(**options), 15)
    assert site.counts().total() == len(names) + 3
    assert read_exported_files(tmp_path) == {"x": make_detail_bytes(*names)}
    assert len(list(tmp_path.glob("state/ledger/_journal/*"))) == 1


def test_journal_replay_deduplicates_links_across_task_attempts(spark, tmp_path):
    ddl = "link string, attempts int, is_final boolean"
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    journal = Journal(f"file:{tmp_path}", 7)
    done_links = set()
    exchanges = [("a", 1, False), ("b", 1, True), ("waiting", 1, False), ("a", 2, True)]
    for _ in range(2):
        saved = list(journal.save(0, exchanges, schema, links_per_flush=1))
    assert sorted(journal.replay(0, done_links)) == sorted(saved) and done_links == {
        "a",
        "b",
    }
    assert_rows(Journal(f"file:{tmp_path}", 7).recovered(spark, ddl), saved)
    assert Journal(f"file:{tmp_path}", 8).recovered(spark, ddl) is None
