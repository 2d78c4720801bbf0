"""Tests for listing, reading and writing files on disk. The malformed files are synthetic."""

import hashlib
import os
import random
import tracemalloc
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs

from placeharvest.cluster import local_table
from placeharvest.schemas import PLACE_FIELDS
from placeharvest.sources import (
    blocks,
    csv_files,
    detail_files,
    done_logs,
    filesystem,
    listing,
    text_files,
)
from placeharvest.sources.link_files import LinkFiles, write_link_files
from tests.support.frames import assert_rows, rows, write_tree
from tests.support.model import parse_link_file
from tests.support.odd_tables import HEADER

RECORD_SCHEMA = "source_file string, row_no bigint, " + ", ".join(
    f"{f} string" for f in PLACE_FIELDS
)


@pytest.fixture(params=[1, 7, blocks.BLOCK_BYTES], ids="blocks of {} bytes".format)
def any_block_size(request, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", request.param)


@pytest.mark.parametrize("entries_per_task", [1, listing.ENTRIES_PER_TASK])
def test_every_file_is_listed_once_under_its_longest_root(
    spark, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", entries_per_task)
    root_by_file = {
        "a/_x": "a",
        "a/.b/k=1/[*] +%20:北": "a",
        "a/c/d/x": "a/c",
        "e/f/x": "e/f",
    }
    root_by_file |= {"a/.draft-1": "a", "a/.placeharvest-draft-1": "a"}
    write_tree(tmp_path, dict.fromkeys([*root_by_file, "ab/x"], ""))
    (tmp_path / "a" / "cycle").symlink_to(tmp_path)
    roots = ["a", "a/", "a/c", "e", "e/f", "A", "a/_x", "", None]
    files_df = listing.scan_files(spark, roots, tmp_path)
    assert_rows(files_df.select("source_file", "root_dir"), root_by_file.items())
    assert_rows(listing.find_missing_roots(roots, files_df), [("A",), ("a/_x",)])


def test_resolves_link_column_by_name_and_numbers_every_record(spark, tmp_path):
    contents = {
        "north/a.csv": 'id,link,note\n1,u1,x\n2,,x\n\n3,"   ",\n4,NA\n5,"u,5","two\nlines"\n6',
        "south/a.csv": '\ufefflink,link\r\n"a""b"c\\"d,x,y\r\n',
        "south/wide": ",".join(["x"] * 99 + ["link\r"] + [""] * 98 + ["u" * 200_000]),
    }
    links_df = LinkFiles.below(
        spark, ["north", "south"], write_tree(tmp_path, contents)
    ).load()
    north_rows = [
        ("north/a.csv", *row)
        for row in enumerate(["u1", None, "   ", "NA", "u,5", None], 1)
    ]
    assert_rows(
        links_df,
        [*north_rows, ("south/a.csv", 1, 'a"bc\\"d'), ("south/wide", 1, "u" * 200_000)],
    )


@pytest.mark.parametrize("reach", [0, 2, blocks.REACH_BYTES])
def test_parsing_is_independent_of_block_size(
    spark, tmp_path, monkeypatch, any_block_size, reach
):
    monkeypatch.setattr(blocks, "REACH_BYTES", reach)
    rng = random.Random(0)
    prefixes = [
        b"link\n",
        b"x,link\r\n",
        b'\xef\xbb\xbf\n"a\n\nb",link\r',
        b"\xef\xbb\xbflink,",
        b"",
    ]
    tokens = [
        b'"',
        b'"',
        b",",
        b",",
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"a",
        "甲".encode(),
    ]
    contents = {
        f"in/{n}": rng.choice(prefixes) + b"".join(rng.choices(tokens, k=n % 40))
        for n in range(300)
    }
    contents |= {f"in/{n}": contents[f"in/{n}"] + b"\xff" for n in range(296, 300)}
    link_files = LinkFiles.below(spark, ["in"], write_tree(tmp_path, contents))
    expected = {path: parse_link_file(content) for path, content in contents.items()}
    assert len({reason for reason, _ in expected.values()}) == 5
    assert_rows(
        link_files.rejected_inputs(),
        [("file", p, reason) for p, (reason, _) in expected.items() if reason],
    )
    assert_rows(
        link_files.load(),
        [(p, *row) for p in expected for row in enumerate(expected[p][1], 1)],
    )


@pytest.mark.parametrize(
    "opening, filler, closing, open_quote, index, links",
    [
        ("", "甲x and so on", "", False, None, []),
        ("", "some,name,", "link", False, 4_000_000, []),
        ('link\n"', 'long ""quote"" ', "", True, 0, []),
        ('note,link\n"', "甲, and so on", '",a\n,b', False, 1, ["a", "b"]),
    ],
    ids=["no line end", "wide header", "open quote", "long field"],
)
def test_reads_huge_csv_line_in_bounded_memory(
    tmp_path, opening, filler, closing, open_quote, index, links
):
    content = f"{opening}{filler * 2_000_000}{closing}"
    block_size = 40_000
    size = (tmp_path / "x").write_bytes(content.encode())
    file_row = dict(
        file="x", location=f"file:{tmp_path}/x", mark=None, n_bytes=size, first_byte=0
    )
    block_rows = (
        file_row | dict(reach=99, start=n, end=min(n + block_size, size))
        for n in range(0, size, block_size)
    )
    columns = "file location mark start from_byte to_byte is_readable is_utf8".split()
    # Trigger Arrow's lazy pandas import now to exclude it from the memory measurement.
    pa.array([""])
    tracemalloc.start()
    summarized_blocks = (
        dict(
            zip(columns, block), summaries=[summary._asdict() for summary in summaries]
        )
        for *block, summaries in csv_files._summarize_blocks([], block_rows)
    )
    segments = list(
        csv_files._split_into_segments([], ["^link$"], block_size, summarized_blocks)
    )
    columns = ["file", "location", *csv_files._RANGE_COLUMNS]
    valid_segments = [
        dict(zip(columns, segment), index=index) for segment in segments if links
    ]
    actual_links = [
        link
        for *_, batch in csv_files._read_column(block_size, valid_segments)
        for link in batch.to_pylist()
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (*segments[0][-4:-2], actual_links) == (
        open_quote,
        index,
        links,
    ) and peak_bytes < size / 4


def test_tolerates_files_changed_after_listing(spark, tmp_path):
    write_tree(tmp_path, {"in/grows": "link\na\n", "in/goes": "link\nb\n"})
    files_df = listing.scan_files(spark, ["in"], tmp_path)
    (tmp_path / "in/grows").write_text('link\na\n"half written')
    (tmp_path / "in/goes").unlink()
    link_files = LinkFiles(files_df)
    assert_rows(link_files.load(), [("in/grows", 1, "a")])
    assert_rows(link_files.rejected_inputs(), [("file", "in/goes", "unreadable")])


def test_non_utf8_file_names_load_without_collisions(spark, tmp_path):
    names = [os.fsdecode(f"in/店/{name}.csv".encode("gbk")) for name in "甲乙"]
    link_files = LinkFiles.below(
        spark, ["in"], write_tree(tmp_path, dict.fromkeys(names, "link\na"))
    )
    escaped_names = [r"in/\xb5\xea/\xbc\xd7.csv", r"in/\xb5\xea/\xd2\xd2.csv"]
    assert_rows(link_files.load(), [(name, 1, "a") for name in escaped_names])


def test_reports_unreadable_folder(spark, tmp_path, monkeypatch):
    # A superuser bypasses file permissions, so mock the PermissionError inside the task.
    def walk_with_locked_folder(*args):
        from unittest.mock import patch

        original_list_folder = filesystem.list_folder

        def list_unless_locked(location):
            if location.endswith("/locked"):
                raise PermissionError(location)
            return original_list_folder(location)

        with patch.object(filesystem, "list_folder", list_unless_locked):
            return list(listing._walk(*args))

    monkeypatch.setattr(listing, "_walk", walk_with_locked_folder)
    write_tree(tmp_path, dict.fromkeys(["in/locked/x", "in/open/x"], "link\na"))
    link_files = LinkFiles.below(spark, ["in"], tmp_path)
    assert_rows(link_files.rejected_inputs(), [("folder", "in/locked", "unreadable")])
    assert_rows(link_files.load(), [("in/open/x", 1, "a")])


def test_atomic_writer_stages_file_outside_target_folder(tmp_path):
    with filesystem.AtomicFileWriter(
        f"file:{tmp_path}/lists/a.csv", f"file:{tmp_path}"
    ) as stream:
        stream.write(b"link")
        assert not any((tmp_path / "lists").iterdir())
    assert [path.name for path in tmp_path.rglob("*")] == ["lists", "a.csv"]


def test_writes_detail_file_as_spreadsheet_compatible_csv(spark, tmp_path):
    records = [
        ("a/x.csv", 9, 'a "b"', "c,d", "e\nf", "g\rh", " i ", "NA"),
        ("a/x.csv", 2, "枫叶照相馆", "东城", "", "", "", "照相、冲印"),
    ]
    lines = [
        HEADER,
        "枫叶照相馆,东城,,,,照相、冲印",
        '"a ""b""","c,d","e\nf","g\rh", i ,NA',
    ]
    expected = b"\xef\xbb\xbf" + "".join(f"{line}\r\n" for line in lines).encode()
    for _ in range(2):
        manifest_df = detail_files.write_details(
            local_table(spark, records, RECORD_SCHEMA), tmp_path
        )
        (output_file,) = (path for path in tmp_path.rglob("*") if path.is_file())
        assert (output_file.name, output_file.read_bytes()) == (
            "detail_x.csv",
            expected,
        )
        expected_manifest_row = (
            "a/x.csv",
            f"file:{output_file}",
            2,
            len(expected),
            hashlib.sha256(expected).hexdigest(),
            zlib.crc32(expected),
        )
        assert_rows(manifest_df.drop("fingerprint", "pieces"), [expected_manifest_row])


def test_multipart_write_preserves_row_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "LINES_PER_PIECE", 16)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 200)
    rng = random.Random(0)
    values = ["", " ", "a,", '"', "\r\n", "\ufeff", "甲"]
    expected = [
        (
            source,
            position,
            *(PLACE_FIELDS if position == 2 else rng.choices(values, k=6)),
        )
        for source, n_records in {"big/x": 900, "../../x": 3, "/x": 1, "x": 1}.items()
        for position in range(1, n_records + 1)
    ]
    records = [
        (source, 3 * position - 50, *fields) for source, position, *fields in expected
    ]
    rng.shuffle(records)
    manifest_df = detail_files.write_details(
        local_table(spark, records, RECORD_SCHEMA), tmp_path
    )
    assert_rows(detail_files.read_details(manifest_df), expected)
    locations = {
        Path(uri.removeprefix("file:"))
        for (uri,) in rows(manifest_df.select("location"))
    }
    assert locations == set(tmp_path.glob("*/detail_x")) and len(locations) == 4


def test_names_too_long_to_prefix_get_distinct_detail_files(spark, tmp_path):
    records = [("店" * 84 + suffix, 1, *"abcdef") for suffix in "12"]
    manifest_df = detail_files.write_details(
        local_table(spark, records, RECORD_SCHEMA), tmp_path
    )
    assert_rows(detail_files.read_details(manifest_df), records)
    assert len(list(tmp_path.glob("*/detail_店*"))) == 2


def test_edge_case_links_round_trip_with_row_numbers(spark, tmp_path):
    links = ["a", " \t", 'b,"c"\r\n', "link", "d"]
    rows_to_write = [(1, row_no, link) for row_no, link in enumerate(links, 1)]
    write_link_files(
        local_table(spark, rows_to_write, "file_no int, row_no int, link string"),
        tmp_path,
    )
    assert_rows(
        LinkFiles.below(spark, [tmp_path]).load().drop("source_file"),
        enumerate(links, 1),
    )


def test_bucket_uris_use_object_store_filesystem(tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(filesystem, "_connect", lambda _scheme, bucket: (store, bucket))
    filesystem.write_bytes("s3a://bucket/a%20b/c.gz", b"content")
    assert (tmp_path / "bucket/a%20b/c.gz").read_bytes() == b"content"
    folders = (
        filesystem.list_folder(f"s3a://bucket{path}")
        for path in ("", "/a%20b", "/missing")
    )
    listings = [[entry[:3] for entry in folder] for folder in folders]
    assert listings == [[("a%20b", True, 0)], [("c.gz", False, 7)], []]
    assert b"".join(filesystem.read_range("s3a://bucket/a%20b/c.gz", 1, 3)) == b"on"


def test_import_skips_headers_and_quarantines_malformed_records(
    spark, tmp_path, any_block_size
):
    header = f"\ufeff{HEADER}"
    content = "\r\n".join(
        [header, ",,,,,", "a,b", header, f'a,"\n{HEADER}\n",c,d,e,type', 'a,"b']
    )
    folder = write_tree(tmp_path / "old", {"detail_a": content, "detail_empty": ""})
    detail_files.import_folder(spark, folder, str(tmp_path))
    valid_rows = [
        ("detail_a", 1, "ok", *[""] * 6),
        ("detail_a", 3, "ok", "a", f"\n{HEADER}\n", *"cde", "type"),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "records")), valid_rows)
    quarantined_rows = [("detail_a", 2, "wrong_width"), ("detail_a", 4, "open_quote")]
    assert_rows(spark.read.parquet(str(tmp_path / "quarantine")), quarantined_rows)


def test_reads_offset_from_last_log_line_only(spark, tmp_path):
    offsets = {
        "1\n": 1,
        "1\n5\n6": 6,
        "6\r\n1\r\n": 1,
        "9\r0\r": 0,
        "1\n2" + "\u3000" * 999: 2,
    }
    malformed_logs = [
        "",
        "\n",
        "1\nx\n",
        "5\n\n",
        "5\n\r",
        "+5",
        "5.0",
        "５",
        "1" * 19,
        "x" + " " * 999 + "5",
    ]
    contents = [*offsets, *malformed_logs]
    logs = {f"done_{number}.log": content for number, content in enumerate(contents)}
    folder = write_tree(
        tmp_path, logs | dict.fromkeys(["done_.log", "Done_a.log", "done_a.log~"], "1")
    )
    expected = [
        (str(n), offsets.get(text, 0), text in offsets)
        for n, text in enumerate(contents)
    ]
    assert_rows(done_logs.read_offsets(done_logs.list_logs(spark, folder)), expected)


def test_counts_attempts_across_entire_log(spark, tmp_path, any_block_size):
    folder = write_tree(tmp_path, {"done_a.log": "1\r\n12\r\n12\r\n012 \nx\n\n345\r1"})
    attempts_df = done_logs.read_attempts(done_logs.list_logs(spark, folder))
    assert_rows(attempts_df, [("a", 1, 2), ("a", 12, 3), ("a", 345, 1)])


@pytest.mark.parametrize(
    "filler, row_no", [("\u3000", b"7"), ("\0", None), ("0", None)]
)
def test_reads_huge_log_line_in_bounded_memory(tmp_path, filler, row_no):
    size = (tmp_path / "x").write_bytes(f"5\n{filler * 8_000_000}7 \r\n".encode())
    block_size = 40_000
    log_row = dict(base_name="x", location=f"file:{tmp_path}/x", n_bytes=size)
    block_rows = (
        log_row | dict(start=n, end=min(n + block_size, size))
        for n in range(0, size, block_size)
    )
    tracemalloc.start()
    lines = [
        line
        for _, chunk in done_logs._read_blocks(block_rows)
        for line in chunk.splitlines()
        if line
    ]
    ((_, last_line),) = done_logs._read_last_lines([log_row])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    stripped = [line.strip() for line in (*lines, last_line)]
    assert [n if n.isdigit() and len(n) <= 18 else None for n in stripped] == [
        b"5",
        row_no,
        row_no,
    ]
    assert peak_bytes < size / 10
