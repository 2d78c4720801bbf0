"""End-to-end scrapes of a fake site: reruns, growing link lists, interruptions and restarts."""

import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from placeharvest import cli
from placeharvest.cluster import local_table
from placeharvest.functions.status import has_page
from placeharvest.operators.extraction import PLACE_XPATHS
from placeharvest.plans import export, progress_logs
from placeharvest.plans.scrape import Scraper, ScrapeState
from placeharvest.schemas import TABLES
from placeharvest.sources import done_logs, filesystem, text_files
from placeharvest.sources.link_files import LinkFiles
from tests.support.frames import (
    Stop,
    assert_rows,
    rows,
    count_scanned_rows,
    stop,
    write_tree,
)
from tests.support.site import (
    make_detail_bytes,
    make_detail_lines,
    read_exported_files,
    make_link_list,
)


@pytest.fixture
def new_scraper(spark, site, tmp_path):
    def build(**options) -> Scraper:
        return Scraper(
            ScrapeState(spark, tmp_path / "state"),
            site.web(),
            tmp_path / "out",
            **options,
        )

    return build


def fail_second_ledger_commit(patch) -> None:
    write_bytes = filesystem.write_bytes

    def fail_on_commit_marker(path: str, content: bytes) -> None:
        (stop if "/ledger/_commits/00000002" in path else write_bytes)(path, content)

    patch.setattr(filesystem, "write_bytes", fail_on_commit_marker)


def test_reruns_are_incremental(new_scraper, site, tmp_path):
    flaky_link = "b?503,503,503,200"
    lists = {
        "in/x": make_link_list("a", flaky_link, "c", "a"),
        "in/y": make_link_list("d"),
        "in/bad": "url\n",
    }
    write_tree(tmp_path, lists | {"in/dead": make_link_list("e?404")})
    scraper = new_scraper()
    assert scraper.scrape_folders(["in", "gone"], tmp_path).n_rows == 6
    assert read_exported_files(tmp_path / "out") == {
        "x": make_detail_bytes(*"aca"),
        "y": make_detail_bytes("d"),
    }
    assert_rows(
        scraper.state.rejected_inputs.read().select("path"), [("gone",), ("in/bad",)]
    )
    assert_rows(
        scraper.state.failed_links.read().select("http_status"), [(503,), (404,)]
    )
    assert site.counts() == dict(a=1, b=3, c=1, d=1, e=3)

    assert new_scraper().scrape_folders(["in"], tmp_path).n_rows == 0
    assert site.counts().total() == 9

    unchanged_file = next(tmp_path.glob("out/*/detail_y"))
    original_mtime = unchanged_file.stat().st_mtime_ns
    write_tree(
        tmp_path,
        {
            "in/x": make_link_list("a", flaky_link, "c", "a", "f"),
            "in/new/z": make_link_list("g"),
        },
    )
    assert new_scraper().scrape_folders(["in"], tmp_path).run_id == 3
    assert site.counts().total() == 11
    assert new_scraper().retry_failed().n_rows == 2
    expected = {
        "x": make_detail_bytes(*"abcaf"),
        "y": make_detail_bytes("d"),
        "z": make_detail_bytes("g"),
    }
    assert read_exported_files(tmp_path / "out") == expected
    assert unchanged_file.stat().st_mtime_ns == original_mtime
    assert_rows(
        scraper.state.failed_links.read().select("source_file", "run_id"),
        [("in/dead", 4)],
    )


def test_empty_run_increments_run_id(new_scraper, tmp_path):
    for names in ([], ["a"]):
        new_scraper().scrape_folders(
            ["in"], write_tree(tmp_path, {"in/x": make_link_list(*names)})
        )
    assert_rows(new_scraper().state.ledger.read().select("run_id"), [(2,)])


def test_appending_row_to_large_state_avoids_full_scan(
    spark, new_scraper, tmp_path, monkeypatch
):
    scraper, n_rows = new_scraper(), 200_100
    scraper.state.ledger.start_from(
        spark.range(1, n_rows + 1).selectExpr(
            "'x' AS source_file", "id AS row_no", "1L AS run_id", "'ok' AS status"
        )
    )
    scraper.publish()
    before = read_exported_files(tmp_path / "out")["x"]
    write_stats = []
    write_files = text_files.write_files

    def count_and_write(lines, *args):
        write_stats.append(
            (lines.filter("text != ''").count(), count_scanned_rows(lines))
        )
        return write_files(lines, *args)

    def make_link_df(row_no, name):
        return local_table(
            spark, [("x", row_no, f"http://s/{name}", None)], TABLES["link_rows"]
        )

    monkeypatch.setattr(text_files, "write_files", count_and_write)
    assert (
        count_scanned_rows(scraper.state.pending(make_link_df(n_rows + 1, "a")))
        < n_rows / 4
    )
    scraper.scrape_links(make_link_df(n_rows + 1, "a"))
    assert write_stats[0][0] == 1 and write_stats[0][1] < n_rows / 4
    after = before + make_detail_lines("a")
    assert read_exported_files(tmp_path / "out") == {"x": after}
    file_stats = scraper.manifest().read().select("n_lines", "n_bytes", "crc32")
    assert_rows(file_stats, [(n_rows + 1, len(after), zlib.crc32(after))])

    next(tmp_path.glob("out/*/detail_x")).write_text("edited by hand")
    scraper.scrape_links(make_link_df(n_rows + 2, "b"))
    assert read_exported_files(tmp_path / "out") == {
        "x": after + make_detail_lines("b")
    }


def test_resume_finds_log_and_detail_files_with_overlong_names(spark, site, tmp_path):
    name = "店" * 85
    folders = (tmp_path / "logs", tmp_path / "out")
    for run_no, links in enumerate(["a", "ab"]):
        write_tree(tmp_path, {f"in/{name}": make_link_list(*links)})
        state = ScrapeState(spark, tmp_path / f"state{run_no}")
        progress_logs.LogResumer(state, site.web(), *folders).resume(["in"], tmp_path)
    assert site.counts() == dict(a=1, b=1)
    reconciled = progress_logs.reconcile(
        LinkFiles.below(spark, ["in"], tmp_path), *folders
    )
    assert_rows(reconciled, [(name, 1, 2, 2, 0, 2, 0)])


def test_interruptions_do_not_lose_or_duplicate_rows(
    new_scraper, site, tmp_path, monkeypatch
):
    names = [f"p{n}" for n in range(24)]
    write_tree(tmp_path, {"in/x": make_link_list(*names)})
    with monkeypatch.context() as patch, pytest.raises(Stop):
        fail_second_ledger_commit(patch)
        new_scraper(rows_per_commit=8).scrape_folders(["in"], tmp_path)
    committed = [
        name for (name,) in rows(new_scraper().state.ledger.read().select("poi.name"))
    ]
    assert 0 < len(committed) < site.counts().total() < len(names)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(export, "write_details", stop)
        new_scraper().scrape_folders(["in"], tmp_path)
    assert {site.counts()[name] for name in committed} == {1}

    assert new_scraper().scrape_folders(["in"], tmp_path).n_rows == 0
    assert read_exported_files(tmp_path / "out") == {"x": make_detail_bytes(*names)}


def test_rejects_output_folder_owned_by_another_state(
    spark, new_scraper, site, tmp_path
):
    new_scraper().scrape_folders(
        ["in"], write_tree(tmp_path, {"in/x": make_link_list("a")})
    )
    with pytest.raises(ValueError, match="another state"):
        Scraper(ScrapeState(spark, tmp_path / "other"), site.web(), tmp_path / "out")


def test_rejects_invalid_xpath_before_any_request(new_scraper):
    with pytest.raises(ValueError, match="street"):
        new_scraper(paths=PLACE_XPATHS | {"street": "//li["})


def test_log_resume_appends_exactly_once_despite_interruptions(
    spark, site, tmp_path, monkeypatch
):
    # The truncated lines simulate partial writes from a killed process.
    files = {
        "in/1/x": make_link_list("done", "a", "b?404", "c"),
        "in/2/x": make_link_list("shared", "d"),
        "in/y": make_link_list("e"),
        "in/z": make_link_list("f", "g", "h"),
        "logs/done_x.log": "1\n1",
        "logs/done_y.log": "1\nx\n",
        "out/detail_x": "old,torn",
        "out/detail_y": 'old,"torn',
        "out/detail_z": "",
    }
    write_tree(tmp_path, files)
    monkeypatch.setattr(type(site.web()), "rows_per_commit", 4)

    def resume():
        state = ScrapeState(spark, tmp_path / "state")
        resumer = progress_logs.LogResumer(
            state, site.web(), tmp_path / "logs", tmp_path / "out"
        )
        return resumer.resume(["in"], tmp_path)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        fail_second_ledger_commit(patch)
        resume()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(done_logs, "append_attempts", stop)
        resume()
    n_requests = site.counts().total()
    assert (resume().n_rows, site.counts().total()) == (0, n_requests)
    assert set(site.counts()) == set("abcdefgh")
    assert read_exported_files(tmp_path / "out") == {
        "x": b"old,torn\r\n" + make_detail_lines(*"acd"),
        "y": b'old,"torn"\r\n' + make_detail_lines("e"),
        "z": make_detail_bytes(*"fgh"),
    }
    assert (tmp_path / "logs/done_x.log").read_text().split() == list("1123334")


def test_migration_is_idempotent_and_migrated_rows_are_skipped(
    spark, new_scraper, site, tmp_path
):
    write_tree(
        tmp_path, {"in/x": make_link_list("a", "b", "c"), "logs/done_x.log": "2\n2\n"}
    )
    scraper = new_scraper()
    link_files = LinkFiles.below(spark, ["in"], tmp_path)
    for _ in range(2):
        migrated = progress_logs.migrate_logs(
            scraper.state, link_files, tmp_path / "logs"
        )
        assert_rows(
            migrated.drop("link"), [("in/x", 1, 0, False), ("in/x", 2, 2, False)]
        )
    scraper.scrape_folders(["in"], tmp_path)
    assert site.counts() == {"c": 1}
    assert (tmp_path / "logs/done_x.log").read_text() == "2\n2\n"


def test_cli_scrapes_recorded_responses(spark, data_root, tmp_path, capsys):
    responses = str(data_root / "sf0.001" / "http_responses.parquet")
    availability = (
        spark.read.parquet(responses)
        .groupBy("url")
        .agg(F.every(has_page()).alias("ok"))
    )
    url = availability.filter("ok").first().url
    folder = write_tree(tmp_path / "in", {"x": f"link\n{url}\nunknown\n"})
    state_args = ["--state-dir", str(tmp_path / "state")]
    out_args = ["--out-dir", str(tmp_path / "out")]
    selectors = str(tmp_path / "selectors")
    local_table(
        spark, [(1, "type", 1, "/html/@lang")], TABLES["field_selectors"]
    ).write.parquet(selectors)
    options = [
        "--replay",
        responses,
        "--selectors",
        selectors,
        "--rows-per-commit",
        "1",
    ]
    cli.main(["scrape", folder, *state_args, *out_args, *options])
    cli.main(["compact", *state_args])
    summary, *superseded = capsys.readouterr().out.splitlines()
    assert summary == "run 1: 1 rows ok, 1 failed"
    assert [Path(commit.removeprefix("file:")).is_dir() for commit in superseded] == [
        True,
        True,
    ]
    assert read_exported_files(tmp_path / "out")["x"].endswith(b",zh-CN\r\n")

    summary_path = str(tmp_path / "summary")
    cli.main(
        [
            "query",
            "run_summary",
            "--data-dir",
            str(data_root / "sf0.001"),
            "--save",
            summary_path,
        ]
    )
    assert not spark.read.parquet(summary_path).isEmpty()
