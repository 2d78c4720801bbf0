"""Command-line interface. Run ``python -m placeharvest --help`` for usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from placeharvest import cluster, session
from placeharvest.functions.status import FAILED, OK
from placeharvest.operators.extraction import PLACE_XPATHS
from placeharvest.operators.selectors import build_field_map, judge_selectors
from placeharvest.plans.annotate import annotate_lists
from placeharvest.plans.progress_logs import LogResumer, migrate_logs
from placeharvest.plans.realign import realign
from placeharvest.plans.scrape import Run, Scraper, ScrapeState
from placeharvest.queries import ledger, links, pages, places, scrape, web
from placeharvest.schemas import HTTP_RESPONSES_SCHEMA, TABLES
from placeharvest.sources.link_files import LinkFiles
from placeharvest.sources.live_web import LiveWeb
from placeharvest.sources.pages import PageTable
from placeharvest.sources.recorded_web import RecordedWeb
from placeharvest.sources.web import Web
from placeharvest.streaming.scrape import StreamingScraper


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("placeharvest").config(
        map=session.SPARK_CONF
    )
    args.command(SparkSession.getActiveSession() or builder.getOrCreate(), args)


def _scrape(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scrape the link lists under the root directories, or resume the previous run."""
    _print_run_summary(_scraper(spark, args).scrape_folders(args.roots, args.base_dir))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scrape link lists incrementally as they arrive, skipping completed ones."""
    streaming_scraper = StreamingScraper(
        _scraper(spark, args), args.roots, args.base_dir
    )
    if args.every:
        streaming_scraper.start(f"{args.every:f} seconds").awaitTermination()
    else:
        streaming_scraper.catch_up()


def _retry_failed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry failed rows up to three more times."""
    _print_run_summary(_scraper(spark, args).retry_failed())


def _resume_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume from text progress logs, appending to the existing logs and detail files."""
    state = ScrapeState(spark, args.state_dir)
    dirs = (args.log_dir, args.out_dir)
    resumer = LogResumer(state, _web(spark, args), *dirs, args.rows_per_commit)
    _print_run_summary(resumer.resume(args.roots, args.base_dir))


def _migrate_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate text progress logs so that later scrapes skip the completed rows."""
    link_files = LinkFiles.below(spark, args.roots, args.base_dir)
    migrated = migrate_logs(
        ScrapeState(spark, args.state_dir), link_files, args.log_dir
    )
    print(f"{migrated.count()} rows are marked as done")


def _annotate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the link lists, annotating each row with its outcome and scraped record."""
    link_files = LinkFiles.below(spark, args.roots, args.base_dir)
    entries = ScrapeState(spark, args.state_dir).ledger.read()
    print(
        f"{annotate_lists(link_files, entries, args.copy_dir).count()} lists were copied"
    )


def _realign(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remap outcomes to the current row positions of their links in edited lists."""
    link_rows = LinkFiles.below(spark, args.roots, args.base_dir).load()
    changes = realign(ScrapeState(spark, args.state_dir), link_rows, args.out_dir)
    for action, n_rows in sorted(changes.groupBy("action").count().collect()):
        print(f"{n_rows} rows {action}")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the ledger to one entry per row and list its unused directories."""
    scrape_ledger = ScrapeState(spark, args.state_dir).ledger
    scrape_ledger.compact()
    print(*scrape_ledger.unused_folders(), sep="\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    result = _discover_queries()[args.name](spark, args.data_dir)
    if args.save:
        cluster.write_table(result, args.save)
    else:
        result.show(truncate=60)


def _discover_queries() -> dict[str, Callable]:
    return {
        name: function
        for module in (ledger, links, pages, places, scrape, web)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _scraper(spark: SparkSession, args: argparse.Namespace) -> Scraper:
    xpaths = dict(PLACE_XPATHS)
    if args.selectors:
        selectors = cluster.read_parquet(
            spark, TABLES["field_selectors"], args.selectors
        )
        xpaths |= build_field_map(judge_selectors(selectors))
    state = ScrapeState(spark, args.state_dir)
    return Scraper(state, _web(spark, args), args.out_dir, args.rows_per_commit, xpaths)


def _web(spark: SparkSession, args: argparse.Namespace) -> Web:
    if args.replay:
        responses = cluster.read_parquet(spark, HTTP_RESPONSES_SCHEMA, args.replay)
        return RecordedWeb(
            responses, args.page_table and PageTable(spark, args.page_table)
        )
    return LiveWeb(
        max_in_flight=args.max_in_flight,
        max_per_host=args.max_per_host,
        requests_per_task=args.requests_per_task,
        links_per_flush=args.links_per_flush,
        timeout=args.timeout,
        record_to=args.record,
    )


def _print_run_summary(run: Run) -> None:
    counts = dict(run.entries.groupBy("status").count().collect())
    summary = (
        f"run {run.run_id}: {counts.get(OK, 0)} rows ok, {counts.get(FAILED, 0)} failed"
    )
    print(summary if run.n_rows else "no row was pending")


def _build_parser() -> argparse.ArgumentParser:
    state, lists, logs, fetch, fields, query = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    state.add_argument("--state-dir", required=True, help="folder of the ledger")
    lists.add_argument("roots", nargs="+", help="folders of link lists")
    lists.add_argument("--base-dir", help="folder that the roots are relative to")
    logs.add_argument("--log-dir", required=True, help="folder of done_*.log files")
    fetch.add_argument("--out-dir", required=True, help="folder of the detail files")
    fetch.add_argument(
        "--replay", help="Parquet table of responses to use in place of the web"
    )
    fetch.add_argument(
        "--page-table", help="folder that keeps the replayed pages bucketed by id"
    )
    fetch.add_argument(
        "--record", help="Parquet folder to append every live exchange to"
    )
    fetch.add_argument(
        "--max-in-flight", type=int, default=LiveWeb.max_in_flight, help="requests"
    )
    fetch.add_argument(
        "--max-per-host", type=int, help="requests in flight to any one host"
    )
    fetch.add_argument(
        "--requests-per-task", type=int, default=1, help="in flight on one core"
    )
    fetch.add_argument(
        "--timeout", type=float, default=LiveWeb.timeout, help="seconds an attempt"
    )
    fetch.add_argument(
        "--rows-per-commit", type=int, help="rows between two commits of the ledger"
    )
    fetch.add_argument("--links-per-flush", type=int, default=LiveWeb.links_per_flush)
    fields.add_argument(
        "--selectors", help="Parquet table of selectors for some or all fields"
    )
    query.add_argument(
        "name", choices=sorted(_discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--data-dir", required=True, help="folder of the input tables")
    query.add_argument("--save", help="new folder for the result as Parquet")

    parser = argparse.ArgumentParser(prog="placeharvest")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    add_command("scrape", _scrape, lists, state, fetch, fields)
    watch_parser = add_command("watch", _watch, lists, state, fetch, fields)
    watch_parser.add_argument(
        "--every", type=float, help="seconds between looks; by default, one look"
    )
    add_command("retry-failed", _retry_failed, state, fetch, fields)
    add_command("resume-logs", _resume_logs, lists, state, logs, fetch)
    add_command("migrate-logs", _migrate_logs, lists, state, logs)
    annotate_parser = add_command("annotate", _annotate, lists, state)
    annotate_parser.add_argument(
        "--copy-dir", required=True, help="folder for the copies"
    )
    realign_parser = add_command("realign", _realign, lists, state)
    realign_parser.add_argument(
        "--out-dir", required=True, help="folder of the detail files"
    )
    add_command("compact", _compact, state)
    add_command("query", _query, query)
    return parser
