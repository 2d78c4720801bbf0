"""The scrape pipeline: pending link rows -> pages -> place records -> ledger -> detail files."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.operators.extraction import PLACE_XPATHS
from placeharvest.operators.fetching import fetch_places, split_into_batches
from placeharvest.operators.ledger import failed_links
from placeharvest.operators.links import (
    BUCKET_KEY,
    done_bitmaps,
    with_bucket,
    with_done_flag,
    valid_links,
)
from placeharvest.operators.selectors import FieldMap, validate_xpaths
from placeharvest.plans.export import DetailExport
from placeharvest.schemas import PLACE_FIELDS, ROW_KEY
from placeharvest.sources import filesystem
from placeharvest.sources.detail_files import read_details
from placeharvest.sources.ledger import LEDGER_ENTRY_SCHEMA, ROW_BLOCK_KEYS, Ledger
from placeharvest.sources.link_files import REJECTED_SCHEMA, get_rejected_folders
from placeharvest.sources.list_offsets import ListOffsets
from placeharvest.sources.listing import list_tree
from placeharvest.sources.store import KeyedTable, Table
from placeharvest.sources.web import Web

_ROW_SCHEMA = "source_file string, row_no bigint, link string"
_FAILED_SCHEMA = (
    f"{_ROW_SCHEMA}, run_id bigint, http_status int, attempts int, error string"
)
_MIGRATED_SCHEMA = f"{_ROW_SCHEMA}, logged_attempts bigint, shared_log boolean"
_BITMAP_SCHEMA = "source_file string, bucket bigint, bitmap binary"


class ScrapeState:
    """The tables in a state folder, which hold everything needed to resume a scrape."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, state_dir)
        table_path = partial(filesystem.join, self.location)
        self.ledger = Ledger(spark, table_path("ledger"))
        self.migrated_rows = Table(
            spark, table_path("migrated_rows"), _MIGRATED_SCHEMA, ROW_BLOCK_KEYS
        )
        self.failed_links = KeyedTable(
            spark, table_path("failed_links"), _FAILED_SCHEMA, ROW_KEY, ROW_BLOCK_KEYS
        )
        self.rejected_inputs = KeyedTable(
            spark, table_path("rejected_inputs"), REJECTED_SCHEMA, ["kind", "path"]
        )
        self.list_offsets = ListOffsets(spark, table_path("list_offsets"))
        self.done_rows = KeyedTable(
            spark, table_path("done_rows"), _BITMAP_SCHEMA, BUCKET_KEY, BUCKET_KEY
        )
        self.orphans = Table(spark, table_path("orphans"), LEDGER_ENTRY_SCHEMA)

    def pending(self, links: DataFrame) -> DataFrame:
        """Return the rows not marked as done by the ledger or a migrated progress log.

        Rows are checked against one stored bitmap per bucket rather than the ledger itself.
        """
        if not (self.ledger.version() or self.migrated_rows.version()):
            return links
        self._refresh_done_rows()
        bitmaps = self.done_rows.lookup(with_bucket(links))
        if self.migrated_rows.version():
            bitmaps = done_bitmaps(self.migrated_rows.read_near(links), bitmaps)
        return with_done_flag(links, bitmaps).filter("NOT is_done").drop("is_done")

    def refresh_failed_links(self) -> None:
        def apply_changes(new_entries: DataFrame, version: int) -> None:
            self.failed_links.revise(new_entries, failed_links(new_entries), version)

        self._follow_ledger(self.failed_links, failed_links, apply_changes)

    def _refresh_done_rows(self) -> None:
        def apply_changes(new_entries: DataFrame, version: int) -> None:
            existing_bitmaps = self.done_rows.lookup(with_bucket(new_entries))
            self.done_rows.upsert(done_bitmaps(new_entries, existing_bitmaps), version)

        self._follow_ledger(self.done_rows, done_bitmaps, apply_changes)

    def _follow_ledger(
        self, table: Table, recompute: Callable, apply_changes: Callable
    ) -> None:
        """Apply new ledger entries to ``table``, or fully recompute it if rows have lost entries."""
        table_version = table.version()
        ledger_version = self.ledger.version()
        if table_version >= ledger_version:
            return
        if table_version and table_version >= self.ledger.vacated.version():
            apply_changes(self.ledger.read(after_version=table_version), ledger_version)
        else:
            table.replace(recompute(self.ledger.read()), ledger_version)


@dataclass(frozen=True)
class Run:
    """The ``n_rows`` ledger ``entries`` added by a run, read from the stored ledger."""

    run_id: int
    n_rows: int
    entries: DataFrame


class Scraper:
    """Fetches pending links and keeps the detail files in ``out_dir`` up to date.

    Outcomes are committed in batches of ``rows_per_commit`` (default: ``web.rows_per_commit``).
    A run may be interrupted at any point. The next run recovers the requests in its journal and
    completes any partial export. Nothing is exported if ``out_dir`` is omitted.

    ``paths`` maps the six fields to XPaths. An invalid XPath is rejected before any request.
    """

    def __init__(
        self,
        state: ScrapeState,
        web: Web,
        out_dir: str | None = None,
        rows_per_commit: int | None = None,
        paths: FieldMap = PLACE_XPATHS,
    ):
        self.state = state
        self._spark = state.spark
        self.web = web
        self._rows_per_commit = rows_per_commit or web.rows_per_commit
        self._export = DetailExport(state.ledger, out_dir) if out_dir else None
        self._paths = validate_xpaths(
            self._spark, {name: paths.get(name) for name in PLACE_FIELDS}
        )

    def scrape_folders(
        self, roots: Iterable[str | None], base_dir: str | None = None
    ) -> Run:
        """Scrape the link lists under ``roots``, picking up new files and appended rows."""
        roots = list(roots)
        replace_rejected = self.state.rejected_inputs.replace
        with cluster.scratch_space(self._spark):
            listing = list_tree(self._spark, roots, base_dir)
            rejected_folders = get_rejected_folders(listing, roots)
            return self.scrape_files(
                listing.files,
                lambda files: replace_rejected(files.union(rejected_folders)),
            )

    def scrape_files(
        self, files: DataFrame, report_rejected: Callable[[DataFrame], object]
    ) -> Run:
        """Scrape new rows from a stored listing of link lists, after reporting the rejected files.

        Unchanged lists are not opened, and appended lists are parsed from their last offset.
        """
        ledger = self.state.ledger
        offsets = self.state.list_offsets
        run_concurrently = partial(cluster.side_by_side, self._spark)
        with cluster.scratch_space(self._spark):
            unread, rejected = offsets.changes(files)
            if not unread:
                run_concurrently(partial(report_rejected, rejected), self.publish)
                return Run(ledger.begin_run(), 0, ledger.read().limit(0))
            rejected = rejected.union(unread.rejected_inputs())
            link_rows, *_ = run_concurrently(
                unread.load, partial(report_rejected, rejected), self.web.prepare
            )
            run = self.attempt_pending(link_rows)
            run_concurrently(partial(offsets.advance, unread), self.publish)
            return run

    def scrape_links(self, link_rows: DataFrame) -> Run:
        """Scrape a table of ``source_file``, ``row_no`` and ``link``, skipping earlier failures."""
        run = self.attempt_pending(link_rows)
        self.publish()
        return run

    def retry_failed(self) -> Run:
        """Retry every row whose latest outcome is a failure, with a fresh retry budget."""
        run = self._attempt(
            failed_links(self.state.ledger.read()).select(*ROW_KEY, "link")
        )
        self.publish()
        return run

    def attempt_pending(self, link_rows: DataFrame) -> Run:
        """Fetch pending rows and commit their outcomes to the ledger without publishing."""
        optional_cols = [name for name in link_rows.columns if name == "listed_at"]
        return self._attempt(self.state.pending(valid_links(link_rows, *optional_cols)))

    def publish(self) -> None:
        """Update the failed links and the detail files to the ledger's version."""
        export_tasks = [self._export.refresh] if self._export else []
        cluster.side_by_side(
            self._spark, self.state.refresh_failed_links, *export_tasks
        )

    def manifest(self) -> KeyedTable:
        """Return the location, size and checksum of each source's detail file."""
        if not self._export:
            raise ValueError("this scraper has no output folder")
        return self._export.manifest

    def exported_records(self) -> DataFrame:
        """Read the records currently in the detail files."""
        return read_details(self.manifest().read())

    def _attempt(self, rows: DataFrame) -> Run:
        ledger = self.state.ledger
        run_id = ledger.begin_run()
        start_version = ledger.version()
        with cluster.scratch_space(self._spark):
            rows = cluster.stash(rows)
            n_rows = rows.count()
            for batch, journal in split_into_batches(
                rows, n_rows, self._rows_per_commit, ROW_KEY, ledger
            ):
                with cluster.scratch_space(self._spark):
                    ledger.record(
                        fetch_places(batch, self.web, self._paths, journal), run_id
                    )
        entries = ledger.read(after_version=start_version).filter(
            F.col("run_id") == run_id
        )
        return Run(run_id, n_rows, entries)
