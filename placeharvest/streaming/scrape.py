"""Scrape continuously from a queue of link rows or from folders of incoming link lists.

The ledger is the source of truth for completed work. Duplicate rows and replayed batches therefore
send no requests, however late they arrive, and the streams themselves are stateless.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placeharvest.plans.scrape import Scraper
from placeharvest.sources import filesystem
from placeharvest.sources.link_files import get_rejected_folders
from placeharvest.sources.listing import build_listing, list_tree
from placeharvest.sources.tree_stream import read_tree
from placeharvest.streaming import micro_batches


def scrape_queue(
    scraper: Scraper, link_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Scrape a stream of link rows into the ledger. Call ``scraper.publish()`` to export them."""

    def scrape_batch(batch: DataFrame, _version: int) -> None:
        scraper.attempt_pending(batch)

    location = filesystem.join(scraper.state.location, "queue")
    return micro_batches.start(link_rows, scrape_batch, location, every)


class StreamingScraper:
    """Incrementally scrapes new or appended link lists without re-reading processed data.

    The stream emits files whose size or modification time has changed. Each file's resume offset is
    stored in the scraper's state, so batch runs can alternate with this stream.
    """

    def __init__(
        self, scraper: Scraper, roots: Iterable[str | None], base_dir: str | None = None
    ):
        self._scraper = scraper
        self._tree = (scraper.state.spark, list(roots), base_dir)

    def catch_up(self) -> None:
        """Scrape all currently available input."""
        needs_replay = micro_batches.has_uncommitted_batch(self._location())
        for _ in range(1 + needs_replay):
            query = self.start()
            try:
                self._scraper.web.prepare()
            finally:
                query.awaitTermination()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start polling with ``every`` as the trigger interval.

        Without an interval, replay the uncommitted batch if there is one, or else run one new batch.
        """
        return micro_batches.start(
            read_tree(*self._tree), self._scrape, self._location(), every
        )

    def _location(self) -> str:
        return filesystem.join(self._scraper.state.location, "file_tree")

    def _scrape(self, entries: DataFrame, _version: int) -> None:
        is_tracked = entries.filter("kind = 'unvisited'").isEmpty()
        listing = build_listing(entries) if is_tracked else list_tree(*self._tree)

        def record_rejected_inputs(rejected_files: DataFrame) -> None:
            listed_files = listing.files.selectExpr("'file' kind", "source_file path")
            rejected_inputs = rejected_files.union(get_rejected_folders(listing))
            self._scraper.state.rejected_inputs.revise(listed_files, rejected_inputs)

        self._scraper.scrape_files(listing.files, record_rejected_inputs)
