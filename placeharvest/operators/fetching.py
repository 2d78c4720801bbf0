"""Enrich link rows with fetch outcomes, pages and place records."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.status import NOT_FOUND, HTTP_OK
from placeharvest.operators.extraction import PLACE_XPATHS, responses_to_places
from placeharvest.operators.ordering import with_position
from placeharvest.operators.selectors import FieldMap
from placeharvest.operators.skew import max_row_per_key, skew_join
from placeharvest.schemas import VISIT_ORDER
from placeharvest.sources import filesystem
from placeharvest.sources.journal import Journal
from placeharvest.sources.pages import Pages
from placeharvest.sources.store import Table
from placeharvest.sources.web import Web


def fetch_places(
    link_rows: DataFrame,
    web: Web,
    paths: FieldMap = PLACE_XPATHS,
    journal: Journal | None = None,
) -> DataFrame:
    """Fetch each row's ``link`` and add the outcome and, on success, the ``poi`` record.

    Each distinct link is requested once, and each page is parsed once even if several links
    resolve to it.
    """
    outcomes, responses = web.fetch(link_rows, journal=journal)
    places = responses_to_places(responses, paths=paths)
    return with_outcomes(
        link_rows, skew_join(outcomes, places, ["response_id"], "left")
    )


def split_into_batches(
    link_rows: DataFrame,
    n_rows: int,
    batch_size: int | None,
    key: Sequence[str],
    results: Table,
) -> Iterator[tuple[DataFrame, Journal]]:
    """Split materialized rows into batches, each with the journal for its commit to ``results``.

    Rows whose links were already fetched by an interrupted run come first, as a separate batch.
    """
    journal_dir = filesystem.join(results.location, "_journal")
    recovered = Journal(journal_dir, results.version()).recovered(
        link_rows.sparkSession, "link string"
    )
    recovered_batches: Iterable[DataFrame] = ()
    if recovered is not None:
        fetched = cluster.stash(link_rows.join(recovered, "link", "left_semi"))
        n_fetched = fetched.count()
        recovered_batches = _split_by_link_hash(fetched, n_fetched, None, key)
        link_rows = cluster.stash(link_rows.join(recovered, "link", "left_anti"))
        n_rows = n_rows - n_fetched
    for batch in chain(
        recovered_batches, _split_by_link_hash(link_rows, n_rows, batch_size, key)
    ):
        journal = Journal(journal_dir, results.version())
        yield batch, journal
        journal.discard()


def with_outcomes(link_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    outcome_columns = [name for name in outcomes.columns if name != "link"]
    return skew_join(link_rows, outcomes, ["link"]).select(
        *link_rows.columns, *outcome_columns
    )


def lookup_pages(link_rows: DataFrame, pages: Pages) -> DataFrame:
    """Add the latest stored page for each row's ``link``, or ``http_status`` 404 if it has none."""
    joined = skew_join(link_rows, _get_latest_pages(pages, "n_bytes"), ["link"], "left")
    http_status = F.when(F.col("response_id").isNull(), NOT_FOUND).otherwise(HTTP_OK)
    return joined.select(
        *link_rows.columns,
        http_status.alias("http_status"),
        "response_id",
        "fetched_at",
        "n_bytes"
    )


def lookup_stored_places(
    link_rows: DataFrame, pages: Pages, paths: FieldMap = PLACE_XPATHS
) -> DataFrame:
    """Add ``response_id`` and ``poi`` from the latest stored page for each row's ``link``, if any.

    Pages are selected using metadata columns, and only the selected pages are parsed.
    """
    latest_pages = _get_latest_pages(pages).drop("fetched_at")
    selected_pages = cluster.stash(
        latest_pages.join(link_rows.select("link").distinct(), "link", "left_semi")
    )
    places = responses_to_places(pages.pick(selected_pages), paths=paths)
    return skew_join(
        link_rows, selected_pages.join(places, "response_id"), ["link"], "left"
    )


def _get_latest_pages(pages: Pages, *columns: str) -> DataFrame:
    visits = pages.read().select(F.col("url").alias("link"), *VISIT_ORDER, *columns)
    return max_row_per_key(visits, ["link"], VISIT_ORDER)


def _split_by_link_hash(
    link_rows: DataFrame, n_rows: int, batch_size: int | None, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Batch rows in link hash order, which keeps identical links together and mixes hosts."""
    if batch_size and n_rows > batch_size:
        hashed = link_rows.withColumn("hash", F.xxhash64("link"))
        # Rows are stored sorted by position, so each batch scans only its own range.
        numbered = cluster.stash(with_position(hashed, [], ["hash", *key]))
        for start in range(1, n_rows + 1, batch_size):
            in_batch = F.col("position").between(start, start + batch_size - 1)
            yield numbered.filter(in_batch).select(*link_rows.columns)
    elif n_rows:
        yield link_rows
