"""Fetch and scrape queued link rows, replaying recorded HTTP responses instead of the live web."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.places import flatten_place
from placeharvest.operators import fetching
from placeharvest.operators.ledger import failed_links
from placeharvest.operators.links import count_rows_per_link
from placeharvest.operators.selectors import build_field_map, usable_selectors
from placeharvest.plans import fetch
from placeharvest.plans.backfill import backfill_nameless
from placeharvest.plans.crawl import Crawler
from placeharvest.plans.realign import realign
from placeharvest.plans.scrape import Scraper, ScrapeState
from placeharvest.queries.links import valid_links
from placeharvest.schemas import ROW_KEY
from placeharvest.sources import filesystem
from placeharvest.sources.detail_files import read_details
from placeharvest.sources.pages import ScannedPages
from placeharvest.sources.recorded_web import load_recorded_web
from placeharvest.sources.tables import read_table

OUTCOME_COLUMNS = ("status", "http_status", "attempts")


def fetch_with_retry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch every link row, store the outcomes and fetched pages, and return the outcomes."""
    link_rows = valid_links(spark, data_dir)
    web = load_recorded_web(spark, data_dir)
    outcomes = fetch.fetch_and_store(
        link_rows, web, cluster.resolve_output_folder(spark, out_dir)
    ).outcomes
    return outcomes.drop("final_url")


def fetch_place_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch each distinct link once, store its nested record, and return it flattened."""
    links = cluster.checkpoint(count_rows_per_link(valid_links(spark, data_dir)))
    places = fetching.fetch_places(links, load_recorded_web(spark, data_dir))
    stored = cluster.write_table(places, cluster.resolve_output_folder(spark, out_dir))
    return stored.select(
        "link", "n_rows", *OUTCOME_COLUMNS, "final_url", *flatten_place()
    )


def retry_until_settled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retry until no more failures are recovered, and return each distinct link's outcome."""
    links = valid_links(spark, data_dir)
    web = load_recorded_web(spark, data_dir)
    return fetch.retry_until_converged(
        links, web, cluster.resolve_output_folder(spark, out_dir)
    )


def lookup_stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link row's latest stored page, or a cache miss, without making requests."""
    return fetching.lookup_pages(
        valid_links(spark, data_dir), _read_stored_pages(spark, data_dir)
    )


def scrape_stored_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the detail files from stored pages, and return their records."""
    link_rows = valid_links(spark, data_dir)
    pages = _read_stored_pages(spark, data_dir)
    manifest = fetch.rebuild_details(
        link_rows, pages, cluster.resolve_output_folder(spark, out_dir)
    )
    return read_details(manifest)


def scrape_resume_from_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape the rows that have no ledger entry, and return the new entries."""
    scraper = _build_resumed_scraper(spark, data_dir, out_dir)
    run = scraper.scrape_links(read_table(spark, data_dir, "link_rows"))
    return run.entries.select(
        *ROW_KEY, "link", "run_id", *OUTCOME_COLUMNS, *flatten_place()
    )


def scrape_retry_failed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retry the failed rows, and return their new entries with the previous HTTP status."""
    scraper = _build_resumed_scraper(spark, data_dir, out_dir)
    previous_failures = failed_links(scraper.state.ledger.read()).select(
        *ROW_KEY, F.col("http_status").alias("previous_http_status")
    )
    retried = scraper.retry_failed().entries.join(previous_failures, list(ROW_KEY))
    return retried.select(
        *ROW_KEY,
        "link",
        "run_id",
        "previous_http_status",
        *OUTCOME_COLUMNS,
        *flatten_place()
    )


def backfill_nameless_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill nameless records from stored pages using current selectors, and update exports."""
    scraper = _build_resumed_scraper(spark, data_dir, out_dir)
    xpaths = build_field_map(
        usable_selectors(read_table(spark, data_dir, "field_selectors"))
    )
    backfilled = backfill_nameless(
        scraper.state.ledger, _read_stored_pages(spark, data_dir), xpaths
    )
    scraper.publish()
    return backfilled


def crawl_listed_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Crawl breadth-first from the listed links, scraping every reachable page on their hosts."""
    web = load_recorded_web(spark, data_dir, in_batches=True)
    crawler = Crawler(spark, cluster.resolve_output_folder(spark, out_dir), web)
    visits = crawler.crawl(valid_links(spark, data_dir))
    return visits.select(
        F.col("link").alias("url"),
        "round",
        "found_on",
        *OUTCOME_COLUMNS,
        *flatten_place()
    )


def realign_edited_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remap ledger outcomes to the rows that now contain their links, and report the changes."""
    state, detail_dir = _build_resumed_state(spark, data_dir, out_dir)
    return realign(state, read_table(spark, data_dir, "link_rows"), detail_dir)


def _read_stored_pages(spark: SparkSession, data_dir: str) -> ScannedPages:
    return ScannedPages(read_table(spark, data_dir, "http_responses"))


def _build_resumed_scraper(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Scraper:
    state, detail_dir = _build_resumed_state(spark, data_dir, out_dir)
    return Scraper(state, load_recorded_web(spark, data_dir), detail_dir)


def _build_resumed_state(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[ScrapeState, str]:
    """Seed the state in ``out_dir`` from the input ledger; return it and the ``details`` path."""
    folder = cluster.resolve_output_folder(spark, out_dir)
    state = ScrapeState(spark, filesystem.join(folder, "state"))
    state.ledger.start_from(read_table(spark, data_dir, "run_ledger"))
    return state, filesystem.join(folder, "details")
