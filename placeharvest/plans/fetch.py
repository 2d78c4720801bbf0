"""Jobs that fetch pages for a table of links and store the results without a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.places import flatten_place
from placeharvest.functions.status import is_ok
from placeharvest.operators.extraction import PLACE_XPATHS
from placeharvest.operators.fetching import lookup_stored_places, with_outcomes
from placeharvest.operators.selectors import FieldMap
from placeharvest.schemas import ROW_KEY
from placeharvest.sources import filesystem
from placeharvest.sources.detail_files import write_details
from placeharvest.sources.pages import Pages, PageTable
from placeharvest.sources.store import KeyedTable, Table
from placeharvest.sources.web import MAX_ATTEMPTS, FetchResult, Web

_OUTCOME_SCHEMA = (
    "link string, status string, rounds int, attempts int, http_status int"
)
_MISSING_PAGE_SCHEMA = "source_file string, row_no bigint, link string"


def fetch_and_store(link_rows: DataFrame, web: Web, out_dir: str) -> FetchResult:
    """Fetch links and write the ``outcomes`` table (one row per link row) and the ``pages`` table."""
    spark = link_rows.sparkSession
    out_dir = filesystem.qualify_path(spark, out_dir)
    pages = PageTable(spark, filesystem.join(out_dir, "pages"))
    with cluster.scratch_space(spark):
        outcomes, responses = web.fetch(link_rows)
        pages.add(responses, outcomes.filter(is_ok()))
        location = filesystem.join(out_dir, "outcomes")
        return FetchResult(
            cluster.write_table(with_outcomes(link_rows, outcomes), location),
            pages.read(),
        )


def retry_until_converged(links: DataFrame, web: Web, path: str) -> DataFrame:
    """Fetch links in rounds of three attempts, retrying failures until a round recovers none.

    Each round commits its outcomes to the table at ``path``, so an interrupted job can resume.
    """
    outcomes = KeyedTable(links.sparkSession, path, _OUTCOME_SCHEMA, ["link"])
    while True:
        completed_rounds = outcomes.version()
        if completed_rounds:
            latest = outcomes.read(after_version=completed_rounds - 1).filter(
                F.col("rounds") == completed_rounds
            )
            if not all(latest.agg(F.some(is_ok()), F.some(~is_ok())).first()):
                return outcomes.read()
            links = latest.filter(~is_ok())
        prior_attempts = completed_rounds * MAX_ATTEMPTS
        with cluster.scratch_space(links.sparkSession):
            fetched = web.fetch(
                links, range(prior_attempts + 1, prior_attempts + MAX_ATTEMPTS + 1)
            )
            outcomes.upsert(
                fetched.outcomes.withColumn("rounds", F.lit(completed_rounds + 1))
            )


def rebuild_details(
    link_rows: DataFrame, pages: Pages, out_dir: str, paths: FieldMap = PLACE_XPATHS
) -> DataFrame:
    """Rebuild all detail files from stored pages, without fetching, and return their manifest.

    Rows with no stored page are written to ``missing_pages_table``.
    """
    with cluster.scratch_space(link_rows.sparkSession):
        places = cluster.stash(lookup_stored_places(link_rows, pages, paths))
        is_stored = F.col("poi").isNotNull()
        missing_pages_table(link_rows.sparkSession, out_dir).replace(
            places.filter(~is_stored)
        )
        return write_details(
            places.filter(is_stored).select(*ROW_KEY, *flatten_place()), out_dir
        )


def missing_pages_table(spark: SparkSession, out_dir: str) -> Table:
    location = filesystem.join(
        filesystem.qualify_path(spark, out_dir), "_rows_without_page"
    )
    return Table(spark, location, _MISSING_PAGE_SCHEMA)
