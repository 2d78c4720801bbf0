"""Backfill completed rows that have an empty name, such as those scraped during a site redesign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.status import OK, HTTP_OK
from placeharvest.operators.fetching import lookup_stored_places
from placeharvest.operators.ledger import flat_records
from placeharvest.operators.selectors import FieldMap
from placeharvest.schemas import PLACE_FIELDS, ROW_KEY
from placeharvest.sources.ledger import Ledger
from placeharvest.sources.pages import Pages

# Never matches, because a document has no text outside its root element.
_NO_MATCH_XPATH = "/text()"


def backfill_nameless(ledger: Ledger, pages: Pages, paths: FieldMap) -> DataFrame:
    """Re-extract nameless rows from stored pages and record those that now have a name as a run.

    No HTTP requests are made, and fields without an XPath are left empty. Returns the resulting
    state of every previously nameless row, with its page's ``response_id`` and an ``outcome`` of
    ``filled``, ``still_nameless`` or ``no_page``.
    """
    paths = {field: paths.get(field, _NO_MATCH_XPATH) for field in PLACE_FIELDS}
    outcome = (
        F.when(F.col("response_id").isNull(), "no_page")
        .when(F.col("poi.name") == "", "still_nameless")
        .otherwise("filled")
    )
    with cluster.scratch_space(ledger.spark):
        nameless = flat_records(ledger.read(), fields=["name"]).filter("name = ''")
        extracted = lookup_stored_places(
            cluster.stash(nameless.select(*ROW_KEY, "link")), pages, paths
        )
        extracted = cluster.keep(extracted.withColumn("outcome", outcome))
    backfilled = extracted.filter("outcome = 'filled'")
    if not backfilled.isEmpty():
        status_cols = {
            "status": F.lit(OK),
            "http_status": F.lit(HTTP_OK),
            "attempts": F.lit(0),
        }
        ledger.record(backfilled.withColumns(status_cols), ledger.begin_run())
    entries = ledger.read_near(extracted).join(extracted, list(ROW_KEY), "left_semi")
    results = extracted.drop("link").join(flat_records(entries), list(ROW_KEY))
    return results.select(
        *ROW_KEY, "link", "outcome", "response_id", "run_id", *PLACE_FIELDS
    )
