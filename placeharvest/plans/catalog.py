"""Place catalog storing the best known record for each link and when it was observed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.places import build_place_struct, flatten_place
from placeharvest.operators.extraction import named_visits
from placeharvest.operators.ledger import get_latest_records
from placeharvest.operators.skew import max_row_per_key
from placeharvest.schemas import PLACE_FIELDS, VISIT_ORDER
from placeharvest.sources.store import KeyedTable

_SCHEMA = ", ".join(
    [
        "link string",
        *(f"{name} string" for name in PLACE_FIELDS),
        "as_of timestamp, action string",
    ]
)


class PlaceCatalog(KeyedTable):
    """Place records keyed by link.

    ``action`` is the last operation on a row: kept, inserted, confirmed or updated.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, ["link"])

    def start_from(self, ledger: DataFrame) -> None:
        """Initialize the catalog with the latest record per link. No-op if it already exists."""
        if not self.version():
            records = get_latest_records(ledger).withColumnRenamed("logged_at", "as_of")
            self.replace(records.withColumn("action", F.lit("kept")))

    def merge(self, responses: DataFrame) -> DataFrame:
        """Upsert each URL's latest page that has a name, and return the rows written.

        An existing row is overwritten only by a newer page.
        """
        latest_visits = max_row_per_key(named_visits(responses), ["url"], VISIT_ORDER)
        updates = cluster.stash(latest_visits.withColumnRenamed("url", "link"))
        existing = self.lookup(updates).select(
            "link", "as_of", build_place_struct().alias("known")
        )
        is_new = F.col("as_of").isNull()
        action = (
            F.when(is_new, "inserted")
            .when(F.col("poi") == F.col("known"), "confirmed")
            .otherwise("updated")
        )
        return self.upsert(
            updates.join(existing, "link", "left")
            .filter(is_new | (F.col("fetched_at") > F.col("as_of")))
            .withColumn("action", action)
            .select(
                "link", *flatten_place(), F.col("fetched_at").alias("as_of"), "action"
            )
        )
