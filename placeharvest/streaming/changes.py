"""Field-level change feed between consecutive visits to a place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placeharvest.operators.extraction import extract_places, responses_to_pages
from placeharvest.operators.history import changed_fields
from placeharvest.operators.ordering import with_previous
from placeharvest.operators.skew import skew_join
from placeharvest.schemas import PLACE_SCHEMA, VISIT_ORDER
from placeharvest.sources import filesystem
from placeharvest.sources.store import KeyedTable, Table
from placeharvest.streaming import micro_batches

_VISIT_SCHEMA = "response_id bigint, url string, fetched_at timestamp"
_CHANGES_SCHEMA = (
    "changes array<struct<field: string, old_value: string, new_value: string>>"
)


class PlaceChanges:
    """Stores each visit that has a place name, and its diff from the previous visit in event time.

    A late-arriving visit becomes the predecessor of the next visit, whose diff is then rewritten.
    This corrects or retracts previously reported changes.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._location = filesystem.qualify_path(spark, state_dir)
        self._visits = Table(
            spark,
            f"{self._location}/visits",
            f"{_VISIT_SCHEMA}, poi {PLACE_SCHEMA}",
            ["url"],
        )
        self._changes = KeyedTable(
            spark,
            f"{self._location}/changes",
            f"{_VISIT_SCHEMA}, {_CHANGES_SCHEMA}",
            ["response_id"],
        )

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        visits = extract_places(responses_to_pages(responses, "url", "fetched_at"))
        named_visits = visits.filter(F.col("poi.name") != "")
        return micro_batches.start(named_visits, self._apply, self._location, every)

    def read(self) -> DataFrame:
        changes = self._changes.read().select("*", F.inline("changes"))
        changed_at = F.col("fetched_at").alias("changed_at")
        return changes.select(
            "response_id", "field", "url", changed_at, "old_value", "new_value"
        )

    def _apply(self, visits: DataFrame, version: int) -> None:
        if self._visits.version() < version:
            self._visits.append(visits.distinct(), version)
        if self._changes.version() < version:
            visits_with_previous = with_previous(
                self._around(visits), ["url"], VISIT_ORDER, ["poi"]
            )
            revisits = visits_with_previous.filter(F.col("previous").isNotNull())
            changes = revisits.withColumn(
                "changes", changed_fields("previous.poi", "poi")
            )
            self._changes.upsert(changes, version)

    def _around(self, visits: DataFrame) -> DataFrame:
        """Return the deduplicated stored visits within the batch's time range for each URL.

        The nearest visit before and after each range is also included.
        """
        sort_key = F.struct(*VISIT_ORDER)
        visit = F.struct(*VISIT_ORDER, "poi")
        batch_ranges = visits.groupBy("url").agg(
            F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
        )
        is_before = sort_key < F.col("first")
        in_range_id = F.when(
            sort_key.between(F.col("first"), F.col("last")), F.col("response_id")
        )
        return (
            skew_join(self._visits.read_near(visits), batch_ranges, ["url"])
            .groupBy("url", is_before.alias("is_before"), in_range_id)
            .agg(F.min(visit).alias("earliest"), F.max(visit).alias("latest"))
            .select("url", F.expr("if(is_before, latest, earliest) AS visit"))
            .select("url", "visit.*")
        )
