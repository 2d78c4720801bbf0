"""Storage for the latest successfully fetched page of each URL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.status import has_page
from placeharvest.operators.membership import deduplicate_by_key
from placeharvest.operators.skew import skew_join
from placeharvest.sources import filesystem
from placeharvest.sources.store import KeyedTable, Table

_INVENTORY_SCHEMA = (
    "url string, first_checked_at timestamp, last_checked_at timestamp, last_response_id bigint,"
    " last_status int, page_fetched_at timestamp, page_response_id bigint, body_sha256 string"
)
_BODY_SCHEMA = "page_response_id bigint, body binary"
_LAST_CHECK_COLUMNS = ("last_checked_at", "last_response_id", "last_status")
_PAGE_COLUMNS = ("page_fetched_at", "page_response_id", "body_sha256")


class PageStore:
    """A narrow inventory table with one row per URL, plus a separate table of page bodies.

    A merge detects changes using only the inventory, and appends only new bodies.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        location = filesystem.qualify_path(spark, path)
        self._inventory = KeyedTable(
            spark, f"{location}/inventory", _INVENTORY_SCHEMA, ["url"], ["url"]
        )
        self._bodies = Table(spark, f"{location}/bodies", _BODY_SCHEMA)

    def merge(self, responses: DataFrame) -> DataFrame:
        """Upsert a batch of responses and return the inserted or updated inventory rows.

        Merges are idempotent and order-independent. A failure or an older page never overwrites the
        stored page. Bodies are committed first, so the inventory never references a missing body.
        """
        with cluster.scratch_space(self._spark):
            changed = cluster.stash(
                _get_changed_rows(self._inventory.lookup(responses), responses)
            )
            new_pages = changed.filter("NOT page_response_id <=> was.page_response_id")
            bodies = responses.filter(has_page()).select(
                "response_id", _body_or_empty()
            )
            bodies = bodies.toDF("page_response_id", "body")
            self._bodies.append(
                deduplicate_by_key(bodies, "page_response_id", new_pages)
            )
            return self._inventory.upsert(changed)

    def inventory(self) -> DataFrame:
        """Return each URL's check timestamps, latest status and stored page metadata."""
        check_cols = ("last_status", "first_checked_at", "last_checked_at")
        page_cols = ("page_response_id", "page_fetched_at", "body_sha256")
        return self._inventory.read().select("url", *check_cols, *page_cols)

    def read(self) -> DataFrame:
        """Return the inventory with each URL's ``body``, null if it never returned HTTP 200."""
        inventory = self.inventory()
        joined = skew_join(
            inventory, self._current_bodies(), ["page_response_id"], "left"
        )
        return joined.select(*inventory.columns, "body")

    def compact(self) -> None:
        """Drop bodies superseded by newer pages."""
        self._bodies.replace(self._current_bodies())

    def _current_bodies(self) -> DataFrame:
        return deduplicate_by_key(
            self._bodies.read(), "page_response_id", self.inventory()
        )


def _get_changed_rows(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Return new or updated rows. Only min and max are used, so order and duplicates don't matter."""
    change_key = F.struct("first_checked_at", "last_response_id", "page_response_id")
    return (
        _to_inventory_rows(responses)
        .unionByName(stored.withColumn("was", change_key), allowMissingColumns=True)
        .groupBy("url")
        .agg(
            F.min("first_checked_at").alias("first_checked_at"),
            F.max(F.struct(*_LAST_CHECK_COLUMNS)).alias("last_check"),
            F.max(F.struct(*_PAGE_COLUMNS)).alias("page"),
            F.max("was").alias("was"),
        )
        .select("url", "first_checked_at", "last_check.*", "page.*", "was")
        .filter(~change_key.eqNullSafe(F.col("was")))
    )


def _to_inventory_rows(responses: DataFrame) -> DataFrame:
    page_values = (
        F.col("fetched_at"),
        F.col("response_id"),
        F.sha2(_body_or_empty(), 256),
    )
    return responses.select(
        "url",
        F.col("fetched_at").alias("first_checked_at"),
        F.col("fetched_at").alias("last_checked_at"),
        F.col("response_id").alias("last_response_id"),
        F.col("http_status").alias("last_status"),
        *(
            F.when(has_page(), value).alias(name)
            for name, value in zip(_PAGE_COLUMNS, page_values)
        ),
    )


def _body_or_empty() -> Column:
    return F.coalesce("body", F.lit(b""))
