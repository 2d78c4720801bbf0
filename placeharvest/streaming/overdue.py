"""Flag queued link rows that were not attempted by their deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placeharvest.functions.times import add_duration
from placeharvest.functions.urls import is_valid_link
from placeharvest.schemas import ROW_KEY
from placeharvest.sources import filesystem
from placeharvest.sources.ledger import ROW_BLOCK_KEYS
from placeharvest.sources.store import KeyedTable, Table
from placeharvest.streaming import micro_batches

_TRACKED_LINK_SCHEMA = "source_file string, row_no bigint, link string, due_at timestamp, first_attempt_at timestamp"


class OverdueLinks:
    """Matches a stream of link rows with a stream of ledger entries.

    A stream-stream outer join requires a watermark, which drops late rows. Instead, the streams are
    unioned and aggregated by row key, so either may run ahead. The stored table holds only rows
    that are pending or were attempted late. Each batch writes only the affected rows. A pending row
    becomes overdue once the stored maximum event time of both streams passes its deadline.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        grace_period: timedelta = timedelta(hours=72),
    ):
        self._location = filesystem.qualify_path(spark, state_dir)
        self._watched = KeyedTable(
            spark,
            f"{self._location}/watched",
            _TRACKED_LINK_SCHEMA,
            ROW_KEY,
            ROW_BLOCK_KEYS,
        )
        self._clock = Table(spark, f"{self._location}/clock", "seen_at timestamp")
        self._grace = grace_period

    def start(
        self, link_rows: DataFrame, ledger: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        valid_link = F.when(is_valid_link(F.col("link")), F.col("link")).alias("link")
        link_states = (
            link_rows.select(*ROW_KEY, valid_link, "listed_at")
            .unionByName(ledger.select(*ROW_KEY, "logged_at"), allowMissingColumns=True)
            .groupBy(*ROW_KEY)
            .agg(
                F.max("link").alias("link"),
                add_duration(F.min("listed_at"), self._grace).alias("due_at"),
                F.min("logged_at").alias("first_attempt_at"),
                F.max(F.coalesce("listed_at", "logged_at")).alias("seen_at"),
            )
        )
        return micro_batches.start(
            link_states, self._apply, self._location, every, "update"
        )

    def read(self) -> DataFrame:
        pending_until = F.coalesce("first_attempt_at", self._clock.read().scalar())
        return self._watched.read().filter(pending_until > F.col("due_at"))

    def _apply(self, link_states: DataFrame, version: int) -> None:
        if self._clock.version() < version:
            event_times = link_states.select("seen_at").union(self._clock.read())
            self._clock.replace(
                event_times.agg(F.max("seen_at").alias("seen_at")), version
            )
        if self._watched.version() < version:
            missed_deadline = F.col("first_attempt_at") > F.col("due_at")
            pending_or_late = link_states.filter(
                F.col("link").isNotNull() & F.coalesce(missed_deadline, F.lit(True))
            )
            self._watched.revise(link_states, pending_or_late, version)
