"""Hourly request, throttling, error and response time metrics per host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placeharvest.functions import status
from placeharvest.sources import filesystem
from placeharvest.sources.store import KeyedTable
from placeharvest.streaming import micro_batches

_HOURLY_STATS_SCHEMA = (
    "host string, hour_start timestamp, n_responses bigint, n_ok bigint, n_throttled bigint,"
    " n_down bigint, mean_elapsed_ms double"
)


class HostHealth:
    """Maintains a table of hourly host metrics. Each batch upserts only the affected windows.

    Responses are counted however late they arrive, so Spark's state store retains every ID.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._location = filesystem.qualify_path(spark, state_dir)
        self._hours = KeyedTable(
            spark,
            f"{self._location}/hours",
            _HOURLY_STATS_SCHEMA,
            ["host", "hour_start"],
        )

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        visits = responses.select(
            "response_id", "fetched_at", "host", "http_status", "elapsed_ms"
        )
        is_throttled = F.col("http_status").isin(*status.THROTTLED_STATUSES)
        hourly_stats = (
            visits.dropDuplicates(["response_id", "fetched_at"])
            .groupBy("host", F.window("fetched_at", "1 hour"))
            .agg(
                F.count("*").alias("n_responses"),
                F.count_if(status.has_page()).alias("n_ok"),
                F.count_if(is_throttled).alias("n_throttled"),
                F.count_if(status.is_server_unavailable()).alias("n_down"),
                F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            )
            .withColumn("hour_start", F.col("window.start"))
            .drop("window")
        )
        return micro_batches.start(
            hourly_stats, self._apply, self._location, every, "update"
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    def _apply(self, hourly_stats: DataFrame, version: int) -> None:
        if self._hours.version() < version:
            self._hours.upsert(hourly_stats, version)
