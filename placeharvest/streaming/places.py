"""Extract place records from responses as they are recorded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placeharvest import cluster
from placeharvest.functions.places import count_non_empty_fields, flatten_place
from placeharvest.functions.times import to_utc_date
from placeharvest.operators.extraction import extract_places, responses_to_pages
from placeharvest.schemas import PLACE_FIELDS
from placeharvest.sources import filesystem
from placeharvest.streaming import micro_batches

_VISIT_SCHEMA = "response_id bigint, url string, fetched_at timestamp, day date"
_RECORD_SCHEMA = ", ".join(
    [_VISIT_SCHEMA, *(f"{name} string" for name in PLACE_FIELDS)]
)
_VISIT_COLUMNS = ("response_id", "url", "fetched_at", "day")

# A batch's days are taken modulo this value to bound the list collected to the driver.
# Day partitions in other slots are pruned when checking for duplicate responses.
_DAY_SLOTS = 4096


class PlaceRecords:
    """Two plain Parquet tables partitioned by day: ``records``, and ``quarantine`` for blank pages.

    A duplicate response has the same day as the original, so each batch is deduplicated against
    only the affected partitions. This needs no watermark or unbounded state, and also completes an
    interrupted write when its batch is replayed.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._spark = spark
        self._location = filesystem.qualify_path(spark, state_dir)
        self._records = filesystem.make_folder(
            filesystem.join(self._location, "records")
        )
        self._quarantine = filesystem.make_folder(
            filesystem.join(self._location, "quarantine")
        )

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        pages = responses_to_pages(
            responses, "url", "fetched_at", to_utc_date("fetched_at").alias("day")
        )
        records = extract_places(pages).select(*_VISIT_COLUMNS, *flatten_place())
        return micro_batches.start(records, self._file, self._location, every)

    def read(self) -> DataFrame:
        stored_records = cluster.read_parquet(
            self._spark, _RECORD_SCHEMA, self._records
        )
        return stored_records.select(*_VISIT_COLUMNS, *PLACE_FIELDS)

    def quarantined(self) -> DataFrame:
        return cluster.read_parquet(self._spark, _VISIT_SCHEMA, self._quarantine)

    def _file(self, records: DataFrame, _version: int) -> None:
        day_slot = F.pmod(F.unix_date("day"), F.lit(_DAY_SLOTS))
        affected_slots = [
            slot for (slot,) in records.select(day_slot).distinct().collect()
        ]
        is_blank = count_non_empty_fields() == 0
        for batch_rows, stored_rows, location in (
            (records.filter(~is_blank), self.read(), self._records),
            (
                records.filter(is_blank).select(*_VISIT_COLUMNS),
                self.quarantined(),
                self._quarantine,
            ),
        ):
            existing_ids = stored_rows.filter(day_slot.isin(affected_slots)).select(
                "response_id"
            )
            new_rows = batch_rows.distinct().join(
                existing_ids, "response_id", "left_anti"
            )
            new_rows.hint("rebalance", "day").write.parquet(
                location, "append", partitionBy="day"
            )
