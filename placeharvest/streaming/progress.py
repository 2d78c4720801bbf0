"""Maintain a live table of scrape progress per source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placeharvest.functions.status import is_ok
from placeharvest.operators.skew import skew_join
from placeharvest.sources import filesystem
from placeharvest.sources.store import KeyedTable
from placeharvest.streaming import micro_batches

ROWS_PER_BLOCK = 256

_COUNT_COLUMNS = ("n_ok", "n_failed", "n_attempts")
_MAX_AGG_COLUMNS = ("last_row", "last_logged_at")
_TOTALS_SCHEMA = (
    "source_file string, n_ok bigint, n_failed bigint, n_attempts bigint, last_row bigint,"
    " last_logged_at timestamp"
)


class SourceProgress:
    """Counts each source's rows by their latest outcome, even if entries arrive out of order.

    The streaming state is a set of entries per block of consecutive rows. This deduplicates the
    entries and distributes a large source across many small state keys. Source totals are
    aggregated from the block totals.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._location = filesystem.qualify_path(spark, state_dir)
        self._sources = KeyedTable(
            spark, f"{self._location}/sources", _TOTALS_SCHEMA, ["source_file"]
        )
        self._blocks = KeyedTable(
            spark,
            f"{self._location}/blocks",
            f"{_TOTALS_SCHEMA}, block bigint",
            ["source_file", "block"],
        )

    def start(self, ledger: DataFrame, every: str | None = None) -> StreamingQuery:
        block = F.expr(f"row_no div {ROWS_PER_BLOCK}").alias("block")
        entry = F.struct("row_no", "run_id", is_ok().alias("is_ok"), "attempts")
        blocks = ledger.groupBy("source_file", block).agg(
            F.sort_array(F.collect_set(entry)).alias("entries"),
            F.max("row_no").alias("last_row"),
            F.max("logged_at").alias("last_logged_at"),
        )
        block_totals = blocks.withColumns(
            _count_latest_outcomes(F.col("entries"))
        ).drop("entries")
        return micro_batches.start(
            block_totals, self._apply, self._location, every, "update"
        )

    def read(self) -> DataFrame:
        return self._sources.read()

    def _apply(self, block_totals: DataFrame, version: int) -> None:
        if self._blocks.version() < version:
            self._blocks.upsert(block_totals, version)
        if self._sources.version() < version:
            affected_sources = block_totals.select("source_file").distinct()
            source_totals = (
                skew_join(
                    self._blocks.read(), affected_sources, ["source_file"], "left_semi"
                )
                .groupBy("source_file")
                .agg(
                    *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                    *(F.max(name).alias(name) for name in _MAX_AGG_COLUMNS),
                )
            )
            self._sources.upsert(source_totals, version)


def _count_latest_outcomes(entries: Column) -> dict[str, Column]:
    """Count rows by their latest outcome and sum the attempts of all entries.

    ``entries`` must be sorted by row and run.
    """

    def is_latest(entry: Column, index: Column) -> Column:
        return ~entry["row_no"].eqNullSafe(F.get(entries, index + 1)["row_no"])

    success_flags = F.filter(entries, is_latest)["is_ok"]
    zero = F.lit(0).cast("bigint")
    return {
        "n_ok": F.size(F.array_remove(success_flags, False)),
        "n_failed": F.size(F.array_remove(success_flags, True)),
        "n_attempts": F.aggregate(entries["attempts"], zero, lambda acc, x: acc + x),
    }
