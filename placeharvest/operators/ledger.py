"""Query the ledger, which has an entry for every row that a run attempted."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeharvest.functions.places import export_fields
from placeharvest.functions.status import is_ok
from placeharvest.functions.times import add_duration
from placeharvest.functions.urls import is_valid_link
from placeharvest.operators.skew import max_row_per_key, skew_join
from placeharvest.schemas import PLACE_FIELDS, ROW_KEY

HISTORY_TOTALS = ("first_run_id", "n_runs", "total_attempts")


def current_entries(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``run_id`` and ``columns`` from the latest entry for each row."""
    return max_row_per_key(
        ledger.select(*ROW_KEY, "run_id", *columns), ROW_KEY, ["run_id"]
    )


def failed_links(ledger: DataFrame) -> DataFrame:
    """Return the rows whose latest outcome is a failure."""
    detail_columns = ("http_status", "attempts", "error")
    latest_entries = current_entries(ledger, "status", "link", *detail_columns)
    return latest_entries.filter(~is_ok()).select(
        *ROW_KEY, "link", "run_id", *detail_columns
    )


def flat_records(
    ledger: DataFrame, *columns: str, fields: Sequence[str] = PLACE_FIELDS
) -> DataFrame:
    """Return the rows whose latest outcome is a success, with ``fields`` flattened for export."""
    latest_entries = current_entries(
        ledger, "status", "link", *columns, *export_fields(fields)
    )
    return latest_entries.filter(is_ok()).select(
        *ROW_KEY, "link", "run_id", *columns, *fields
    )


def get_latest_records(
    ledger: DataFrame, fields: Sequence[str] = PLACE_FIELDS
) -> DataFrame:
    """Return the latest flat record for each link, with the link's record count as ``n_rows``.

    Spark can't prune columns through ``max_row_per_key``, so callers pass the ``fields`` they need.
    """
    sort_keys = ["run_id", "logged_at", *ROW_KEY]
    records = flat_records(ledger, "logged_at", fields=fields)
    return max_row_per_key(records, ["link"], sort_keys, n_rows=F.count("*")).drop(
        "run_id"
    )


def compact_entries(ledger: DataFrame) -> DataFrame:
    """Return each row's latest entry with ``HISTORY_TOTALS``, accumulated across compactions."""
    entry_totals = {
        "first_run_id": F.coalesce("first_run_id", "run_id"),
        "n_runs": F.coalesce("n_runs", F.lit(1)),
        "total_attempts": F.coalesce("total_attempts", "attempts"),
    }
    totals = F.struct(
        F.min("first_run_id").alias("first_run_id"),
        F.sum("n_runs").alias("n_runs"),
        F.sum("total_attempts").alias("total_attempts"),
    )
    entries = ledger.distinct().withColumns(entry_totals)
    latest_entries = max_row_per_key(entries, ROW_KEY, ["run_id"], totals=totals)
    return latest_entries.drop(*HISTORY_TOTALS).select("*", "totals.*").drop("totals")


def source_progress(link_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count listed, valid, pending, succeeded and failed rows per source, with its last row and run."""
    listed_rows = link_rows.groupBy(*ROW_KEY).agg(
        F.some(is_valid_link(F.col("link"))).alias("is_valid")
    )
    latest_entries = ledger.groupBy(*ROW_KEY).agg(
        F.max("run_id").alias("run_id"), F.max_by(is_ok(), "run_id").alias("is_ok")
    )
    is_valid = F.col("is_valid")
    is_done = F.col("run_id").isNotNull()
    return (
        listed_rows.join(latest_entries, list(ROW_KEY), "full")
        .groupBy("source_file")
        .agg(
            F.count(is_valid).alias("n_listed"),
            F.count_if(is_valid).alias("n_valid"),
            F.count_if(is_valid & ~is_done).alias("n_pending"),
            F.count_if(F.col("is_ok")).alias("n_ok"),
            F.count_if(~F.col("is_ok")).alias("n_failed"),
            F.coalesce(F.max(F.when(is_done, F.col("row_no"))), F.lit(0)).alias(
                "last_row"
            ),
            F.max("run_id").alias("last_run_id"),
        )
    )


def run_summary(ledger: DataFrame) -> DataFrame:
    """Summarize each run: rows attempted, requests made, failures, and earlier failures recovered."""
    succeeded = F.col("succeeded")
    succeeded_before = F.col("succeeded_before")
    entries = ledger.select(
        *ROW_KEY, "run_id", "attempts", "logged_at", is_ok().alias("succeeded")
    )
    return (
        entries.distinct()
        .withColumn("succeeded_before", adjacent_run_value(succeeded, -1))
        .groupBy("run_id")
        .agg(
            F.count_distinct("source_file").alias("n_sources"),
            F.count("*").alias("n_rows"),
            F.count_if(succeeded).alias("n_ok"),
            F.count_if(~succeeded).alias("n_failed"),
            F.sum("attempts").alias("n_attempts"),
            F.count_if(succeeded_before.isNull()).alias("n_new"),
            F.count_if(succeeded & ~succeeded_before).alias("n_recovered"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
        )
    )


def adjacent_run_value(value: Column, offset: int) -> Column:
    """Return ``value`` from a row's previous or next entry. Assumes at most one entry per run."""
    return F.lead(value, offset).over(Window.partitionBy(*ROW_KEY).orderBy("run_id"))


def find_edited_rows(link_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest entries that no longer match their link list, with the link's current row."""
    listed_rows = link_rows.groupBy(*ROW_KEY).agg(F.max("link").alias("current_link"))
    entries = current_entries(ledger, "link").withColumnRenamed("link", "ledger_link")
    joined = entries.join(
        listed_rows.withColumn("is_listed", F.lit(True)), list(ROW_KEY), "left"
    )
    mismatched = joined.filter(~F.col("ledger_link").eqNullSafe(F.col("current_link")))
    sources = link_rows.select("source_file").distinct()
    edited_rows = skew_join(mismatched, sources, ["source_file"])
    positions = link_rows.groupBy(
        "source_file", F.col("link").alias("ledger_link")
    ).agg(F.min("row_no").alias("now_at_row"))
    problem = (
        F.when(F.col("is_listed"), "link_changed")
        .otherwise("row_gone")
        .alias("problem")
    )
    return skew_join(
        edited_rows, positions, ["source_file", "ledger_link"], "left"
    ).select(*ROW_KEY, problem, "ledger_link", "current_link", "now_at_row")


def find_stale_links(ledger: DataFrame, max_age: timedelta) -> DataFrame:
    """Return links whose ``last_ok_at`` is more than ``max_age`` before the latest ledger entry."""
    cutoff = ledger.select(add_duration(F.max("logged_at"), -max_age)).scalar()
    last_successes = (
        ledger.filter(is_ok())
        .groupBy("link")
        .agg(F.max("logged_at").alias("last_ok_at"))
    )
    return last_successes.filter(F.col("last_ok_at") < cutoff)
