"""Reports on the run ledger, and jobs that export or maintain it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from placeharvest import cluster
from placeharvest.functions.places import flatten_place
from placeharvest.learning.retry_success import score_failures
from placeharvest.operators import ledger
from placeharvest.operators.links import split_into_lists
from placeharvest.operators.places import fill_rates
from placeharvest.schemas import ROW_KEY
from placeharvest.sources.detail_files import write_details
from placeharvest.sources.ledger import Ledger
from placeharvest.sources.link_files import write_link_files
from placeharvest.sources.tables import read_table

REFRESH_AFTER = timedelta(days=14)
LINKS_PER_LIST = 1_000


def source_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scrape progress for each source file."""
    link_rows = read_table(spark, data_dir, "link_rows")
    return ledger.source_progress(link_rows, _read_ledger(spark, data_dir))


def failed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link rows whose latest outcome is a failure, with the attempt count and error."""
    return ledger.failed_links(_read_ledger(spark, data_dir))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful row's record into the six export columns."""
    return ledger.flat_records(_read_ledger(spark, data_dir))


def latest_record_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each distinct link."""
    return ledger.get_latest_records(_read_ledger(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the attempts, cost and recovered failures of each run."""
    return ledger.run_summary(_read_ledger(spark, data_dir))


def audit_ledger_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in edited lists where resuming by row number would skip or mismatch links."""
    return ledger.find_edited_rows(
        read_table(spark, data_dir, "link_rows"), _read_ledger(spark, data_dir)
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each output field is populated or garbled, per source file."""
    return fill_rates(flatten_records(spark, data_dir))


def predict_retry_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each failed entry's probability of succeeding on retry, to prioritize retries."""
    return score_failures(_read_ledger(spark, data_dir))


def export_detail_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each source's records as one CSV file, and return the files' sizes and checksums."""
    records = flatten_records(spark, data_dir)
    manifest = write_details(records, cluster.resolve_output_folder(spark, out_dir))
    return manifest.selectExpr(
        "file AS source_file", "n_lines AS n_records", "n_bytes", "sha256"
    )


def refresh_due_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write links with stale records to link lists, oldest first, and return them."""
    stale_links = ledger.find_stale_links(_read_ledger(spark, data_dir), REFRESH_AFTER)
    link_lists = split_into_lists(stale_links, ["last_ok_at", "link"], LINKS_PER_LIST)
    write_link_files(link_lists, cluster.resolve_output_folder(spark, out_dir))
    return link_lists


def compact_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the ledger in ``out_dir``, seeded from the input ledger, to one entry per row."""
    stored_ledger = Ledger(spark, cluster.resolve_output_folder(spark, out_dir))
    stored_ledger.start_from(_read_ledger(spark, data_dir))
    entry_columns = (*ROW_KEY, "link", "run_id", "status", "http_status", "logged_at")
    return stored_ledger.compact().select(
        *entry_columns, *flatten_place(), *ledger.HISTORY_TOTALS
    )


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_ledger")
