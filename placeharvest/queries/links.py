"""Reports on the queue of link rows."""

from pyspark.sql import DataFrame, SparkSession

from placeharvest.operators import links, sketches
from placeharvest.sources.tables import read_table


def valid_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out rows with missing or blank links, preserving the original row numbers."""
    return links.valid_links(read_table(spark, data_dir, "link_rows"))


def pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link rows that a resumed run still has to attempt."""
    ledger = read_table(spark, data_dir, "run_ledger")
    return links.pending_links(valid_links(spark, data_dir), ledger)


def pending_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending row ranges, including gaps that resuming from a single offset would skip."""
    ledger = read_table(spark, data_dir, "run_ledger")
    return links.pending_ranges(valid_links(spark, data_dir), ledger)


def canonical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize links to identify equivalent and invalid URLs."""
    return links.canonicalize_links(valid_links(spark, data_dir))


def plan_fetch_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule pending requests in waves of at most three concurrent requests per host."""
    link_rows = links.valid_links(read_table(spark, data_dir, "link_rows"), "listed_at")
    return links.plan_waves(
        links.pending_links(link_rows, read_table(spark, data_dir, "run_ledger"))
    )


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which links make up at least 0.1% of all rows and would be fetched repeatedly."""
    return sketches.frequent_links(valid_links(spark, data_dir))
