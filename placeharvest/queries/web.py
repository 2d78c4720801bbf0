"""Queries on recorded HTTP responses: site health, redirects and link discovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.operators import discovery, site_health, sketches
from placeharvest.operators.links import split_into_lists
from placeharvest.operators.list_cleaning import classify_links
from placeharvest.queries.ledger import LINKS_PER_LIST
from placeharvest.queries.links import valid_links
from placeharvest.schemas import ROW_KEY
from placeharvest.sources.link_files import write_link_files
from placeharvest.sources.tables import read_table_for_parsing, read_table


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed links that the site now reports as gone, so that lists can be pruned."""
    return site_health.find_dead_links(
        valid_links(spark, data_dir), _responses(spark, data_dir)
    )


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the success rate of immediate retries by failure type."""
    return site_health.retry_success_stats(_responses(spark, data_dir))


def host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect host outage periods, to distinguish transient failures from dead links."""
    return site_health.detect_host_outages(_responses(spark, data_dir))


def links_hit_by_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that were last attempted during a host outage and should be retried."""
    return site_health.find_urls_affected_by_outages(_responses(spark, data_dir))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final URL, to update link lists and detect loops."""
    return site_health.resolve_redirects(_responses(spark, data_dir))


def clean_link_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated lists of live pages' current URLs, and return the classified rows."""
    classified = classify_links(
        valid_links(spark, data_dir), _responses(spark, data_dir)
    )
    cleaned_links = classified.select(
        *ROW_KEY, F.col("new_link").alias("link")
    ).dropna()
    link_lists = split_into_lists(cleaned_links, ROW_KEY, LINKS_PER_LIST)
    write_link_files(link_lists, cluster.resolve_output_folder(spark, out_dir))
    return classified


def discover_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write new URLs discovered in stored pages to link lists, and return them."""
    link_rows, ledger = (
        read_table(spark, data_dir, name) for name in ("link_rows", "run_ledger")
    )
    new_links = discovery.discover_links(
        discovery.page_links(read_table_for_parsing(spark, data_dir)),
        _responses(spark, data_dir),
        known=link_rows.select("link").union(ledger.select("link")),
    )
    new_links = cluster.checkpoint(new_links)
    link_lists = split_into_lists(new_links.select("link"), ["link"], LINKS_PER_LIST)
    write_link_files(link_lists, cluster.resolve_output_folder(spark, out_dir))
    return new_links


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth of every URL reachable from the link lists, to size a wider crawl."""
    links = discovery.page_links(read_table_for_parsing(spark, data_dir))
    return discovery.crawl_depth(
        valid_links(spark, data_dir), links, _responses(spark, data_dir)
    )


def approx_distinct_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write mergeable URL sketches per host and day, and return approximate distinct counts."""
    url_sketches = sketches.url_sketches(_responses(spark, data_dir))
    stored = cluster.write_table(
        url_sketches, cluster.resolve_output_folder(spark, out_dir)
    )
    return sketches.distinct_url_estimates(stored)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per host, to help choose a timeout."""
    return sketches.latency_quantiles(_responses(spark, data_dir))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_responses")
