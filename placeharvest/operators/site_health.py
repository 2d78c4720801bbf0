"""Link and host health reports from recorded HTTP responses. Response bodies are never read."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions import status
from placeharvest.functions.times import add_duration
from placeharvest.operators.graphs import resolve_chains
from placeharvest.operators.links import count_rows_per_link
from placeharvest.operators.ordering import (
    as_of_join,
    group_consecutive_rows,
    with_next,
)
from placeharvest.operators.skew import max_row_per_key, skew_join
from placeharvest.schemas import VISIT_ORDER
from placeharvest.sources.web import MAX_ATTEMPTS


def find_dead_links(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Return listed links whose latest conclusive response was 404 or 410, with ``dead_since``.

    Throttling, server errors and timeouts are inconclusive and are ignored.
    """
    status_code = F.col("http_status")
    visit_key = F.struct(*VISIT_ORDER)
    is_gone = status_code.isin(*status.GONE_STATUSES)
    visits = responses.select(F.col("url").alias("link"), *VISIT_ORDER, "http_status")
    last_live_visits = (
        visits.filter(status.has_page() | status_code.between(300, 399))
        .groupBy("link")
        .agg(
            F.max(visit_key).alias("last_alive"),
            F.max(F.when(status.has_page(), F.col("fetched_at"))).alias("last_ok_at"),
        )
    )
    link_stats = count_rows_per_link(links).join(last_live_visits, "link", "left")
    return (
        skew_join(visits.filter(is_gone).distinct(), link_stats, ["link"])
        .filter(F.col("last_alive").isNull() | (visit_key > F.col("last_alive")))
        .groupBy("link")
        .agg(
            F.max_by(status_code, visit_key).alias("http_status"),
            F.count("*").alias("n_dead"),
            F.min("fetched_at").alias("dead_since"),
            F.max("last_ok_at").alias("last_ok_at"),
            F.max("n_rows").alias("n_rows"),
        )
    )


def retry_success_stats(
    responses: DataFrame, max_delay: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Count failures, retries within ``max_delay`` and recoveries per host and failure status."""
    is_success = (status.has_page() | status.is_redirect()).alias("is_good")
    visits = responses.select(
        "url", *VISIT_ORDER, "host", "http_status", is_success
    ).distinct()
    was_retried = F.col("next.fetched_at") <= add_duration("fetched_at", max_delay)
    return (
        with_next(visits, ["url"], VISIT_ORDER, ["fetched_at", "is_good"])
        .filter(~F.col("is_good"))
        .groupBy("host", "http_status")
        .agg(
            F.count("*").alias("n_failures"),
            F.count_if(was_retried).alias("n_retried"),
            F.count_if(was_retried & F.col("next.is_good")).alias("n_recovered"),
        )
        .withColumn("recovery_rate", F.try_divide("n_recovered", "n_retried"))
    )


def detect_host_outages(responses: DataFrame) -> DataFrame:
    """Find periods in which a host's consecutive failures exceed the per-link ``MAX_ATTEMPTS``."""
    n_urls = F.count_distinct(F.when(F.col("is_down"), F.col("url")))
    return _find_outages(responses, n_urls=n_urls).select(
        "host",
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("ended_at"),
        F.col("n_rows").alias("n_responses"),
        "n_urls",
        F.col("next.fetched_at").alias("recovered_at"),
    )


def find_urls_affected_by_outages(responses: DataFrame) -> DataFrame:
    """Return URLs whose latest request was made during a host outage, with the outage interval.

    A host's outages don't overlap, so an as-of join on the outage start is sufficient.
    """
    visits = responses.select("url", *VISIT_ORDER, "host", "http_status")
    failed_visits = max_row_per_key(visits, ["url"], VISIT_ORDER).filter(
        status.is_server_unavailable()
    )
    interval = F.struct("first", "last").alias("outage")
    outages = _find_outages(responses).select("host", "first.*", interval)
    return (
        as_of_join(failed_visits, outages, ["host"], VISIT_ORDER, "outage")
        .filter(F.struct(*VISIT_ORDER) <= F.col("outage.last"))
        .select(
            F.col("url").alias("link"),
            "host",
            F.col("fetched_at").alias("last_tried_at"),
            F.col("outage.first.fetched_at").alias("outage_started_at"),
            F.col("outage.last.fetched_at").alias("outage_ended_at"),
        )
    )


def resolve_redirects(responses: DataFrame) -> DataFrame:
    """Resolve each redirecting URL to its final target, using the latest response per URL."""
    target = F.when(status.is_redirect(), F.col("redirect_to")).alias("target")
    visits = responses.select(
        F.col("url").alias("source"), *VISIT_ORDER, "http_status", target
    )
    latest_visits = cluster.stash(
        max_row_per_key(visits, ["source"], VISIT_ORDER).drop("fetched_at")
    )
    is_redirect = F.col("target").isNotNull()
    destinations = latest_visits.filter(~is_redirect).selectExpr(
        "source AS target", "response_id", "http_status"
    )
    outcome = (
        F.when(F.col("hops").isNull(), "loop")
        .when(F.col("hops") > status.MAX_REDIRECTS, "too_long")
        .when(F.col("response_id").isNull(), "unknown")
        .otherwise("resolved")
    )
    return skew_join(
        resolve_chains(latest_visits.filter(is_redirect)),
        destinations,
        ["target"],
        "left",
    ).select(
        F.col("source").alias("url"),
        outcome.alias("outcome"),
        F.col("target").alias("final_url"),
        F.col("hops").cast("int"),
        F.col("http_status").alias("final_status"),
    )


def _find_outages(responses: DataFrame, **aggregates: Column) -> DataFrame:
    visits = responses.filter(F.col("host").isNotNull()).select(
        "host", *VISIT_ORDER, "url", status.is_server_unavailable().alias("is_down")
    )
    runs = group_consecutive_rows(
        visits.distinct(), ["host"], VISIT_ORDER, "is_down", **aggregates
    )
    return runs.filter(F.col("is_down") & (F.col("n_rows") > MAX_ATTEMPTS))
