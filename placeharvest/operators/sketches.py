"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest.functions.status import has_page
from placeharvest.functions.times import to_utc_date

# 2^14 registers give a standard error below 1%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def url_sketches(responses: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of requested and successfully fetched URLs per host and day."""
    url_hash = F.xxhash64("url")
    return responses.groupBy("host", to_utc_date("fetched_at").alias("day")).agg(
        F.hll_sketch_agg(url_hash, _HLL_PRECISION).alias("urls"),
        F.hll_sketch_agg(F.when(has_page(), url_hash), _HLL_PRECISION).alias("ok_urls"),
    )


def distinct_url_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URL counts per host and day, per host and overall.

    Merges ``url_sketches`` output from any number of loads.
    """
    return (
        sketches.rollup("host", "day")
        .agg(
            (2 - F.bit_count(F.grouping_id())).alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("n_urls"),
            F.hll_sketch_estimate(F.hll_union_agg("ok_urls")).alias("n_ok_urls"),
        )
        .select("level", "host", "day", "n_urls", "n_ok_urls")
    )


def latency_quantiles(responses: DataFrame) -> DataFrame:
    """Estimate median and tail latency per host for requests that received a response."""
    completed = responses.dropna(subset=["http_status", "elapsed_ms"])
    quantiles = F.percentile_approx(
        "elapsed_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        completed.select("response_id", "host", "elapsed_ms")
        .distinct()
        .groupBy("host")
        .agg(
            F.count("*").alias("n_responses"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )


def frequent_links(links: DataFrame, support: float = 0.001) -> DataFrame:
    """Return all links with relative frequency of at least ``support``, and none below half of it.

    With m counters, the frequent-items sketch has an error of at most 3.5 / m of the row count.
    Here that is under ``support / 4``, so a threshold of ``0.75 * support`` meets both guarantees.
    """
    n_counters = math.ceil(16 / support)
    n_candidates = math.ceil(2 / support)
    summary = links.agg(
        F.expr(f"approx_top_k(link, {n_candidates}, {n_counters})").alias("top"),
        F.count("*").alias("n_total"),
    )
    link_counts = summary.select(F.inline("top").alias("link", "n_rows"), "n_total")
    return link_counts.filter(F.col("n_rows") >= 0.75 * support * F.col("n_total"))
