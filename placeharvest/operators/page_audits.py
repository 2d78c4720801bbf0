"""Data quality audits that diagnose empty or garbled extraction results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.charsets import (
    decode_as_declared,
    extract_header_charset,
    is_utf8,
)
from placeharvest.functions.evaluation import prevent_inlining
from placeharvest.functions.places import count_non_empty_fields, flatten_place
from placeharvest.functions.status import has_page
from placeharvest.functions.times import to_utc_date
from placeharvest.operators.extraction import (
    PLACE_XPATHS,
    count_matches,
    extract_fields,
    extract_places,
    responses_to_pages,
)
from placeharvest.operators.selectors import USABLE, Selector


def selector_report(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Report each selector's verdict and, if usable, how many pages and nodes it matches."""
    usable = [selector for selector in selectors if selector.verdict == USABLE]
    counts = (
        count_matches(pages, usable)
        .groupBy("selector_id")
        .agg(
            F.count_if(F.col("n_matches") > 0).alias("n_pages"),
            F.sum("n_matches").alias("n_matches"),
        )
    )
    verdicts = cluster.local_table(
        pages.sparkSession,
        [
            (selector.selector_id, selector.field, selector.verdict)
            for selector in selectors
        ],
        "selector_id bigint, field string, verdict string",
    )
    default_count = F.when(F.col("verdict") == USABLE, 0)
    totals = {
        name: F.coalesce(name, default_count) for name in ("n_pages", "n_matches")
    }
    return verdicts.join(counts, "selector_id", "left").withColumns(totals)


def detect_selector_drift(
    responses: DataFrame,
    prior_days: int = 7,
    min_pages: int = 3,
    min_prior_pages: int = 10,
) -> DataFrame:
    """Compute the name fill rate per host and day, flagging days below half the trailing rate."""
    pages = responses_to_pages(
        responses, "host", to_utc_date("fetched_at").alias("day")
    )
    daily_counts = (
        extract_fields(pages, {"name": PLACE_XPATHS["name"]})
        .distinct()
        .groupBy("host", "day")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(F.col("name") != "").alias("n_named"),
        )
    )
    prior_window = (
        Window.partitionBy("host")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    n_pages, n_named, prior_pages, prior_named = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("n_pages", "n_named", "prior_pages", "prior_named")
    )
    has_halved = n_named * prior_pages * 2 < prior_named * n_pages
    has_enough_pages = (n_pages >= min_pages) & (prior_pages >= min_prior_pages)
    return (
        daily_counts.withColumn(
            "prior_pages", F.coalesce(F.sum("n_pages").over(prior_window), F.lit(0))
        )
        .withColumn(
            "prior_named", F.coalesce(F.sum("n_named").over(prior_window), F.lit(0))
        )
        .select(
            *daily_counts.columns,
            (F.col("n_named") / F.col("n_pages")).alias("named_rate"),
            "prior_pages",
            F.try_divide("prior_named", "prior_pages").alias("prior_rate"),
            (has_enough_pages & has_halved).alias("drifted"),
        )
    )


def summarize_blank_pages(responses: DataFrame) -> DataFrame:
    """Summarize pages where all six extracted fields are empty, by host and headline."""
    paths = {**PLACE_XPATHS, "headline": "//h1/text()"}
    return (
        extract_places(
            responses_to_pages(responses, "url", "host", "fetched_at"), paths
        )
        .select("*", *flatten_place())
        .filter(count_non_empty_fields() == 0)
        .select("host", "headline", "response_id", "url", "fetched_at")
        .distinct()
        .groupBy("host", "headline")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_distinct("url").alias("n_urls"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            F.min("response_id").alias("example_response_id"),
        )
    )


def charset_audit(responses: DataFrame) -> DataFrame:
    """Compute the fraction of pages that are not valid UTF-8, per host and declared charset."""
    return (
        responses.filter(has_page())
        .select(
            "response_id",
            "host",
            extract_header_charset("content_type").alias("charset"),
            is_utf8(F.col("body")).alias("is_utf8"),
        )
        .distinct()
        .groupBy("host", "charset")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(~F.col("is_utf8")).alias("n_not_utf8"),
        )
        .withColumn("not_utf8_rate", F.col("n_not_utf8") / F.col("n_pages"))
    )


def recover_misdecoded_records(responses: DataFrame) -> DataFrame:
    """Extract records from pages that are not UTF-8 but are valid in a declared ``charset``."""
    decoded = prevent_inlining(decode_as_declared(F.col("body"), F.col("content_type")))
    pages = (
        responses.filter(has_page() & ~is_utf8(F.col("body")))
        .select("response_id", "url", decoded.alias("decoded"))
        .select(
            "response_id", "url", "decoded.charset", F.col("decoded.text").alias("html")
        )
        .filter(F.col("charset").isNotNull())
    )
    return (
        extract_places(pages)
        .distinct()
        .select("response_id", "url", "charset", *flatten_place())
    )
