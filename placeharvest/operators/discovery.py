"""Build the link graph of stored pages and discover new URLs from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest.functions.evaluation import prevent_inlining
from placeharvest.functions.markup import extract_attribute_values
from placeharvest.functions.status import has_page, is_redirect
from placeharvest.functions.text import strip
from placeharvest.functions.urls import (
    has_other_scheme,
    is_resolved_url,
    resolve_uri,
    parse_uri,
)
from placeharvest.operators.extraction import responses_to_pages, repair_pages
from placeharvest.operators.graphs import breadth_first_search

HREF_XPATH = "//a/@href"


def extract_hrefs() -> Column:
    return F.array_distinct(extract_attribute_values(F.col("xml"), "a", "href"))


def page_links(responses: DataFrame) -> DataFrame:
    """Return ``url``, ``fetched_at`` and the absolute ``target`` of each link to another page."""
    pages = repair_pages(
        responses_to_pages(responses, "url", "fetched_at"), [HREF_XPATH]
    )
    return explode_link_targets(
        pages.select(
            "url", "fetched_at", prevent_inlining(extract_hrefs()).alias("hrefs")
        )
    )


def explode_link_targets(pages: DataFrame) -> DataFrame:
    """Explode ``hrefs`` into one row per absolute HTTP(S) ``target``, excluding self-links."""
    page_columns = pages.drop("hrefs").columns
    href, relative = strip("href"), F.col("relative")
    parsed_href = F.when(~is_resolved_url(href), parse_uri(href))
    resolved_url = resolve_uri(F.col("base"), relative)
    target = F.when(relative.isNull(), F.substring_index(href, "#", 1)).otherwise(
        resolved_url
    )
    return (
        pages.withColumn("base", parse_uri("url"))
        .select(*page_columns, "base", F.explode("hrefs").alias("href"))
        .filter(~has_other_scheme(F.col("href")))
        .select(
            *page_columns,
            "base",
            "href",
            prevent_inlining(parsed_href).alias("relative")
        )
        .select(*page_columns, prevent_inlining(target).alias("target"))
        .filter(
            F.col("target").rlike(r"\Ahttps?://") & (F.col("target") != F.col("url"))
        )
    )


def discover_links(
    links: DataFrame, responses: DataFrame, known: DataFrame
) -> DataFrame:
    """Return the ``page_links`` targets missing from ``known.link``, with referrer counts."""
    targets = links.groupBy(F.col("target").alias("link")).agg(
        F.count_distinct("url").alias("n_referrers"),
        F.min("fetched_at").alias("first_seen_at"),
    )
    stored_links = (
        responses.filter(has_page()).select(F.col("url").alias("link")).distinct()
    )
    return (
        targets.join(known.select("link").distinct(), "link", "left_anti")
        .join(stored_links.withColumn("stored", F.lit(True)), "link", "left")
        .select(*targets.columns, F.col("stored").isNotNull().alias("stored"))
    )


def crawl_depth(seeds: DataFrame, links: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the minimum depth of each ``url`` reachable from the seeds via links and redirects."""
    redirects = responses.filter(is_redirect()).select("url", "redirect_to")
    edges = links.select("url", "target").union(redirects).toDF("source", "target")
    reachable = breadth_first_search(
        seeds.select(F.col("link").alias("node")).distinct(), edges
    )
    return reachable.withColumnRenamed("node", "url")
