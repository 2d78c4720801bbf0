"""Scrape unlisted pages by following links from the seed pages, restricted to the seed hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.evaluation import prevent_inlining
from placeharvest.functions.urls import url_host
from placeharvest.operators import discovery
from placeharvest.operators.extraction import (
    PLACE_XPATHS,
    extract_places,
    responses_to_pages,
    repair_pages,
)
from placeharvest.operators.fetching import split_into_batches, with_outcomes
from placeharvest.operators.membership import BloomFilter
from placeharvest.operators.skew import skew_join
from placeharvest.schemas import PLACE_SCHEMA
from placeharvest.sources import filesystem
from placeharvest.sources.journal import Journal
from placeharvest.sources.store import Table
from placeharvest.sources.web import Web

_QUEUE_SCHEMA = "link string, round int, found_on string"
_VISITED_SCHEMA = (
    f"{_QUEUE_SCHEMA}, status string, http_status int, attempts int, poi {PLACE_SCHEMA}, final_url string,"
    " hrefs array<string>"
)


class Crawler:
    """A resumable breadth-first crawler that requests each URL once.

    ``queue`` gets one commit per round, containing that round's URLs. ``visits`` gets one commit
    per batch of ``rows_per_commit`` URLs, containing their outcomes, records and outgoing links.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        web: Web,
        rows_per_commit: int | None = None,
    ):
        location = filesystem.qualify_path(spark, state_dir)
        self.queue = Table(
            spark, filesystem.join(location, "queue"), _QUEUE_SCHEMA, ["link"]
        )
        self.visits = Table(spark, filesystem.join(location, "visits"), _VISITED_SCHEMA)
        self._spark, self._web = spark, web
        self._rows_per_commit = rows_per_commit or web.rows_per_commit

    def crawl(self, seeds: DataFrame) -> DataFrame:
        """Crawl until a round is empty and return all visits. Restarts use the original seeds."""
        if not self.queue.version():
            self.queue.append(seeds.select("link", F.lit(0).alias("round")).distinct())
        with cluster.scratch_space(self._spark):
            hosts = (
                self.queue.read()
                .filter("round = 0")
                .select(url_host("link").alias("host"))
            )
            hosts = cluster.stash(hosts.distinct())
            while self._finish_round(self.queue.version() - 1, hosts):
                pass
        return self.visits.read()

    def _finish_round(self, round_no: int, hosts: DataFrame) -> bool:
        """Visit a round's pending URLs and enqueue the next. Return False for an empty round."""
        frontier = _read_round(self.queue, round_no)
        if frontier.isEmpty():
            return False
        with cluster.scratch_space(self._spark):
            pending = cluster.stash(
                frontier.join(_read_round(self.visits, round_no), "link", "left_anti")
            )
            batch_size = self._rows_per_commit
            for batch, journal in split_into_batches(
                pending, pending.count(), batch_size, ["link"], self.visits
            ):
                with cluster.scratch_space(self._spark):
                    self.visits.append(self._visit(batch, journal))
            discovered = self._new_targets(_read_round(self.visits, round_no), hosts)
            self.queue.append(discovered.withColumn("round", F.lit(round_no + 1)))
        return True

    def _visit(self, links: DataFrame, journal: Journal) -> DataFrame:
        outcomes, responses = self._web.fetch(links, journal=journal)
        pages = repair_pages(
            responses_to_pages(responses),
            [*PLACE_XPATHS.values(), discovery.HREF_XPATH],
        )
        extracted = extract_places(
            pages.withColumn("hrefs", discovery.extract_hrefs())
        ).distinct()
        return skew_join(
            with_outcomes(links, outcomes), extracted, ["response_id"], "left"
        )

    def _new_targets(self, visits: DataFrame, hosts: DataFrame) -> DataFrame:
        pages = visits.selectExpr("link AS found_on", "final_url AS url", "hrefs")
        # This is a sort-based aggregation, and URLs sort much faster with a hash as the leading key.
        targets = (
            discovery.explode_link_targets(pages)
            .groupBy(F.hash("target"), F.col("target").alias("link"))
            .agg(F.min("found_on").alias("found_on"))
            .select(
                "link", "found_on", prevent_inlining(url_host("link")).alias("host")
            )
        )
        in_scope = cluster.stash(skew_join(targets, hosts, ["host"], "left_semi"))
        queued = BloomFilter(in_scope.select("link")).candidates(
            self.queue.read_near(in_scope)
        )
        return skew_join(in_scope, queued, ["link"], "left_anti")


def _read_round(table: Table, round_no: int) -> DataFrame:
    """Read a round, skipping ``round_no`` commits because each earlier round made at least one."""
    return table.read(after_version=round_no).filter(F.col("round") == round_no)
