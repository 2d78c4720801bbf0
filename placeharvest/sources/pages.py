"""Look up stored pages by id without shuffling their bodies.

A job that reads a response table once scans it directly. For jobs that do a lookup in every
batch, the pages are written once to a table bucketed by id. Buckets can be large, so each is
split into small row groups with a Bloom filter on the id.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.status import has_page
from placeharvest.operators.membership import BloomFilter
from placeharvest.sources import filesystem

PAGE_SCHEMA = (
    "response_id bigint, url string, fetched_at timestamp, http_status int, n_bytes bigint,"
    " body binary"
)

ROW_GROUP_BYTES = 8 << 20
MAX_LISTED_IDS = 400_000

_BUCKET_FOLDER = re.compile(r"([0-9]+)-buckets")
# With more ids per row group than this, over 98% of the row groups must be read anyway.
_PRUNING_IDS_PER_GROUP = 4
# Bloom filters assume this compressed page size, and must stay selective for thousands of ids.
_SMALL_PAGE_BYTES, _FALSE_HITS_PER_ID = 512, 1e-6


class Pages(Protocol):
    """A source of HTTP 200 responses, as ``PAGE_SCHEMA`` rows."""

    def read(self) -> DataFrame:
        """Return all pages."""

    def pick(self, requested_ids: DataFrame) -> DataFrame:
        """Return a superset of the pages whose ``response_id`` is in ``requested_ids``.

        ``requested_ids`` must be materialized.
        """


class ScannedPages:
    """Pages from any response table, including duplicates. Every lookup is a full scan."""

    def __init__(self, responses: DataFrame):
        self._responses = responses

    def read(self) -> DataFrame:
        n_bytes = (
            F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("n_bytes")
        )
        pages = self._responses.filter(has_page())
        return pages.select(
            "response_id", "url", "fetched_at", "http_status", n_bytes, "body"
        )

    def pick(self, requested_ids: DataFrame) -> DataFrame:
        """Prefilter the pages with a Bloom filter.

        Callers should drop false positives with a join once the rows are narrow.
        """
        candidates = BloomFilter(requested_ids.select("response_id")).candidates(
            self.read()
        )
        return cluster.use_all_cores(candidates, scan=self.read())


class PageTable:
    """Deduplicated pages in a Parquet table that is bucketed and sorted by ``response_id``.

    ``path`` defaults to a new shared folder. The first ``add`` fixes the bucket count:
    ``n_buckets`` if given, otherwise one per input file and at least one per task.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, n_buckets: int | None = None
    ):
        self._spark = spark
        self.location = cluster.resolve_output_folder(spark, path)
        names = (entry.name for entry in filesystem.list_folder(self.location))
        folder_match = next(filter(None, map(_BUCKET_FOLDER.fullmatch, names)), None)
        self._n_buckets = int(folder_match[1]) if folder_match else n_buckets

    def add(self, responses: DataFrame, requested_ids: DataFrame | None = None) -> None:
        """Insert new pages, optionally only those whose id is in ``requested_ids``.

        This is the only time page bodies are shuffled. An interrupted call is safe to retry.
        """
        self._n_buckets = self._n_buckets or _bucket_count(responses)
        pages = ScannedPages(responses).read().dropDuplicates(["response_id"])
        if requested_ids is not None:
            pages = self._among(pages, requested_ids)
        if any(filesystem.list_folder(self._folder())):
            existing_ids = self.read().select("response_id").hint("shuffle_hash")
            pages = pages.join(existing_ids, "response_id", "left_anti")
        # Deduplication already yields one partition per bucket, so the write needs no shuffle.
        shuffle_conf = {"spark.sql.shuffle.partitions": self._n_buckets}
        with cluster.settings(
            self._spark, shuffle_conf
        ), self._catalogued() as table_name:
            pages.write.insertInto(table_name)

    def catch_up(self, responses: DataFrame) -> None:
        """Incrementally load new pages from ``responses``. If there are none, no body is read."""
        if not self._n_buckets:
            self.add(responses)
            return
        source_pages = ScannedPages(responses)
        with cluster.scratch_space(self._spark):
            ids = source_pages.read().select("response_id").distinct()
            new_ids = cluster.stash(ids.join(self.read(), "response_id", "left_anti"))
            if not new_ids.isEmpty():
                self.add(source_pages.pick(new_ids))

    def read(self) -> DataFrame:
        if not self._n_buckets:
            return cluster.local_table(self._spark, [], PAGE_SCHEMA)
        with self._catalogued() as table_name:
            return self._spark.table(table_name)

    def pick(self, requested_ids: DataFrame) -> DataFrame:
        """Return exactly the requested pages, pruning row groups if there are few distinct ids.

        At most ``MAX_LISTED_IDS`` are pushed down as a filter. Larger sets use an equivalent join.
        """
        max_ids = min(_PRUNING_IDS_PER_GROUP * self._row_group_count(), MAX_LISTED_IDS)
        ids = requested_ids.select("response_id").dropna().distinct().take(max_ids + 1)
        if len(ids) > max_ids > 0:
            return self._among(self.read(), requested_ids)
        id_literals = ", ".join(f"{response_id:d}L" for (response_id,) in ids)
        return self.read().filter(f"response_id IN ({id_literals or 'NULL'})")

    def _among(self, pages: DataFrame, requested_ids: DataFrame) -> DataFrame:
        """Filter pages with a hash join on co-partitioned ids, avoiding a page shuffle or sort."""
        ids = requested_ids.select("response_id").dropna().distinct()
        ids = ids.repartition(self._n_buckets, "response_id").hint("shuffle_hash")
        return pages.join(ids, "response_id")

    def _row_group_count(self) -> int:
        """Estimate the number of row groups from the file sizes."""
        entries = filesystem.list_folder(self._folder())
        sizes = (entry.n_bytes for entry in entries if entry.name.endswith(".parquet"))
        return sum(math.ceil(size / ROW_GROUP_BYTES) for size in sizes)

    def _folder(self) -> str:
        return filesystem.join(self.location, f"{self._n_buckets}-buckets")

    @contextmanager
    def _catalogued(self) -> Iterator[str]:
        """Temporarily register the table in the catalog and yield its name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it
        keeps the files.
        """
        table_name = f"pages_{uuid.uuid4().hex}"
        parquet_options = {
            "block.size": ROW_GROUP_BYTES,
            "bloom.filter.enabled#response_id": "true",
            "bloom.filter.expected.ndv#response_id": ROW_GROUP_BYTES
            // _SMALL_PAGE_BYTES,
            "bloom.filter.fpp#response_id": _FALSE_HITS_PER_ID,
        }
        options_sql = ", ".join(
            f"'parquet.{key}' '{value}'" for key, value in parquet_options.items()
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({PAGE_SCHEMA}) USING parquet OPTIONS ({options_sql})"
            f" CLUSTERED BY (response_id) SORTED BY (response_id) INTO {self._n_buckets} BUCKETS"
            " LOCATION :folder",
            {"folder": filesystem.literal_glob(filesystem.make_folder(self._folder()))},
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _bucket_count(responses: DataFrame) -> int:
    spark = responses.sparkSession
    n_buckets = max(len(responses.inputFiles()), cluster.task_count(spark))
    return min(n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
