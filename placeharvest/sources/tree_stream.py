"""Streaming source for new, appended or modified files under a set of root folders.

Spark's file source ignores names that start with ``.`` or ``_`` and never reprocesses a file.
Here an offset records each file's size and modification time, and a batch has one row per file
that differs between two offsets. A poll that finds no changes therefore starts no job.

Offsets are built in a single process and checkpointed in full, so the number of tracked files is
capped. For larger trees, each poll emits only the roots, to be listed on the cluster.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from placeharvest import cluster
from placeharvest.sources import listing

TRACKED_FILES = 20_000

_FILES_PER_TASK = 2_000
_IS_REGISTERED_KEY = "placeharvest.fileTree.isRegistered"


def read_tree(
    spark: SparkSession, roots: Iterable[str | None], base_dir: str | None = None
) -> DataFrame:
    """Return a stream of ``listing.LISTING_ENTRY_SCHEMA`` rows.

    ``kind`` is ``file``, or ``unreadable`` for a folder that cannot be listed. If the tree exceeds
    ``TRACKED_FILES``, its roots are emitted as ``unvisited`` instead.
    """
    if not spark.conf.get(_IS_REGISTERED_KEY, None):
        with cluster.package_on_path(spark):
            spark.dataSource.register(FileTree)
        spark.conf.set(_IS_REGISTERED_KEY, True)
    roots_json = json.dumps(listing.resolve_roots(spark, roots, base_dir))
    reader = spark.readStream.format(FileTree.name()).schema(
        listing.LISTING_ENTRY_SCHEMA
    )
    return reader.load(roots=roots_json, tracked=TRACKED_FILES)


class FileTree(DataSource):
    def streamReader(self, schema) -> "FileTreeReader":
        return FileTreeReader(
            json.loads(self.options["roots"]), int(self.options["tracked"])
        )


class FileTreeReader(DataSourceStreamReader):
    def __init__(self, roots: list, tracked: int):
        self._roots, self._tracked = roots, tracked

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Return the entries keyed by location.

        If the tree is too large to track, return its roots under new keys so every poll emits them.
        """
        entries = list(
            islice(listing.walk_roots(self._roots, self._tracked), self._tracked + 1)
        )
        if len(entries) <= self._tracked and all(
            kind != "unvisited" for *_, kind in entries
        ):
            return {entry[2]: entry for entry in sorted(entries)}
        return {
            uuid.uuid4().hex: (root, root, location, 0, 0, "unvisited")
            for root, location in self._roots
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        changed = (entry for key, entry in end.items() if start.get(key) != entry)
        return list(map(InputPartition, batched(changed, _FILES_PER_TASK))) or [
            InputPartition(())
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return map(tuple, partition.value)
