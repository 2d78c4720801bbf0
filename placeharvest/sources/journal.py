"""A write-ahead journal that limits repeated requests after an interrupted run or a task failure."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeharvest.sources import filesystem


class Journal:
    """Journal of the request/response exchanges for a table's next commit after ``version``.

    Tasks flush exchanges to small Parquet files in shared storage, keeping each link in one file.
    Each run writes to its own subfolder and reads those of interrupted runs at the same version.
    These files are never read again once the commit succeeds.

    An exchange is a tuple that starts with ``(link, attempt, is_final)``.
    """

    def __init__(self, folder: str, version: int):
        names = (entry.name for entry in filesystem.list_folder(folder))
        self._stopped = [
            filesystem.join(folder, name)
            for name in names
            if name.startswith(f"{version}-")
        ]
        self._own = filesystem.join(folder, f"{version}-{uuid.uuid4().hex}")

    def recovered(self, spark: SparkSession, schema: str) -> DataFrame | None:
        """Return one series of attempts per link from interrupted runs, or None without such runs."""
        if not self._stopped:
            return None
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        exchanges = reader.parquet(*map(filesystem.literal_glob, self._stopped))
        file_rank = F.rank().over(
            Window.partitionBy("link").orderBy("_metadata.file_name")
        )
        return (
            exchanges.withColumn("flush", file_rank).filter("flush = 1").drop("flush")
        )

    def replay(self, task_id: int, completed_links: set[str]) -> Iterator[tuple]:
        """Yield exchanges from the calling task's failed attempts, updating ``completed_links``."""
        folder = filesystem.join(self._own, str(task_id))
        for entry in sorted(filesystem.list_folder(folder)):
            with filesystem.open_file(filesystem.join(folder, entry.name)) as file:
                batch = [
                    row
                    for row in pq.read_table(file).to_pylist()
                    if row["link"] not in completed_links
                ]
            completed_links.update(row["link"] for row in batch)
            yield from (tuple(row.values()) for row in batch)

    def save(
        self,
        task_id: int,
        exchanges: Iterable[tuple],
        schema: pa.Schema,
        links_per_flush: int,
    ) -> Iterator[tuple]:
        """Write the calling task's exchanges in batches, yielding each only after it is saved."""
        for link_groups in batched(_group_by_finished_link(exchanges), links_per_flush):
            batch = list(chain.from_iterable(link_groups))
            location = filesystem.join(
                self._own, str(task_id), f"{uuid.uuid4().hex}.parquet"
            )
            table = pa.Table.from_struct_array(pa.array(batch, pa.struct(schema)))
            with filesystem.AtomicFileWriter(location, self._own) as stream:
                pq.write_table(table, stream)
            yield from batch

    def discard(self) -> None:
        """Delete this run's journal files. Call after the commit succeeds."""
        filesystem.remove_created_path(self._own)


def _group_by_finished_link(exchanges: Iterable[tuple]) -> Iterator[list[tuple]]:
    pending_by_link = defaultdict(list)
    for exchange in exchanges:
        link, _attempt, is_final, *_ = exchange
        pending_by_link[link].append(exchange)
        if is_final:
            yield pending_by_link.pop(link)
