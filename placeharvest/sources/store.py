"""Parquet tables with atomic commits.

Every write goes to a new subfolder, and is committed only once an empty marker file of the same
name exists in ``_commits``. The name encodes the folder's version range, and the folder supersedes
all others within that range. Folders are never overwritten or renamed, so commits are atomic on
object stores too. If two writers commit the same version, at least one fails.

A writer deletes the folders it has itself written and superseded, after a few more versions.
"""

import math
import re
import uuid
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeharvest import cluster
from placeharvest.operators.skew import max_row_per_key
from placeharvest.sources import filesystem

# Size-tiered compaction merges this many commits of one size class into one of the next. Even an
# unbounded stream then leaves few folders to read, and each row is rewritten O(log n) times.
COMMITS_PER_MERGE = 16

# Superseded folders are retained for this many versions, so that active readers can finish.
GRACE_VERSIONS = 8
N_BLOCKS = 4096

_COMMIT_NAME = re.compile(r"([0-9]+)-([0-9]+)-[0-9a-f]+")


class _Commit(NamedTuple):
    first: int
    last: int
    name: str

    @property
    def size_class(self) -> int:
        return round(math.log(self.last - self.first + 1, COMMITS_PER_MERGE))


class WriteConflict(RuntimeError):
    """Raised when another writer has committed to the table concurrently."""


class Table:
    """A versioned table. Writers may supply increasing ``version`` numbers to track progress.

    Rows are clustered into ``N_BLOCKS`` blocks by the hash of the ``block_by`` SQL expressions.
    Parquet statistics then let ``read_near`` skip irrelevant blocks. Unlike partitioning by block,
    this adds no extra files to a small commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, block_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, path)
        self._schema, self._block_by = schema, block_by
        # Maps each commit made by this instance to the last version at which it was live.
        self._own: dict[str, int] = {}

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((commit.last for commit in self._live_commits()), default=0)

    def read(self, after_version: int = 0) -> DataFrame:
        """Read the current snapshot, skipping folders with nothing newer than ``after_version``."""
        return self._read(
            [c.name for c in self._live_commits() if c.last > after_version]
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the blocks that the rows of ``df`` hash to, or all rows if ``block_by`` is empty."""
        return self._read([commit.name for commit in self._live_commits()], df)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Atomically append ``df`` and read back the written rows. Missing columns are null."""
        version = self._next_version(version)
        written = self._commit(self._stamped(df, version), version, version)
        self._merge_small_commits()
        return written

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from this table."""
        version = self._next_version(version)
        return self._commit(self._stamped(df, version), 1, version)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which can be deleted when no job is running."""
        live_names = {commit.name for commit in self._live_commits()}
        names = {
            entry.name for entry in filesystem.list_folder(self.location)
        } - live_names
        return sorted(self._at(name) for name in names if _COMMIT_NAME.fullmatch(name))

    def _next_version(self, wanted: int | None) -> int:
        current = self.version()
        if wanted is not None and wanted <= current:
            raise ValueError(f"{self.location} is already at version {current}")
        return wanted or current + 1

    def _merge_small_commits(self) -> None:
        latest, *older = reversed(self._live_commits())
        candidates = [
            latest,
            *takewhile(lambda commit: commit.size_class <= latest.size_class, older),
        ]
        if len(candidates) >= COMMITS_PER_MERGE:
            df = self._merged(
                [commit.name for commit in candidates], len(candidates) > len(older)
            )
            self._commit(
                self._stamped(df, latest.last), candidates[-1].first, latest.last, True
            )
            self._merge_small_commits()

    def _commit(
        self, df: DataFrame, first: int, last: int, is_compaction: bool = False
    ) -> DataFrame:
        name = f"{first:08d}-{last:08d}-{uuid.uuid4().hex[:12]}"
        schema = StructType.fromDDL(self._schema)
        missing_cols = dict.fromkeys(set(schema.names) - set(df.columns), F.lit(None))
        df = df.withColumns(missing_cols).to(schema)
        if self._block_by:
            df = df.select("*", self._block()).hint("rebalance", "_block")
            df = df.sortWithinPartitions("_block")
        df.write.parquet(self._at(name))
        self._mark_committed(name)
        # The marker is written before this check, so two writers can't both miss a conflict.
        if not is_compaction and any(
            c.name != name and c.last >= last for c in self._commits()
        ):
            self._remove(name)
            raise WriteConflict(
                f"another writer has committed version {last} of {self.location}"
            )
        self._own[name] = last
        self._remove_superseded(last)
        return self._read([name])

    def _mark_committed(self, name: str) -> None:
        filesystem.write_bytes(self._at("_commits", name), b"")

    def _remove_superseded(self, version: int) -> None:
        live_names = {commit.name for commit in self._live_commits()}
        for name, last_live_version in list(self._own.items()):
            if name in live_names:
                self._own[name] = version
            elif version - last_live_version > GRACE_VERSIONS:
                self._remove(name)
                del self._own[name]

    def _remove(self, own_commit_name: str) -> None:
        filesystem.remove_created_path(self._at("_commits", own_commit_name))
        filesystem.remove_created_path(self._at(own_commit_name))

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df

    def _merged(self, names: list[str], includes_oldest: bool) -> DataFrame:
        return self._read(names)

    def _block(self) -> Column:
        return F.expr(
            f"int(pmod(xxhash64({', '.join(self._block_by)}), {N_BLOCKS})) AS _block"
        )

    def _read(
        self, names: list[str], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        if not names:
            return cluster.local_table(self.spark, [], self._schema)
        folders = map(self._at, names)
        df = cluster.read_parquet(self.spark, f"{self._schema}, _block int", *folders)
        if self._block_by and lookup_keys is not None:
            blocks = [
                str(block)
                for (block,) in lookup_keys.select(self._block()).distinct().collect()
            ]
            df = df.filter(f"_block IS NULL OR _block IN ({', '.join(blocks) or '-1'})")
        return df.drop("_block")

    def _commits(self) -> set[_Commit]:
        entries = filesystem.list_folder(self._at("_commits"))
        matches = filter(
            None, (_COMMIT_NAME.fullmatch(entry.name) for entry in entries)
        )
        return {_Commit(int(match[1]), int(match[2]), match[0]) for match in matches}

    def _live_commits(self) -> list[_Commit]:
        live: list[_Commit] = []
        for commit in sorted(
            self._commits(), key=lambda commit: (commit.first, -commit.last)
        ):
            if not live or commit.first > live[-1].last:
                live.append(commit)
            elif (commit.first, commit.last) == (live[-1].first, live[-1].last):
                raise WriteConflict(
                    f"{self.location} has both {commit.name} and {live[-1].name}"
                )
        return live

    def _at(self, *names: str) -> str:
        return filesystem.join(self.location, *names)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where a new row supersedes the previous one.

    Write cost is proportional to the rows changed. Readers select the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        block_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, f"{schema}, _version bigint, _deleted boolean", block_by
        )
        self._keys = list(keys)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and read back the written rows."""
        return self.append(df, version)

    def revise(
        self, affected_keys: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Upsert ``df``, and delete any ``affected_keys`` that are missing from it."""
        deleted = self.lookup(affected_keys).join(df, self._keys, "left_anti")
        tombstones = deleted.select(*self._keys, F.lit(True).alias("_deleted"))
        self.upsert(tombstones.unionByName(df, allowMissingColumns=True), version)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``wanted``, filtering before deduplicating."""
        return self.read_near(wanted)

    def _read(
        self, names: list[str], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._latest(names, lookup_keys)
            .filter("_deleted IS NULL")
            .drop("_version", "_deleted")
        )

    def _latest(self, names: list[str], wanted: DataFrame | None = None) -> DataFrame:
        df = super()._read(names, wanted)
        if wanted is not None:
            df = df.join(wanted.select(*self._keys).distinct(), self._keys, "left_semi")
        return max_row_per_key(df, self._keys, ["_version"]) if len(names) > 1 else df

    def _merged(self, names: list[str], includes_oldest: bool) -> DataFrame:
        """Return the compacted rows, retaining tombstones as long as older commits exist."""
        return self._read(names) if includes_oldest else self._latest(names)

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.withColumn("_version", F.lit(version))
