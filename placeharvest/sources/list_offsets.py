"""Track the scraped offset of each link list, so that reruns parse only new data."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.sources import filesystem
from placeharvest.sources.csv_files import CHECKPOINT_SCHEMA
from placeharvest.sources.link_files import REJECTED_SCHEMA, UNREADABLE, LinkFiles
from placeharvest.sources.store import KeyedTable

_OFFSETS_SCHEMA = f"source_file string, seen_bytes bigint, seen_ns bigint, reason string, mark {CHECKPOINT_SCHEMA}"


class ListChanges(NamedTuple):
    """The ``unread`` parts of link lists, if any, and the unchanged lists ``still_rejected``."""

    unread: LinkFiles | None
    still_rejected: DataFrame


class ListOffsets(KeyedTable):
    """Table of each link list's last seen size, modification time and checkpoint (``mark``).

    The checkpoint points just past the last line break. A list with unchanged size and modification
    time is not opened. One that has grown resumes from its checkpoint if the fingerprint of the
    preceding bytes still matches. Any other list is read from the beginning.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _OFFSETS_SCHEMA, ["source_file"], ["source_file"])

    def changes(self, files: DataFrame) -> ListChanges:
        """Detect changes by comparing a materialized file listing with the stored offsets."""
        if not self.version():
            new_files = files.withColumn("mark", F.lit(None).cast(CHECKPOINT_SCHEMA))
            return ListChanges(
                LinkFiles(new_files),
                cluster.local_table(self.spark, [], REJECTED_SCHEMA),
            )
        # Retry unreadable files: permissions can change without affecting size or modification time.
        is_unchanged = F.expr(
            f"n_bytes <=> seen_bytes AND modified_ns <=> seen_ns AND NOT reason <=> '{UNREADABLE}'"
        )
        offset = F.expr("CASE WHEN n_bytes > seen_bytes THEN mark.offset END")
        cluster.ship_package(self.spark)
        current_fingerprint = F.arrow_udf(filesystem.fingerprints, "bigint")(
            "location", offset
        )
        checkpoint = F.when(
            current_fingerprint == F.col("mark.fingerprint"), F.col("mark")
        )
        files_with_offsets = files.join(self.lookup(files), "source_file", "left")
        file_status = cluster.stash(
            files_with_offsets.withColumns(
                {"is_same": is_unchanged, "mark": checkpoint}
            )
        )
        changed_files = file_status.filter("NOT is_same").select(*files.columns, "mark")
        rejected_files = file_status.filter("is_same AND reason IS NOT NULL")
        return ListChanges(
            None if changed_files.isEmpty() else LinkFiles(changed_files),
            rejected_files.selectExpr("'file' kind", "source_file path", "reason"),
        )

    def advance(self, link_files: LinkFiles) -> None:
        """Commit offsets once all rows are in the ledger. Rejected lists keep their old checkpoint."""
        processed_files = link_files.files.withColumnRenamed("mark", "old").join(
            link_files.marks(), "source_file"
        )
        checkpoint_expr = "CASE WHEN reason IS NULL THEN mark ELSE old END mark"
        last_seen_exprs = "n_bytes seen_bytes", "modified_ns seen_ns"
        self.upsert(
            processed_files.selectExpr(
                "source_file", *last_seen_exprs, "reason", checkpoint_expr
            )
        )

    def forget(self, sources: DataFrame) -> None:
        """Reset the offset of each ``source_file`` so that it is next read from the beginning."""
        if self.version():
            self.upsert(sources.select("source_file").distinct())
