"""Incrementally sync detail files with a ledger."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.csv_text import csv_line
from placeharvest.operators.ledger import flat_records
from placeharvest.operators.ordering import with_position
from placeharvest.operators.skew import skew_join
from placeharvest.schemas import PLACE_FIELDS, ROW_KEY
from placeharvest.sources import filesystem
from placeharvest.sources.detail_files import (
    DETAIL_HEADER,
    detail_lines,
    detail_location,
    write_details,
)
from placeharvest.sources.ledger import Ledger
from placeharvest.sources.store import KeyedTable
from placeharvest.sources.text_files import (
    MANIFEST_SCHEMA,
    IncrementalUpdate,
    compute_tail_checksums,
    write_files,
)


class DetailExport:
    """The detail files in ``out_dir``, with a ``manifest`` of their paths, sizes and checksums."""

    def __init__(self, ledger: Ledger, out_dir: str):
        self._ledger = ledger
        self._out_dir = filesystem.qualify_path(ledger.spark, out_dir)
        location = filesystem.join(self._out_dir, "_manifest")
        self.manifest = KeyedTable(ledger.spark, location, MANIFEST_SCHEMA, ["file"])
        if self.manifest.version() > ledger.version():
            raise ValueError(f"{out_dir} was written from another state folder")

    def refresh(self, changed_rows: DataFrame | None = None) -> None:
        """Update the files to the ledger's version, completing any interrupted refresh.

        A rewritten ledger is treated as entirely new unless ``changed_rows`` is provided.
        """
        exported_version = self.manifest.version()
        ledger_version = self._ledger.version()
        commit = partial(self.manifest.upsert, version=ledger_version)
        if 0 < exported_version < ledger_version:
            changed_rows = (
                self._ledger.changed_rows(exported_version)
                if changed_rows is None
                else changed_rows
            )
            self._revise(changed_rows, commit)
        elif exported_version < ledger_version:
            write_details(flat_records(self._ledger.read()), self._out_dir, commit)

    def _revise(
        self, changed_rows: DataFrame, commit: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Re-encode each changed file from its first changed chunk, reading only those blocks."""
        changed_lines = changed_rows.select(*ROW_KEY).toDF("file", "line_no")
        with cluster.scratch_space(changed_rows.sparkSession):
            update = IncrementalUpdate(
                self.manifest.lookup(changed_lines), changed_lines
            )
            entries = self._ledger.read_near(update.first_lines().toDF(*ROW_KEY))
            lines = detail_lines(
                flat_records(update.due(entries, *ROW_KEY)), self._out_dir
            )
            update.write(lines, DETAIL_HEADER, commit)


class DetailFolder:
    """Syncs detail files with a table of entries one run at a time, without persisting state.

    If ``out_dir`` is omitted, this object creates the folder and deletes any file left with no
    records. In a caller-provided folder nothing is deleted, and such a file keeps its header.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self._spark, self._is_own = spark, out_dir is None
        self.location = cluster.resolve_output_folder(spark, out_dir)

    def export(self, entries: DataFrame) -> DataFrame:
        """Write all files from scratch and return their manifest."""
        return write_details(flat_records(entries), self.location, cluster.keep)

    def apply_run(
        self, manifest: DataFrame, previous_entries: DataFrame, run: DataFrame
    ) -> DataFrame:
        """Apply ``run`` to the files in ``manifest``, which were exported from ``previous_entries``.

        Only records at or after a source's first attempted row are compared. A file is modified
        only if its bytes change, and only from its first changed record onward. An interrupted
        update is safe to retry.

        Returns one row per source that has records before or after the update: the ``action``, the
        record counts ``n_before``, ``n_after`` and ``n_kept``, and, read back from the file, its
        ``n_bytes`` and the ``tail_sha256`` of the bytes after the retained records.
        """
        with cluster.scratch_space(self._spark):
            changes, tail_lines = _diff_against_manifest(
                manifest, previous_entries, run
            )
            location = detail_location(self.location)
            changes = changes.withColumns(
                {"file": F.col("source_file"), "location": location}
            )
            should_delete = (F.col("action") == "removed") & self._is_own
            modified = changes.filter((F.col("action") != "unchanged") & ~should_delete)
            # The empty line forces a write even if nothing follows a file's retained records.
            lines = tail_lines.union(
                modified.select("source_file", F.lit(0), F.lit(""))
            )
            lines = lines.select("source_file", location, "position", "text")
            prefix_exprs = (
                "location kept_at",
                "if(n_kept > 0, keep_bytes, 0) keep_bytes",
                "'' seam",
            )
            append_positions = modified.selectExpr(
                "file", *prefix_exprs, "n_kept < n_before is_cut"
            )
            lines = lines.toDF("file", "location", "line_no", "text")
            write_files(lines, DETAIL_HEADER, append_positions, cluster.stash)
            cluster.map_rows(
                changes.filter(should_delete), _delete_files, "file string"
            ).count()
            report = changes.join(
                compute_tail_checksums(changes.filter("n_after > 0")), "file", "left"
            )
            count_cols = ("n_before", "n_after", "n_kept", "n_bytes")
            report = cluster.keep(
                report.select("source_file", "action", *count_cols, "tail_sha256")
            )
        unaffected = manifest.join(
            report, F.col("file") == F.col("source_file"), "left_anti"
        )
        count_cols = ("n_lines", "n_lines", "n_lines", "n_bytes")
        return report.union(
            unaffected.selectExpr("file", "'unchanged'", *count_cols, "sha2('', 256)")
        )


def _delete_files(owned_files: Iterator[dict]) -> Iterator[tuple]:
    for file in owned_files:
        filesystem.remove_created_file(file["location"])
        yield (file["file"],)


def _diff_against_manifest(
    manifest: DataFrame, previous_entries: DataFrame, run: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each file's change summary and its new lines from the first changed record onward."""
    first_rows = run.groupBy("source_file").agg(F.min("row_no").alias("first_row"))
    affected = skew_join(previous_entries, first_rows, ["source_file"]).filter(
        "row_no >= first_row"
    )
    affected = affected.drop("first_row")
    old_lines, new_lines = (
        with_position(_to_csv_lines(entries), ["source_file"], ["row_no"]).drop(
            "row_no"
        )
        for entries in (affected, affected.unionByName(run))
    )
    joined = new_lines.join(
        old_lines.withColumnRenamed("text", "was"), ["source_file", "position"], "full"
    )
    joined = cluster.stash(joined)
    changed_lines = joined.filter("NOT text <=> was")
    first_changes = changed_lines.groupBy("source_file").agg(
        F.min("position").alias("fork")
    )
    joined = skew_join(joined, first_changes, ["source_file"], "left")

    is_retained = F.coalesce(F.col("position") < F.col("fork"), F.lit(True))
    dropped, added = (F.when(~is_retained, F.col(name)) for name in ("was", "text"))
    diff_stats = joined.groupBy("source_file").agg(
        F.count(dropped).alias("n_dropped"),
        F.count(added).alias("n_added"),
        F.sum(F.octet_length(dropped)).alias("dropped_bytes"),
    )
    action = (
        F.when(F.col("n_before") == 0, "created")
        .when(F.col("n_after") == 0, "removed")
        .when(F.col("n_kept") < F.col("n_before"), "rewritten")
        .when(F.col("n_kept") < F.col("n_after"), "appended")
        .otherwise("unchanged")
    )
    files = diff_stats.join(manifest, F.col("file") == F.col("source_file"), "left")
    changes = files.selectExpr(
        "source_file",
        "coalesce(n_lines, 0) n_before",
        "n_before - n_dropped n_kept",
        "n_kept + n_added n_after",
        f"coalesce(n_bytes, {len(DETAIL_HEADER)}) - coalesce(dropped_bytes, 0) keep_bytes",
    )
    tail_lines = joined.filter(added.isNotNull()).select(
        "source_file", "position", "text"
    )
    return cluster.stash(changes.withColumn("action", action)), tail_lines


def _to_csv_lines(entries: DataFrame) -> DataFrame:
    return flat_records(entries).select(*ROW_KEY, csv_line(PLACE_FIELDS).alias("text"))
