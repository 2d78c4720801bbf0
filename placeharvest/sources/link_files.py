"""Read and write link lists: CSV files with a ``link`` column anywhere in their header."""

import re
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.csv_text import csv_header, csv_line
from placeharvest.functions.text import null_to_empty
from placeharvest.operators.skew import skew_join
from placeharvest.sources import filesystem
from placeharvest.sources.csv_files import CsvFiles
from placeharvest.sources.listing import Listing, list_tree, find_missing_roots
from placeharvest.sources.text_files import write_files

LINK_COLUMN = "link"
REJECTED_SCHEMA = "kind string, path string, reason string"
UNREADABLE = "unreadable"


class LinkFiles:
    """Reader that loads link rows from a ``scan_files`` result and reports rejected files."""

    def __init__(
        self,
        files: DataFrame,
        unreadable_folders: DataFrame | None = None,
        roots: Iterable[str | None] = (),
        column: str = LINK_COLUMN,
    ):
        self.files = files
        self._unreadable_folders = unreadable_folders
        self._roots = list(roots)
        column_pattern = rf"\A{re.escape(column)}\z"
        self._csv = CsvFiles(
            files.withColumnRenamed("source_file", "file"), wanted=[column_pattern]
        )

    @classmethod
    def below(
        cls,
        spark: SparkSession,
        roots: Iterable[str | None],
        base_dir: str | None = None,
        column: str = LINK_COLUMN,
    ) -> Self:
        roots = list(roots)
        return cls(*list_tree(spark, roots, base_dir), roots, column)

    def load(self, path: str | None = None) -> DataFrame:
        """Write ``source_file``, ``row_no`` and ``link`` to a table, by default a temporary one.

        Every record gets a row number. Its link is null if the field is empty or missing.
        """
        links = self._csv.column(where=_rejection_reason().isNull()).select(
            F.col("file").alias("source_file"),
            "row_no",
            F.nullif("value", F.lit("")).alias("link"),
        )
        return cluster.write_table(links, path) if path else cluster.stash(links)

    def records(self) -> DataFrame:
        """Like ``load``, plus all ``fields``, padded or truncated to match the header (row 0)."""
        records = cluster.stash(self._csv.records(where=_rejection_reason().isNull()))
        headers = records.filter("record_no = 1").selectExpr(
            "file", "size(fields) width"
        )
        layouts = headers.join(
            self._csv.facts().selectExpr("file", "int(index) index"), "file"
        )
        column_indices = F.sequence(F.lit(0), F.col("width") - 1)
        return skew_join(records, layouts, ["file"]).select(
            F.col("file").alias("source_file"),
            (F.col("record_no") - 1).alias("row_no"),
            F.nullif(F.get("fields", "index"), F.lit("")).alias("link"),
            F.transform(
                column_indices, lambda i: null_to_empty(F.get("fields", i))
            ).alias("fields"),
        )

    def marks(self) -> DataFrame:
        """Return each ``source_file``'s read checkpoint (``mark``) and any rejection ``reason``."""
        file_metadata = self._csv.facts().withColumnRenamed("file", "source_file")
        return file_metadata.select(
            "source_file", "mark", _rejection_reason().alias("reason")
        )

    def rejected_inputs(self, path: str | None = None) -> DataFrame:
        """Return ``kind``, ``path`` and ``reason`` for each rejected input.

        This covers unusable files, unreadable folders and roots without files. If ``path`` is
        given, the result is also written there as a table.
        """
        rejected_files = self.marks().filter("reason IS NOT NULL")
        rejected = _select_rejections(
            rejected_files, "file", "source_file", F.col("reason")
        )
        if self._unreadable_folders is not None:
            listing = Listing(self.files, self._unreadable_folders)
            rejected = rejected.union(get_rejected_folders(listing, self._roots))
        return cluster.write_table(rejected, path) if path else rejected


def get_rejected_folders(
    listing: Listing, roots: Sequence[str | None] = ()
) -> DataFrame:
    """Return the unreadable folders and any ``roots`` that contain no files."""
    rejected = _select_rejections(
        listing.unreadable_folders, "folder", "path", F.lit(UNREADABLE)
    )
    if not roots:
        return rejected
    missing_roots = find_missing_roots(roots, listing.files)
    return rejected.union(
        _select_rejections(missing_roots, "root", "root_dir", F.lit("missing"))
    )


def write_link_files(links: DataFrame, folder: str) -> DataFrame:
    """Write one link list per ``file_no``, in ``row_no`` order, and return the manifest."""
    folder = filesystem.qualify_path(links.sparkSession, folder)
    file_name = F.format_string("links_%06d.csv", "file_no")
    lines = links.select(
        file_name.alias("file"),
        F.concat(F.lit(filesystem.join(folder, "")), file_name).alias("location"),
        F.col("row_no").alias("line_no"),
        csv_line(["link"]).alias("text"),
    )
    return write_files(lines, csv_header([LINK_COLUMN]))


def _rejection_reason() -> Column:
    return (
        F.when(~F.col("is_readable"), UNREADABLE)
        .when(~F.col("is_utf8"), "not_utf8")
        .when(F.col("open_quote"), "open_quote")
        .when(F.col("n_records") == 0, "empty")
        .when(F.col("index").isNull(), "no_link_column")
    )


def _select_rejections(
    df: DataFrame, kind: str, path_column: str, reason: Column
) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        F.col(path_column).alias("path"),
        reason.alias("reason"),
    )
