"""List folders as a table of files.

Spark's built-in file sources are unsuitable: they skip empty files and names that start with
``.`` or ``_``, treat brackets as glob patterns, and hold the whole listing in one process.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.text import base_name
from placeharvest.sources import filesystem

# After listing this many entries, a task returns its unvisited folders to be repartitioned.
ENTRIES_PER_TASK = 20_000

_FOLDER_SCHEMA = "root_dir string, source_file string, location string"
LISTING_ENTRY_SCHEMA = (
    f"{_FOLDER_SCHEMA}, n_bytes bigint, modified_ns bigint, kind string"
)


class Listing(NamedTuple):
    """The ``files`` returned by ``scan_files``, and the ``path`` of each unreadable folder."""

    files: DataFrame
    unreadable_folders: DataFrame


def normalize_roots(roots: Iterable[str | None]) -> list[str]:
    """Return sorted, distinct roots without trailing slashes, ignoring null and empty values."""
    return sorted({str(root).rstrip("/") for root in roots if root} - {""})


def scan_files(
    spark: SparkSession, roots: Iterable[str | None], base_dir: str | None = None
) -> DataFrame:
    """Return one row per file under the roots, with its longest matching ``root_dir``.

    ``source_file`` is the root as given plus the file's relative path, and ``location`` is the
    path to read it from. If ``base_dir`` is set, roots are relative to it, so source names stay
    the same when the tree is moved.
    """
    return list_tree(spark, roots, base_dir).files


def list_tree(
    spark: SparkSession, roots: Iterable[str | None], base_dir: str | None = None
) -> Listing:
    root_rows = [
        (root, root, location)
        for root, location in resolve_roots(spark, roots, base_dir)
    ]
    walk = partial(_walk, frozenset(root for root, _, _ in root_rows), ENTRIES_PER_TASK)
    folders = cluster.local_table(spark, root_rows, _FOLDER_SCHEMA)
    entry_dfs = []
    while True:
        entries = cluster.stash(cluster.map_rows(folders, walk, LISTING_ENTRY_SCHEMA))
        entry_dfs.append(entries)
        unvisited = entries.filter("kind = 'unvisited'")
        if unvisited.isEmpty():
            break
        folders = unvisited.repartition(cluster.task_count(spark), "location")
    return build_listing(reduce(DataFrame.unionByName, entry_dfs))


def build_listing(entries: DataFrame) -> Listing:
    files = entries.filter("kind = 'file'").withColumn(
        "base_name", base_name("source_file")
    )
    return Listing(
        files.select(
            "source_file", "base_name", "root_dir", "n_bytes", "location", "modified_ns"
        ),
        entries.filter("kind = 'unreadable'").select(
            F.col("source_file").alias("path")
        ),
    )


def list_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name``, ``n_bytes`` and ``location`` of a folder's files, non-recursively."""
    folder_df = cluster.local_table(
        spark, [(filesystem.qualify_path(spark, folder),)], "location string"
    )
    schema = "file_name string, n_bytes bigint, location string"
    return cluster.stash(cluster.map_rows(folder_df, _list_files, schema))


def find_missing_roots(roots: Iterable[str | None], files: DataFrame) -> DataFrame:
    """Return the ``root_dir`` values that contain no files, including under nested roots."""
    roots = normalize_roots(roots)
    root_set = set(roots)
    root_pairs = [
        (prefix, root)
        for root in roots
        for prefix in _path_prefixes(root)
        if prefix in root_set
    ]
    used_roots = files.select(
        F.col("root_dir").alias("inner"), F.lit(True).alias("is_used")
    ).distinct()
    return (
        cluster.local_table(
            files.sparkSession, root_pairs, "root_dir string, inner string"
        )
        .join(used_roots, "inner", "left")
        .groupBy("root_dir")
        .agg(F.count("is_used").alias("n_used"))
        .filter("n_used = 0")
        .select("root_dir")
    )


def resolve_roots(
    spark: SparkSession, roots: Iterable[str | None], base_dir: str | None
) -> list[tuple[str, str]]:
    """Return each normalized root with its fully qualified location."""
    roots = normalize_roots(roots)
    if base_dir is None:
        return [(root, filesystem.qualify_path(spark, root)) for root in roots]
    base = filesystem.qualify_path(spark, base_dir)
    valid_roots = [
        root for root in roots if {"", ".", ".."}.isdisjoint(root.split("/"))
    ]
    return [(root, filesystem.join(base, root)) for root in valid_roots]


def walk_roots(
    resolved_roots: list[tuple[str, str]], entry_budget: int
) -> Iterator[tuple]:
    """Walk the roots in the current process, yielding ``LISTING_ENTRY_SCHEMA`` rows.

    Once ``entry_budget`` is exhausted, remaining subfolders are reported as unvisited.
    """
    folders = (
        {"root_dir": root, "source_file": root, "location": location}
        for root, location in resolved_roots
    )
    return _walk(frozenset(root for root, _ in resolved_roots), entry_budget, folders)


def _path_prefixes(path: str) -> list[str]:
    parts = path.split("/")
    return ["/".join(parts[: depth + 1]) for depth in range(len(parts))]


def _walk(
    roots: frozenset[str], entry_budget: int, folders: Iterator[dict]
) -> Iterator[tuple]:
    for folder in folders:
        root = folder["root_dir"]
        stack = [(folder["source_file"], folder["location"])]
        while stack:
            path, location = stack.pop()
            try:
                for entry in filesystem.list_folder(location):
                    entry_budget -= 1
                    name = filesystem.to_display_name(entry.name)
                    child = (f"{path}/{name}", filesystem.join(location, entry.name))
                    if not entry.is_folder:
                        yield root, *child, entry.n_bytes, entry.modified_ns, "file"
                    elif child[0] not in roots:
                        stack.append(child)
            except PermissionError:
                yield root, path, location, 0, 0, "unreadable"
            if entry_budget <= 0:
                break
        for child in stack:
            yield root, *child, 0, 0, "unvisited"


def _list_files(folders: Iterator[dict]) -> Iterator[tuple]:
    for folder in folders:
        for entry in filesystem.list_folder(folder["location"]):
            location = filesystem.join(folder["location"], entry.name)
            if not entry.is_folder and (
                name := filesystem.resolve_target_name(location)
            ):
                yield name, entry.n_bytes, location
