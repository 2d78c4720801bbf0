"""Write text files with deterministic names, contents and line order.

Spark's writers generate their own file names and use a single task per file, including the sort.
This module sorts and encodes lines in bounded chunks (``pieces`` in the manifest) across the
cluster. Only the final step runs per file: it concatenates the chunks in constant memory and
renames the result into place. Readers never see a partial file, and task retries are idempotent.

Append-only changes are written in place, after the last committed offset, if the file system
supports it. Readers that stop at the committed length never see a partial line.
"""

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.sources import filesystem

LINES_PER_PIECE = 20_000

MANIFEST_SCHEMA = (
    "file string, location string, n_lines bigint, n_bytes bigint, sha256 string,"
    " crc32 bigint, fingerprint bigint,"
    " pieces array<struct<piece_no: bigint, last_line: bigint, n_lines: bigint, n_bytes: bigint>>"
)
FILE_END_SCHEMA = "file string, kept_at string, keep_bytes bigint, seam string"

_CHUNK_KEY = ("file", "location", "section", "piece_no")
_CHUNK_SCHEMA = (
    "file string, location string, section string, piece_no bigint,"
    " spool string, start bigint, end bigint, n_lines bigint, last_line bigint"
)


def write_files(
    lines: DataFrame,
    header: bytes = b"",
    existing: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] = cluster.checkpoint,
) -> DataFrame:
    """Write each ``file`` in ``lines`` to its ``location`` and return ``MANIFEST_SCHEMA`` rows.

    ``text`` is one line, including its terminator. Lines are ordered by ``section`` (optional),
    then by ``line_no``, which is unique within a section and may have gaps. An empty ``text`` does
    not count as a line, but still causes its file to be written.

    Pass ``existing`` to append. For each ``file`` it provides ``kept_at`` (the current location),
    ``keep_bytes`` (the length of the prefix to retain) and ``seam`` (the separator to write after
    that prefix). It may also provide ``kept_crc32`` and ``is_cut``, which marks a file whose
    committed bytes are truncated and which must therefore be replaced entirely. ``header`` is
    written only if no prefix is retained.

    ``store`` is the action that runs the job and persists the manifest, whose ``n_lines`` and
    ``pieces`` cover only the new data. A file appended in place is not read back, so its
    ``sha256`` is null and its ``crc32`` is updated incrementally.
    """
    spark = lines.sparkSession
    n_tasks = cluster.task_count(spark)
    if "section" not in lines.columns:
        lines = lines.withColumn("section", F.lit(""))
    encoded_chunks = (
        lines.withColumn("piece_no", _chunk_number())
        .repartition(n_tasks, *_CHUNK_KEY)
        .groupBy(*_CHUNK_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
        .select(
            *_CHUNK_KEY,
            F.array_join("lines.text", "").cast("binary").alias("content"),
            F.size(F.array_remove("lines.text", "")).alias("n_lines"),
            F.array_max("lines.line_no").alias("last_line"),
        )
    )
    with filesystem.temporary_folder(cluster.get_shared_folder(spark)) as spool_folder:
        chunks = cluster.map_rows(
            encoded_chunks, partial(_spool_chunks, spool_folder), _CHUNK_SCHEMA
        )
        if existing is not None:
            optional_columns = (
                name for name in existing.columns if name in ("kept_crc32", "is_cut")
            )
            append_offsets = existing.select(
                "file", "kept_at", "keep_bytes", "seam", *optional_columns
            )
            chunks = chunks.join(append_offsets, "file", "left")
            chunks = chunks.withColumn("location", F.coalesce("kept_at", "location"))
        chunks_by_file = chunks.repartition(n_tasks, "file").sortWithinPartitions(
            *_CHUNK_KEY
        )
        return store(
            cluster.map_rows(
                chunks_by_file,
                partial(_assemble_files, header, spool_folder),
                MANIFEST_SCHEMA,
            )
        )


class IncrementalUpdate:
    """Plans and applies an incremental update to the files in a ``manifest``.

    ``changed_lines`` holds the ``file`` and ``line_no`` of each added or modified line. Bytes
    before a file's first changed chunk are retained, and appending lines invalidates no chunk. A
    file whose prefix no longer matches the manifest is rewritten from scratch.
    """

    def __init__(self, manifest: DataFrame, changed_lines: DataFrame):
        changed_files = changed_lines.groupBy("file").agg(
            F.collect_set(_chunk_number()).alias("touched"),
            F.min("line_no").alias("first_line"),
        )
        fingerprint_matches = F.col("fingerprint") == F.col("found")
        chunks = F.coalesce("pieces", F.array())
        retained_chunks = F.filter(
            chunks,
            lambda chunk: fingerprint_matches & (chunk.last_line < F.col("first_line")),
        )
        stale_chunks = F.slice(chunks, F.size("kept") + 1, F.size(chunks))
        keep_bytes = F.when(
            fingerprint_matches, F.col("n_bytes") - _array_sum(stale_chunks["n_bytes"])
        )
        cluster.ship_package(manifest.sparkSession)
        actual_fingerprint = F.arrow_udf(filesystem.fingerprints, "bigint")(
            "location", "n_bytes"
        )
        self._files = cluster.stash(
            changed_files.join(manifest, "file", "left")
            .withColumn("found", actual_fingerprint)
            .withColumn("kept", retained_chunks)
            .select(
                "file",
                F.col("location").alias("kept_at"),
                keep_bytes.alias("keep_bytes"),
                F.lit("").alias("seam"),
                F.col("crc32").alias("kept_crc32"),
                (F.size(stale_chunks) > 0).alias("is_cut"),
                "kept",
                F.array_max("kept.last_line").alias("last_kept"),
                F.array_min(stale_chunks["piece_no"]).alias("first_redone"),
                F.array_union("touched", stale_chunks["piece_no"]).alias("due"),
            )
        )

    def first_lines(self) -> DataFrame:
        """Return the ``file`` and first ``line_no`` of each chunk that needs to be written."""
        pending_chunks = self._files.select("file", F.explode("due").alias("piece_no"))
        return pending_chunks.select(
            "file", (F.col("piece_no") * LINES_PER_PIECE).alias("line_no")
        )

    def due(self, df: DataFrame, file: str, line_no: str) -> DataFrame:
        """Return the rows that fall in a pending chunk, after the retained lines."""
        pending_chunks = self._files.selectExpr(
            "file _file", "last_kept", "explode(due) _piece"
        )
        in_chunk = (F.col(file) == F.col("_file")) & (
            _chunk_number(line_no) == F.col("_piece")
        )
        is_retained = (F.col(line_no) <= F.col("last_kept")).eqNullSafe(True)
        return df.join(pending_chunks, in_chunk & ~is_retained, "left_semi")

    def write(self, lines: DataFrame, header: bytes, store: Callable) -> DataFrame:
        """Write the pending lines and ``store`` the manifest of the changed files."""
        # A file must be truncated even if its changed chunks have no lines left.
        truncation_rows = self._files.filter("is_cut").selectExpr(
            "file",
            "kept_at location",
            f"first_redone * {LINES_PER_PIECE} line_no",
            "'' text",
        )
        totals = {
            "n_lines": F.col("n_lines") + _array_sum(F.col("kept.n_lines")),
            "pieces": _merge_chunk_lists(F.col("kept"), F.col("pieces")),
        }

        def store_merged_manifest(manifest: DataFrame) -> DataFrame:
            with_retained_chunks = manifest.join(
                self._files.select("file", "kept"), "file"
            )
            return store(with_retained_chunks.withColumns(totals).drop("kept"))

        return write_files(
            lines.unionByName(truncation_rows),
            header,
            self._files,
            store_merged_manifest,
        )


def file_ends(files: DataFrame, line_terminator: str) -> DataFrame:
    """Build ``existing`` for ``write_files``: retain all bytes and terminate any partial line."""
    repartitioned = files.repartition(cluster.task_count(files.sparkSession), "file")
    return cluster.map_rows(
        repartitioned, partial(_read_file_ends, line_terminator), FILE_END_SCHEMA
    )


def compute_tail_checksums(files: DataFrame) -> DataFrame:
    """Return each file's ``n_bytes`` and the ``tail_sha256`` of the bytes after ``keep_bytes``."""
    repartitioned = files.repartition(cluster.task_count(files.sparkSession), "file")
    return cluster.map_rows(
        repartitioned, _hash_tails, "file string, n_bytes bigint, tail_sha256 string"
    )


def _hash_tails(files: Iterator[dict]) -> Iterator[tuple]:
    for file in files:
        digest = hashlib.sha256()
        n_bytes = filesystem.get_file_size(file["location"])
        for data in filesystem.read_range(
            file["location"], file["keep_bytes"], n_bytes
        ):
            digest.update(data)
        yield file["file"], n_bytes, digest.hexdigest()


def _chunk_number(line_no: str = "line_no") -> Column:
    return F.expr(f"{line_no} div {LINES_PER_PIECE}")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _merge_chunk_lists(retained: Column, added: Column) -> Column:
    """Concatenate two chunk lists, merging the entries of a chunk that spans both."""
    last = F.try_element_at(retained, F.lit(-1))
    first = added[0]
    sizes = ((last[name] + first[name]).alias(name) for name in ("n_lines", "n_bytes"))
    merged_chunk = F.struct(
        first.piece_no.alias("piece_no"), first.last_line.alias("last_line"), *sizes
    )
    parts = (
        F.slice(retained, 1, F.size(retained) - 1),
        F.array(merged_chunk),
        F.slice(added, 2, F.size(added)),
    )
    is_extended = last.piece_no == first.piece_no
    return F.when(is_extended, F.concat(*parts)).otherwise(F.concat(retained, added))


def _read_file_ends(line_terminator: str, files: Iterator[dict]) -> Iterator[tuple]:
    for file in files:
        size = file["n_bytes"]
        last_byte = b"".join(
            filesystem.read_range(file["location"], max(size - 1, 0), size)
        )
        yield file["file"], file["location"], size, (
            "" if last_byte in b"\r\n" else line_terminator
        )


def _spool_chunks(folder: str, pieces: Iterator[dict]) -> Iterator[tuple]:
    """Write chunks to a spool file and yield their metadata and byte ranges.

    The output rows go through a shuffle, so the spool file is complete before they are consumed.
    """
    spool_path = filesystem.join(folder, uuid.uuid4().hex)
    end = 0
    with filesystem.create_file(spool_path) as stream:
        for chunk in pieces:
            start, end = end, end + stream.write(chunk["content"])
            line_stats = chunk["n_lines"], chunk["last_line"]
            yield *itemgetter(*_CHUNK_KEY)(chunk), spool_path, start, end, *line_stats


def _assemble_files(
    header: bytes, staging_folder: str, all_chunks: Iterator[dict]
) -> Iterator[tuple]:
    for (file, location), chunks in groupby(all_chunks, itemgetter("file", "location")):
        first_chunk = next(chunks)
        is_append_only = first_chunk.get("keep_bytes") and not first_chunk.get("is_cut")
        if append_stream := is_append_only and filesystem.open_after(
            location, first_chunk["keep_bytes"]
        ):
            target = append_stream
            prefix = iter([first_chunk["seam"].encode()])
            n_bytes = first_chunk["keep_bytes"]
            crc32 = first_chunk.get("kept_crc32")
        else:
            target = filesystem.AtomicFileWriter(location, staging_folder)
            prefix = _read_prefix_or_header(first_chunk, header)
            n_bytes, crc32 = 0, 0
        digest = hashlib.sha256()
        n_lines = 0
        chunk_stats = []
        with target as stream:
            for chunk in chain([first_chunk], chunks):
                start, end = chunk["start"], chunk["end"]
                for data in chain(
                    prefix, filesystem.read_range(chunk["spool"], start, end)
                ):
                    digest.update(data)
                    crc32 = None if crc32 is None else zlib.crc32(data, crc32)
                    n_bytes += stream.write(data)
                n_lines += chunk["n_lines"]
                chunk_stats.append(
                    (
                        chunk["piece_no"],
                        chunk["last_line"],
                        chunk["n_lines"],
                        end - start,
                    )
                )
        location, sha256 = (
            (location, None) if append_stream else (target.location, digest.hexdigest())
        )
        checksums = sha256, crc32, filesystem.fingerprint(location, n_bytes)
        yield file, location, n_lines, n_bytes, *checksums, chunk_stats


def _read_prefix_or_header(chunk: dict, header: bytes) -> Iterator[bytes]:
    if chunk.get("keep_bytes"):
        yield from filesystem.read_range(chunk["location"], 0, chunk["keep_bytes"])
        yield chunk["seam"].encode()
    else:
        yield header
