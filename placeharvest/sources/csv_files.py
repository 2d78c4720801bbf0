"""Read CSV files in parallel blocks, with exact record numbers and per-file headers.

Spark's CSV source reads a file with quoted line breaks in a single task, applies one header to all
files and provides no row numbers. This module uses the two-pass approach of Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019):

1. Summarize every block for each possible initial parser state, such as inside or outside quotes.
2. Scan each file's summaries in order to resolve the actual states and the record boundaries.
3. Parse the segments between those boundaries independently.

A line longer than a block gets its own segment. It is streamed, and only the requested field is
kept.
"""

import codecs
from array import array
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.sources import blocks, csv_states, filesystem
from placeharvest.sources.csv_records import CsvRecords

# Resume position: an offset just after a line break, and the number of records before it.
CHECKPOINT_SCHEMA = (
    "struct<offset: bigint, n_records: bigint, index: bigint, fingerprint: bigint>"
)

_FILE_SCHEMA = "file string, location string"
_BLOCK_SCHEMA = (
    f"{_FILE_SCHEMA}, mark {CHECKPOINT_SCHEMA}, start bigint, from_byte bigint, to_byte bigint, is_readable boolean,"
    " is_utf8 boolean, summaries array<struct<entry: string, exit: string, n_records: bigint,"
    " first_line_end: bigint, first_record_end: bigint, last_line_end: bigint>>"
)
_RANGE_COLUMNS = ("from_byte", "to_byte", "records_before", "is_long")
_SEGMENT_SCHEMA = (
    f"{_FILE_SCHEMA}, {', '.join(f'{name} bigint' for name in _RANGE_COLUMNS)}, is_first boolean,"
    " is_readable boolean, is_utf8 boolean, n_records bigint, open_quote boolean,"
    f" index bigint, name string, mark {CHECKPOINT_SCHEMA}"
)
_STREAM_CHUNK_BYTES = 1 << 20


class CsvFiles:
    """Reader for CSV files listed in a DataFrame of ``file`` (name), ``location`` and ``n_bytes``.

    Records whose fields equal ``ignored``, with or without a byte order mark, are not numbered.
    ``wanted`` holds regex patterns for the target column's name, in priority order. A file with a
    ``mark`` checkpoint from an earlier ``facts`` call is read from that checkpoint onward.
    """

    def __init__(
        self, files: DataFrame, ignored: Sequence[str] = (), wanted: Sequence[str] = ()
    ):
        self._ignored = list(ignored)
        self._block_bytes = blocks.BLOCK_BYTES
        self._n_tasks = cluster.task_count(files.sparkSession)
        checkpoint = (
            F.col("mark")
            if "mark" in files.columns
            else F.lit(None).cast(CHECKPOINT_SCHEMA).alias("mark")
        )
        file_blocks = blocks.split_into_blocks(
            files.select("file", "location", "n_bytes", checkpoint),
            F.coalesce("mark.offset", F.lit(0)),
        )
        summaries = cluster.map_rows(
            file_blocks, partial(_summarize_blocks, self._ignored), _BLOCK_SCHEMA
        )
        sorted_summaries = summaries.repartition("file").sortWithinPartitions(
            "file", "start"
        )
        split_fn = partial(
            _split_into_segments, self._ignored, list(wanted), self._block_bytes
        )
        self._segments = cluster.stash(
            cluster.map_rows(sorted_summaries, split_fn, _SEGMENT_SCHEMA)
        )

    def facts(self) -> DataFrame:
        """Return one row of metadata per ``file``.

        Includes ``is_readable``, ``is_utf8``, ``n_records`` (complete records), ``open_quote``,
        the target column's ``index`` and ``name`` if found, and the ``mark`` checkpoint.
        """
        return self._segments.filter("is_first").drop(
            "location", *_RANGE_COLUMNS, "is_first"
        )

    def records(self, where: Column | str = "true") -> DataFrame:
        """Return ``file``, ``record_no`` (1-based) and ``fields`` for every complete record.

        Only files whose ``facts`` satisfy ``where`` are read.
        """
        schema = "file string, record_no bigint, fields array<string>"
        return cluster.map_rows_to_batches(
            self._spread(where), partial(_records, self._ignored), schema
        )

    def column(self, where: Column) -> DataFrame:
        """Read the target column as ``file``, ``row_no`` (1-based, after header) and ``value``."""
        segments = self._spread(where & F.col("index").isNotNull())
        schema = "file string, row_no bigint, value string"
        return cluster.map_rows_to_batches(
            segments, partial(_read_column, self._block_bytes), schema
        )

    def _spread(self, where: Column | str) -> DataFrame:
        segments = self._segments.filter(where).select(
            "file", "location", *_RANGE_COLUMNS, "index"
        )
        return segments.repartition(self._n_tasks, "file", "to_byte")


def _summarize_blocks(
    ignored: list[str], file_blocks: Iterator[dict]
) -> Iterator[tuple]:
    for block in file_blocks:
        is_readable = True
        try:
            offset, data, is_line_start = blocks.read_block(block)
        except (FileNotFoundError, PermissionError):
            is_readable, offset, data, is_line_start = False, block["start"], b"", False
        entry_states = (
            csv_states.STATES_AFTER_LINE_BREAK
            if is_line_start
            else csv_states.PARSER_STATES
        )
        if block["start"] == block["first_byte"]:
            entry_states = [csv_states.LINE_START]
        if offset == 0 and data.startswith(codecs.BOM_UTF8):
            offset, data = len(codecs.BOM_UTF8), data.removeprefix(codecs.BOM_UTF8)
        summaries = [
            csv_states.summarize_block(data, offset, state, ignored)
            for state in entry_states
        ]
        metadata = (
            *itemgetter("file", "location", "mark", "start")(block),
            offset,
            offset + len(data),
        )
        yield *metadata, is_readable, _is_utf8(data), summaries


def _split_into_segments(
    ignored: list[str],
    wanted: list[str],
    block_bytes: int,
    sorted_blocks: Iterator[dict],
) -> Iterator[tuple]:
    for file, file_blocks in groupby(sorted_blocks, itemgetter("file")):
        first_block = next(file_blocks)
        segmenter = _FileSegmenter(first_block, block_bytes)
        for block in chain([first_block], file_blocks):
            segmenter.take(block)
        metadata = segmenter.finish(ignored, wanted)
        for i, segment in enumerate(
            batched(
                segmenter.segments or [0] * len(_RANGE_COLUMNS), len(_RANGE_COLUMNS)
            )
        ):
            yield file, first_block["location"], *segment, i == 0, *metadata


class _FileSegmenter:
    """Tracks a file's parser state, appending each segment's ``_RANGE_COLUMNS`` to ``segments``."""

    def __init__(self, first_block: dict, block_bytes: int):
        checkpoint = first_block["mark"] or {}
        self.segments = array("q")
        self._location = first_block["location"]
        self._block_bytes = block_bytes
        self._n_records = checkpoint.get("n_records", 0)
        self._index = checkpoint.get("index")
        self._line_start = self._end = first_block["from_byte"]
        self._state = csv_states.LINE_START
        self._header = None
        self._is_readable = self._is_utf8 = True

    def take(self, block: dict) -> None:
        # A summary always matches the current state unless the file changed between block reads.
        summary = next(
            (s for s in block["summaries"] if s["entry"] == self._state), None
        )
        self._is_readable &= block["is_readable"] and summary is not None
        self._is_utf8 &= block["is_utf8"]
        if not self._is_readable:
            return
        _, self._state, n_records, line_end, record_end, last_line_end = (
            summary.values()
        )
        self._end = block["to_byte"]
        if line_end and line_end - self._line_start > self._block_bytes:
            self._add(line_end, int(line_end == record_end), line_end, is_long=True)
            if line_end == record_end:
                n_records = n_records - 1
                record_end = last_line_end
        if last_line_end:
            self._add(last_line_end, n_records, record_end)

    def finish(self, ignored: list[str], wanted: list[str]) -> tuple:
        """Add any final record with no trailing line break, and return the file's metadata."""
        offset = self._line_start
        records_before = self._n_records
        name = None
        fingerprint = None
        try:
            if self._state not in (
                *csv_states.STATES_AFTER_LINE_BREAK,
                csv_states.BLANKS,
            ):
                end = self._end
                may_be_ignored = ignored and end - offset < _STREAM_CHUNK_BYTES
                if not may_be_ignored or len(
                    _parse_byte_range(self._location, offset, end, ignored).ends
                ):
                    self._add(end, 1, end, is_long=end - offset > self._block_bytes)
            if wanted and self._header and self._is_utf8:
                self._index, name = _find_column(self._names(*self._header), wanted)
            fingerprint = filesystem.fingerprint(self._location, offset)
        except (FileNotFoundError, PermissionError):
            self._is_readable = False
        parse_status = (
            self._is_readable,
            self._is_utf8,
            self._n_records,
            self._state == csv_states.QUOTED,
        )
        checkpoint = (
            offset,
            records_before,
            self._index if records_before else None,
            fingerprint,
        )
        return *parse_status, self._index, name, checkpoint

    def _add(
        self, end: int, n_records: int, first_record_end: int, is_long: bool = False
    ) -> None:
        if n_records:
            if not self._n_records:
                self._header = self._line_start, first_record_end, is_long
            self.segments.extend((self._line_start, end, self._n_records, is_long))
        self._line_start, self._n_records = end, self._n_records + n_records

    def _names(self, start: int, end: int, is_long: bool) -> Iterator[pa.Array]:
        if is_long:
            return csv_states.iter_header_fields(
                _stream(self._location, start, end, self._block_bytes)
            )
        return iter([_parse_byte_range(self._location, start, end, []).fields().values])


def _find_column(
    header: Iterator[pa.Array], wanted: list[str]
) -> tuple[int | None, str | None]:
    best_match = (len(wanted), None, None)
    column_offset = 0
    for names in header:
        for priority, pattern in enumerate(wanted[: best_match[0]]):
            if (
                index := pc.index(
                    pc.match_substring_regex(names, pattern), True
                ).as_py()
            ) >= 0:
                best_match = priority, column_offset + index, names[index].as_py()
                break
        column_offset += len(names)
    return best_match[1:]


def _records(ignored: list[str], segments: Iterator[dict]) -> Iterator[list]:
    for segment in segments:
        records = _parse_byte_range(
            segment["location"], segment["from_byte"], segment["to_byte"], ignored
        )
        yield _build_numbered_batch(
            segment["file"], segment["records_before"] + 1, records.fields()
        )


def _read_column(block_bytes: int, segments: Iterator[dict]) -> Iterator[list]:
    for segment in segments:
        byte_range = itemgetter("location", "from_byte", "to_byte")(segment)
        index = segment["index"]
        records_before = segment["records_before"]
        if not segment["is_long"]:
            values = _parse_byte_range(*byte_range, []).column(index)
            yield _build_numbered_batch(
                segment["file"],
                records_before or 1,
                values if records_before else values[1:],
            )
        elif records_before:
            value = csv_states.read_streamed_field(
                _stream(*byte_range, block_bytes), index
            )
            yield _build_numbered_batch(
                segment["file"], records_before, pa.array([value], pa.string())
            )


def _build_numbered_batch(file: str, first_row_no: int, values: pa.Array) -> list:
    return [pa.repeat(file, len(values)), np.arange(len(values)) + first_row_no, values]


def _stream(location: str, start: int, end: int, block_bytes: int) -> Iterator[bytes]:
    return filesystem.read_range(
        location, start, end, min(block_bytes, _STREAM_CHUNK_BYTES)
    )


def _parse_byte_range(
    location: str, start: int, end: int, ignored: list[str]
) -> CsvRecords:
    data = b"".join(filesystem.read_range(location, start, end))
    return CsvRecords(data.decode("utf-8", "replace").encode(), ignored)


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True
