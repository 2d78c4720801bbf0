"""Track CSV parser state across arbitrary chunk boundaries, so no line has to fit in memory.

Each state is represented by the shortest text that puts a parser in that state. Prepending it to
a chunk makes the chunk parse as it would within the whole file.
"""

import codecs
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa

from placeharvest.sources.csv_records import CsvRecords

PARSER_STATES = LINE_START, QUOTED, BLANKS, FIELD_START, UNQUOTED, CLOSED = (
    "",
    '"',
    " ",
    ",",
    "x",
    '""',
)
STATES_AFTER_LINE_BREAK = LINE_START, QUOTED

# Longer column names are assumed never to be requested.
_MAX_COLUMN_NAME_LENGTH = 1 << 20


class BlockSummary(NamedTuple):
    """Summary of a block parsed from state ``entry``. End positions are file offsets, or None."""

    entry: str
    exit: str
    n_records: int
    first_line_end: int | None
    first_record_end: int | None
    last_line_end: int | None


def summarize_block(
    data: bytes, offset: int, entry_state: str, ignored: Sequence[str]
) -> BlockSummary:
    """Summarize a block, counting only the records whose line break lies within ``data``."""
    text = entry_state.encode() + data
    base_offset = offset - len(entry_state)
    records = CsvRecords(text, ignored)
    line_ends, record_ends = (
        ends[ends <= len(text)] + base_offset
        for ends in (records.line_ends, records.ends)
    )
    boundaries = (
        int(ends[0]) if len(ends) else None
        for ends in (line_ends, record_ends, line_ends[::-1])
    )
    return BlockSummary(
        entry_state, _state_after(text, records), len(record_ends), *boundaries
    )


def read_streamed_field(chunks: Iterable[bytes], index: int) -> str | None:
    """Return the field at ``index`` of a record streamed in ``chunks``, or None if missing."""
    parts = [
        fields[index - start].as_py()
        for start, fields in _iter_chunk_fields(chunks)
        if start <= index < start + len(fields)
    ]
    return "".join(parts) if parts else None


def iter_header_fields(chunks: Iterable[bytes]) -> Iterator[pa.Array]:
    """Yield batches of fields from a header streamed in ``chunks``. Oversized fields are null."""
    partial_field: str | None = ""
    for _, fields in _iter_chunk_fields(chunks):
        is_oversized = (
            partial_field is None or len(partial_field) > _MAX_COLUMN_NAME_LENGTH
        )
        partial_field = None if is_oversized else partial_field + fields[0].as_py()
        if len(fields) > 1:
            yield pa.concat_arrays(
                [pa.array([partial_field], pa.string()), fields[1:-1]]
            )
            partial_field = fields[-1].as_py()
    yield pa.array([partial_field], pa.string())


def _iter_chunk_fields(chunks: Iterable[bytes]) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_index, fields)`` per chunk. The first field continues the previous chunk's last."""
    state, start_index = FIELD_START, 0
    for chunk in codecs.iterdecode(chunks, "utf-8", "replace"):
        # Prepend an empty field so that even a blank chunk parses as a record.
        text = f",{state.removeprefix(FIELD_START)}{chunk}".encode()
        next_state = _state_after(text, CsvRecords(text))
        fields = (
            CsvRecords(text + b'"' if next_state == QUOTED else text)
            .fields()
            .values[1:]
        )
        if state == UNQUOTED:
            fields = pa.concat_arrays([pa.array([fields[0].as_py()[1:]]), fields[1:]])
        yield start_index, fields
        state = next_state
        start_index = start_index + len(fields) - 1


def _state_after(text: bytes, records: CsvRecords) -> str:
    *_, line_start, line_end = 0, 0, *records.line_ends[-2:]
    if line_end <= len(text):
        return QUOTED
    line = text[line_start:]
    if not line.strip(b" \t"):
        return BLANKS if line else LINE_START
    if line.endswith(b","):
        return FIELD_START
    ends_with_closing_quote = line.endswith(b'"') and not len(
        CsvRecords(line + b'"').line_ends
    )
    return CLOSED if ends_with_closing_quote else UNQUOTED
