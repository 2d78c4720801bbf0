"""Vectorized CSV parsing: split a block of bytes into records and fields without a per-row loop.

Lines end with LF, CRLF or CR. Lines containing only spaces and tabs are skipped. A quote opens a
quoted field only at the start of that field.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_QUOTED_FIELD = r'(?s)\A"(?P<inside>(?:[^"]|"")*)"(?P<after>.*)\z'


class CsvRecords:
    """Parser for the complete records in ``data``, skipping those whose fields equal ``ignored``.

    ``ends`` and ``line_ends`` hold the end offsets of records and lines, computed as if ``data``
    were followed by a line break.
    """

    def __init__(self, data: bytes, ignored: Sequence[str] = ()):
        self._bytes = np.frombuffer(data + b"\n", np.uint8)
        self._is_break = (self._bytes == _LF) | (self._bytes == _CR)
        self._switches, self._is_quoted = _quote_states(self._bytes)
        line_breaks = self._outside_quotes(self._is_break)
        is_skipped = pc.match_substring_regex(
            self._between(line_breaks + 1), _skipped_record_pattern(ignored)
        )
        self._is_record = ~is_skipped.to_numpy(zero_copy_only=False)
        self.line_ends = line_breaks + 1
        self.ends = self.line_ends[self._is_record]

    def fields(self) -> pa.ListArray:
        """Return the fields of each record. ``data`` must be UTF-8."""
        field_ends, _, field_counts = self._layout()
        values = self._values(
            field_ends, np.flatnonzero(self._is_record.repeat(field_counts))
        )
        return pa.ListArray.from_arrays(
            np.append(0, field_counts[self._is_record].cumsum()), values
        )

    def column(self, index: int) -> pa.StringArray:
        """Return each record's field at ``index``, or null if missing. ``data`` must be UTF-8."""
        field_ends, first_indices, field_counts = self._layout()
        return self._values(
            field_ends,
            first_indices[self._is_record] + index,
            field_counts[self._is_record] <= index,
        )

    def _layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the field end offsets, and each line's first field index and field count."""
        field_ends = self._outside_quotes(self._is_break | (self._bytes == _COMMA))
        line_bounds = np.append(0, np.flatnonzero(self._is_break[field_ends]) + 1)
        return field_ends, line_bounds[:-1], np.diff(line_bounds)

    def _values(
        self, field_ends: np.ndarray, indices: np.ndarray, null_mask=None
    ) -> pa.StringArray:
        fields_and_separators = self._between(
            np.column_stack([field_ends, field_ends + 1]).ravel()
        )
        values = fields_and_separators.take(pa.array(2 * indices, mask=null_mask)).cast(
            pa.string()
        )
        is_quoted = pc.starts_with(values, '"')
        if not is_quoted.true_count:
            return values
        quoted_text, suffix = pc.extract_regex(
            values.filter(is_quoted), _QUOTED_FIELD
        ).flatten()
        unquoted = pc.binary_join_element_wise(
            pc.replace_substring(quoted_text, '""', '"'), suffix, ""
        )
        return pc.replace_with_mask(values, is_quoted, unquoted)

    def _outside_quotes(self, mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(mask)
        return positions[~self._is_quoted[np.searchsorted(self._switches, positions)]]

    def _between(self, end_offsets: np.ndarray) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(np.append(0, end_offsets)),
            pa.py_buffer(self._bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(end_offsets), buffers)


def _quote_states(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where the quote state may change, and the state initially and after each.

    An even-length run of quotes has no effect. An odd-length run toggles the state if it follows a
    separator. Otherwise it leaves the state unquoted: it either closes a quoted field or is part
    of an unquoted one.
    """
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    # For a run at offset 0, index -1 wraps around to the trailing line break.
    is_toggle = np.isin(data[odd_run_offsets - 1], (_COMMA, _CR, _LF))
    n_toggles = is_toggle.cumsum()
    n_toggles -= np.maximum.accumulate(n_toggles * ~is_toggle)
    return odd_run_offsets, np.append(False, n_toggles % 2 == 1)


def _skipped_record_pattern(ignored: Sequence[str]) -> str:
    """Build a regex matching blank lines, or the ignored record with an optional byte order mark."""

    def field_pattern(value: str) -> str:
        quoted_variants = (f'"{value[:i]}"{value[i:]}' for i in range(len(value) + 1))
        return f"(?:{'|'.join(map(re.escape, [value, *quoted_variants]))})"

    record_pattern = (
        rf"|(?:\xEF\xBB\xBF)?{','.join(map(field_pattern, ignored))}" if ignored else ""
    )
    return rf"\A(?:[ \t]*{record_pattern})[\r\n]\z"
