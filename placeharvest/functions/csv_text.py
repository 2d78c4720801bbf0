"""Serialize rows as spreadsheet-compatible CSV."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeharvest.functions.text import null_to_empty

LINE_END = "\r\n"

_NEEDS_QUOTING = '[,"\r\n]'
# A blank single-field record must be quoted, or readers would skip it as an empty line.
_NEEDS_QUOTING_OR_BLANK = rf"{_NEEDS_QUOTING}|\A[ \t]*\z"


def csv_header(names: Iterable[str]) -> bytes:
    """Return the header line, prefixed with a byte order mark so spreadsheets detect UTF-8."""
    return (",".join(names) + LINE_END).encode("utf-8-sig")


def csv_line(columns: Sequence[str]) -> Column:
    """Format a CRLF-terminated record. Unlike Spark's writer, this preserves embedded newlines."""
    quoting_pattern = _NEEDS_QUOTING if len(columns) > 1 else _NEEDS_QUOTING_OR_BLANK
    fields = (
        _quote_field(null_to_empty(column), quoting_pattern) for column in columns
    )
    return F.concat(F.concat_ws(",", *fields), F.lit(LINE_END))


def csv_line_from_array(fields: Column) -> Column:
    """Like ``csv_line``, but for a variable-length array of fields."""
    joined = F.array_join(
        F.transform(fields, lambda field: _quote_field(field, _NEEDS_QUOTING)), ","
    )
    record = F.when(
        F.size(fields) == 1, _quote_field(fields[0], _NEEDS_QUOTING_OR_BLANK)
    ).otherwise(joined)
    return F.concat(record, F.lit(LINE_END))


def _quote_field(value: Column, quoting_pattern: str) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
    return F.when(value.rlike(quoting_pattern), quoted).otherwise(value)
