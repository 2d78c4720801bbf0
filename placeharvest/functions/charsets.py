"""Extract a page's declared charset and use it to decode the body."""

import codecs
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.text import ascii_lower, decode_utf8, null_to_empty

# Browsers decode both of these charsets using their superset, GB18030.
_CHARSET_SUPERSETS = {"gb2312": "gb18030", "gbk": "gb18030"}
# This label is unreliable: servers send it by default, and it decodes any byte sequence.
_IGNORED_CHARSET = "iso8859-1"

_META_CHARSET = r"""(?i)<meta[^<>]+charset\s*=\s*["']?([\w-]+)"""
_DECODED_TYPE = pa.struct([("charset", pa.string()), ("text", pa.string())])


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def extract_header_charset(content_type: Column | str) -> Column:
    """Return the lowercase charset of a ``Content-Type`` header, or an empty string if absent."""
    charset = F.regexp_extract(null_to_empty(content_type), "(?i)charset=([^;]*)", 1)
    return ascii_lower(charset, without=" '\"")


def decode_as_declared(body: Column, content_type: Column) -> Column:
    """Decode ``body`` into a struct of ``charset`` and ``text``.

    Try the meta tag's charset first, then the header's. Both fields are null if neither works.
    """
    cluster.ship_package(SparkSession.active())
    meta_charset = F.regexp_extract(decode_utf8(body), _META_CHARSET, 1)
    decode_udf = F.arrow_udf(_decode, "charset string, text string")
    return decode_udf(body, F.array(meta_charset, extract_header_charset(content_type)))


def _decode(bodies: pa.Array, labels: pa.Array) -> pa.Array:
    return pa.array(
        map(_try_charsets, bodies.to_pylist(), labels.to_pylist()), _DECODED_TYPE
    )


def _try_charsets(body: bytes | None, labels: list[str]) -> tuple:
    for label in labels:
        with suppress(LookupError, ValueError):
            charset = codecs.lookup(label).name
            if charset != _IGNORED_CHARSET:
                return (
                    charset,
                    (body or b"")
                    .decode(_CHARSET_SUPERSETS.get(charset, charset))
                    .encode(),
                )
    return None, None
