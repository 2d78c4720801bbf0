"""Text decoding, trimming and normalization."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from placeharvest import cluster

# Every character that Unicode-aware stripping removes. SQL's trim only removes spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
REPLACEMENT_CHARACTER = "\ufffd"


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD. Null becomes empty."""
    return F.make_valid_utf8(null_to_empty(content.cast("string")))


def ascii_lower(text: Column | str, without: str = "") -> Column:
    """Lowercase ASCII letters only, and remove the characters in ``without``."""
    return F.translate(text, string.ascii_uppercase + without, string.ascii_lowercase)


def normalize_nfkc(text: Column | str) -> Column:
    """Apply Unicode NFKC normalization in a UDF, since Spark has no built-in for it."""
    cluster.ship_package(SparkSession.active())
    return F.arrow_udf(_normalize_nfkc_batch, StringType())(text)


def normalize_for_matching(text: Column | str) -> Column:
    """Build a comparison key that ignores character width, ASCII case and whitespace."""
    return ascii_lower(normalize_nfkc(text), without=WHITE_SPACE)


def char_ngrams(text: Column | str, length: int) -> Column:
    """Return the distinct character n-grams of ``length`` code points."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."))
    )


def base_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def safe_folder_name(path: Column | str) -> Column:
    """Hash the parent directory of ``path`` into a short, filesystem-safe folder name."""
    return F.substring(F.sha2(F.regexp_extract(path, r"(?s)\A.*/", 0), 256), 1, 24)


def _normalize_nfkc_batch(texts: pa.Array) -> pa.Array:
    normalized = [
        text and unicodedata.normalize("NFKC", text) for text in texts.to_pylist()
    ]
    return pa.array(normalized, pa.string())
