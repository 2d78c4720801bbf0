"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster

# Names of the operators' output and intermediate columns.
CLASHING_NAMES = (
    "text_hash key _key _result _finding _slot _bits _is_identified content range kept words"
    " start hash size digest score N_TOKENS lang_pred spans kind token_ids block formatted a.b"
).split()

# Covers null and duplicate IDs, duplicate rows, and null, empty and whitespace-only text.
EDGE_CASE_ROWS = [
    (None, "a text without any id at all"),
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "this very row stands twice in the table"),
    (9004, "this very row stands twice in the table"),
    (9005, "one id"),
    (9005, "names two different texts here"),
    (None, None),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame from ``rows``, with extra columns to expose name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    return cluster.local_table(spark, rows, schema).select("*", *extra_columns)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_words(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ro be"
) -> list:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, *syllables: str) -> str:
    return " ".join(generate_words(rng, n_words, *syllables))


def by_id(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0
