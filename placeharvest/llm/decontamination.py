"""Find and remove benchmark passages in training texts, using only DataFrame operations.

The hashes of the benchmark's word windows (n-grams) are broadcast, and every document window is
looked up map-side. Only the candidate matches are shuffled, and each is verified word by word.
ASCII punctuation and whitespace only act as word separators, and matching ignores ASCII case.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import documents
from placeharvest.llm.documents import DOC_KEY, key_columns, text_or_empty
from placeharvest.operators.membership import BloomFilter
from placeharvest.operators.skew import skew_join

WINDOW_WORDS = 10
MAX_BROADCAST_HASHES = 2_000_000

# Listed individually so the JVM matches them with one table lookup, which it won't do for ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Find the documents that contain ``width`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``width`` must match in full,
    and one with no words matches nothing. The result is materialized and has ``doc_id``,
    ``text_hash``, ``hit_words`` (the zero-based positions of all words in matching windows) and
    ``item_ids`` (distinct, as sorted strings; an item with a null id matches but is not listed).
    Duplicate rows in either input count once.

    Above ``max_broadcast`` distinct windows, a bounded-size Bloom filter is broadcast instead of
    their hashes. The result is the same.
    """
    benchmark_windows = cluster.stash(_item_windows(benchmark, width))
    n_windows, lengths = benchmark_windows.agg(
        F.count("*"), F.collect_set("length")
    ).first()
    doc_windows = _document_windows(docs, sorted(lengths))
    hashes = benchmark_windows.select("hash")
    if n_windows <= max_broadcast:
        candidates = doc_windows.join(F.broadcast(hashes), "hash", "left_semi")
    else:
        candidates = BloomFilter(hashes).candidates(doc_windows)
    matches = skew_join(
        candidates.select(*DOC_KEY, "start", _window_text()),
        benchmark_windows,
        ["window"],
    )
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    return cluster.stash(
        matches.groupBy(*DOC_KEY).agg(
            _collect_array_union(positions).alias("hit_words"),
            _collect_array_union(F.col("item_ids")).alias("item_ids"),
        )
    )


def contamination_report(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row."""
    word_counts = docs.select(
        *key_columns(), F.size(_words()).cast("bigint").alias("n_words")
    )
    return documents.left_join_on_key(word_counts, hits).select(
        "doc_id",
        "n_words",
        F.coalesce(F.array_size("hit_words"), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the rows without a hit, with all columns unchanged."""
    return documents.anti_join_docs(docs, hits)


def cut_contaminated_spans(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return all rows, with each matched word and its trailing separators removed from the text.

    Words that become adjacent may form a new match; ``cut_until_clean`` removes those too.
    """
    separator_regex = f"[{_SEPARATORS}]*"

    def remove_hit_words(hit_words: Column) -> Column:
        def join_remaining(words: Column) -> Column:
            positions = F.array_except(
                F.sequence(F.lit(0), F.size(words) - 1), hit_words
            )
            return F.array_join(F.transform(positions, lambda i: F.get(words, i)), "")

        words = F.regexp_extract_all(
            "text", F.lit(f"[^{_SEPARATORS}]+{separator_regex}"), 0
        )
        return F.concat(
            F.regexp_extract("text", separator_regex, 0),
            documents.bind_once(words, join_remaining),
        )

    return documents.update_text(docs, hits, "hit_words", remove_hit_words)


def cut_until_clean(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows, removing contaminated spans until no text contains a benchmark window.

    Each later pass scans only the texts modified by the previous one. All other texts, including
    null and empty ones, are unchanged, and duplicate rows are preserved.
    """
    clean_dfs = []
    while not (hits := find_contamination(docs, benchmark, width)).isEmpty():
        clean_dfs.append(drop_contaminated(docs, hits))
        docs = cluster.stash(
            cut_contaminated_spans(documents.semi_join_docs(docs, hits), hits)
        )
    return reduce(lambda acc, df: acc.union(df), clean_dfs, docs)


def _words() -> Column:
    return F.filter(
        F.split(text_or_empty(), f"[{_SEPARATORS}]+"), lambda word: word != ""
    )


def _with_word_hashes(texts: DataFrame, *passthrough_cols: Column) -> DataFrame:
    # Lowercasing all letters is much faster than lowercasing only A-Z, and can only add candidates.
    hashes = F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    return texts.select(*passthrough_cols, _words().alias("words")).withColumn(
        "word_hashes", hashes
    )


def _explode_windows(texts: DataFrame) -> DataFrame:
    """Return one row with ``start`` and ``hash`` for each window of ``length`` words."""
    last_start = F.size("words") - F.col("length")
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    window_hash = F.xxhash64(F.slice("word_hashes", F.col("start") + 1, "length"))
    return texts.withColumn("start", F.explode(starts)).withColumn("hash", window_hash)


def _window_text() -> Column:
    # Keep this non-nullable, or Spark would build every window's text early for a null check.
    text = F.concat_ws(" ", F.slice("words", F.col("start") + 1, "length"))
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase).alias(
        "window"
    )


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct benchmark ``window`` with the ``item_ids`` that contain it."""
    items = _with_word_hashes(benchmark, F.col("item_id").cast("string"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(width))).filter(
        "length > 0"
    )
    return (
        _explode_windows(items)
        .groupBy(_window_text(), "hash", "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    length = F.explode(F.lit(lengths).cast("array<int>"))
    return _explode_windows(
        _with_word_hashes(docs, *key_columns()).withColumn("length", length)
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
