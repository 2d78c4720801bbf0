"""Bootstrap lexical patterns from seed values, using only DataFrame operations.

Text is tokenized into words (including any inner ``.@/+%-``), grouped numbers such as
``(555) 010 0199``, and single punctuation marks. A pattern is the lowercased tokens preceding a
slot, regardless of the whitespace between them, such as ``reach me at {}`` or ``token = " {}``.

Patterns and the values that fill them anywhere in the corpus form a bipartite graph. Confidence
propagates in both directions: a pattern is scored by its values, and a value by its best pattern.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import documents
from placeharvest.llm.documents import DOC_KEY, key_columns, text_or_empty
from placeharvest.operators.membership import BloomFilter
from placeharvest.operators.skew import skew_join

_LETTER = r"[\p{L}\p{M}\p{N}_]"
_NUMBER = rf"[+(]?[0-9]++(?:[ ().-]{{1,2}}[0-9]++)++(?!{_LETTER}|@)"
TOKEN = rf"{_NUMBER}|{_LETTER}++(?:[.@/+%-]++{_LETTER}++)*+|\S"

# Fraction of confidence retained when it propagates to another value. Limits semantic drift.
CONFIDENCE_DECAY = 0.95

# Pruning samples ordinary words from one in this many texts to bound a pattern's confidence.
_TEXTS_PER_WITNESS = 16


class BootstrapResult(NamedTuple):
    """Each accepted ``pattern`` with its ``confidence``, and the ``DOC_KEY`` of matching texts."""

    patterns: DataFrame
    texts: DataFrame


def bootstrap_patterns(
    docs: DataFrame,
    seeds: DataFrame,
    width: int,
    iterations: int,
    min_confidence: float,
    min_support: int,
) -> BootstrapResult:
    """Learn patterns of ``width`` tokens from a table of seed ``value``s.

    A pattern becomes a candidate once it precedes ``min_support`` distinct known values. Its
    confidence is the mean score of its distinct values, smoothed by adding one to the denominator.
    A value's score is the highest confidence among the pattern's known values of the same shape, or
    0 if there are none. Ordinary words are never added to the known values, so they yield no new
    patterns. The corpus is rescanned only for new values and patterns.
    """
    spark = docs.sparkSession
    known_values = new_values = cluster.stash(
        seeds.distinct().withColumn("confidence", F.lit(1.0))
    )
    known_pairs = cluster.local_table(spark, [], "pattern string, value string")
    slots = _extract_slots(docs, width)
    seen_patterns = known_pairs.select("pattern")
    matches = slots.select(*DOC_KEY, "pattern", "value").limit(0)
    for _ in range(iterations):
        if not new_values.isEmpty():
            new_pairs = _among(slots, new_values.select("value")).select(
                "pattern", "value"
            )
            known_pairs = known_pairs.union(cluster.stash(new_pairs.distinct()))
            supported = (
                known_pairs.groupBy("pattern")
                .count()
                .filter(F.col("count") >= min_support)
            )
            candidates = cluster.stash(
                supported.select("pattern").subtract(seen_patterns)
            )
            if not candidates.isEmpty():
                seen_patterns = seen_patterns.union(candidates)
                viable = cluster.stash(
                    _prune_patterns(candidates, slots, known_pairs, min_confidence)
                )
                if not viable.isEmpty():
                    new_matches = _among(slots, viable).select(matches.columns)
                    matches = matches.union(cluster.stash(new_matches.distinct()))
        edges = matches.select("pattern", "value").distinct()
        patterns = cluster.stash(
            _score_patterns(edges, known_values).filter(
                F.col("confidence") >= min_confidence
            )
        )
        extracted = skew_join(
            edges.filter(~_is_word_or_single_char("value")), patterns, ["pattern"]
        )
        propagated = known_values.union(
            extracted.select("value", F.col("confidence") * CONFIDENCE_DECAY)
        )
        updated = cluster.stash(
            propagated.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
        known_values, new_values = updated, updated.join(
            known_values, "value", "left_anti"
        )
    doc_keys = skew_join(matches, patterns, ["pattern"]).select(*DOC_KEY)
    return BootstrapResult(patterns, cluster.stash(doc_keys))


def find_matching_spans(
    docs: DataFrame, learned: BootstrapResult, width: int
) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and ``end`` for each token that fills an accepted pattern.

    Single punctuation marks are excluded. Spark does not return match offsets, so they are computed
    as a running sum of token lengths, including leading whitespace.
    """
    matched_docs = documents.semi_join_docs(
        docs.select("doc_id", "text"), learned.texts
    ).distinct()
    raw_tokens = F.regexp_extract_all(text_or_empty(), F.lit(rf"\G\s*+(?:{TOKEN})"), 0)
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("n")
    context = (
        F.lag("value", offset).over(doc_window) for offset in range(width, 0, -1)
    )
    end = F.sum(F.length("spaced")).over(doc_window).cast("int").alias("end")
    tokens = (
        matched_docs.select(*key_columns(), "text")
        .repartition(*DOC_KEY)
        .select(*DOC_KEY, F.posexplode_outer(raw_tokens).alias("n", "spaced"))
        .withColumn("value", F.regexp_replace("spaced", r"\A\s++", ""))
        .select(*DOC_KEY, "value", _build_pattern(*context).alias("pattern"), end)
    )
    candidates = BloomFilter(learned.patterns.select("pattern")).candidates(tokens)
    matches = candidates.join(learned.patterns, "pattern").filter(
        F.col("value").rlike(_LETTER)
    )
    return matches.select(
        *DOC_KEY, (F.col("end") - F.length("value")).alias("start"), "end"
    )


def _extract_slots(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per token, with the token as ``value`` and the ``pattern`` that it fills."""
    tokens = F.regexp_extract_all(text_or_empty(), F.lit(TOKEN), 0).alias("tokens")
    context = (F.get("tokens", F.col("n") - offset) for offset in range(width, 0, -1))
    # With a non-outer explode, Spark would tokenize a second time to filter out empty arrays.
    return (
        docs.select(*key_columns(), tokens)
        .select("*", F.posexplode_outer("tokens").alias("n", "value"))
        .select(*DOC_KEY, _build_pattern(*context).alias("pattern"), "value")
    )


def _among(slots: DataFrame, keys: DataFrame) -> DataFrame:
    return BloomFilter(keys).candidates(slots).join(keys, keys.columns)


def _prune_patterns(
    patterns: DataFrame, slots: DataFrame, known_pairs: DataFrame, min_confidence: float
) -> DataFrame:
    """Drop the ``patterns`` that can never reach ``min_confidence``.

    In a large corpus, common phrases precede a few known values by chance, along with many ordinary
    words. Only seeds and non-word values can contribute to confidence, and all of those are counted
    here, so any sample of a pattern's words gives an upper bound on its confidence. A word missing
    from the sample can only cause a pattern to be kept and then scored on all its values.
    """
    is_eligible = ~_is_word_or_single_char("value")
    is_sampled = F.pmod(F.xxhash64(*DOC_KEY), F.lit(_TEXTS_PER_WITNESS)) == 0
    sampled_matches = _among(slots.filter(is_sampled | is_eligible), patterns)
    known_matches = skew_join(known_pairs, patterns, ["pattern"], "left_semi")
    return (
        sampled_matches.select("pattern", "value", is_eligible.alias("may_count"))
        .union(known_matches.select("pattern", "value", F.lit(True)))
        .groupBy("pattern", "value")
        .agg(F.max("may_count").alias("may_count"))
        .groupBy("pattern")
        .agg((F.count_if("may_count") / (F.count("*") + 1)).alias("bound"))
        .filter(F.col("bound") >= min_confidence)
        .select("pattern")
    )


def _build_pattern(*context: Column) -> Column:
    """Build a pattern from the preceding tokens.

    Near the start of a text the pattern has fewer tokens, so it only matches at that position.
    """
    return F.lower(F.concat_ws(" ", *context, F.lit("{}")))


def _is_word_or_single_char(column: str) -> Column:
    return F.col(column).rlike(r"\A(?:[\p{L}\p{M}]++|.)\z")


def _score_patterns(edges: DataFrame, known_values: DataFrame) -> DataFrame:
    """Compute each pattern's confidence from its values, grouped by shape.

    Values share a shape if they differ only in letters and digits. Words are scored individually.
    """
    masked = F.regexp_replace("value", r"[\p{L}\p{N}]", "0")
    shape = F.when(_is_word_or_single_char("value"), F.col("value")).otherwise(masked)
    return (
        skew_join(edges, known_values, ["value"], "left")
        .groupBy("pattern", shape)
        .agg(F.count("*").alias("n"), F.max("confidence").alias("best"))
        .groupBy("pattern")
        .agg((F.sum(F.col("n") * F.col("best")) / (F.sum("n") + 1)).alias("confidence"))
    )
