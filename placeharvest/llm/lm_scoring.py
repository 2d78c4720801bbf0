"""Score texts with a log-bilinear language model trained on the full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended, so a
null or empty text has one token. Spark counts every token, and the most frequent get embeddings.
All others map to a single rare token, whose probability is divided among them by count.
A bounded number of counts is broadcast, which keeps hot keys out of the joins. The remaining counts
stay in a table that grows with the corpus and is joined at scoring time.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import batches
from placeharvest.llm.documents import DOC_KEY, key_columns
from placeharvest.llm.lm_training import train_network
from placeharvest.llm.log_bilinear import END, RARE, LogBilinear
from placeharvest.operators.skew import skew_join

# Words are never empty, so this sentinel cannot collide with one.
_END_TOKEN = ""
# Words longer than this many bytes are keyed in the vocabulary by a space plus their SHA-256.
_MAX_LITERAL_TOKEN_LENGTH = 64
_CHUNK_BYTES = 1 << 21
_COUNTING_CHUNK_BYTES = 1 << 23


class EncodedBatch(NamedTuple):
    """Per-token network ids and counts, plus each text's offset and out-of-vocabulary words."""

    ids: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    uncounted: pa.ListArray


@dataclass(frozen=True)
class Vocabulary:
    """The end-of-text token followed by the frequent words in descending order of count.

    The first ``n_embedded`` tokens have their own network ids.
    """

    tokens: pd.Index
    counts: np.ndarray
    n_embedded: int

    def encode(self, texts: pa.Array) -> EncodedBatch:
        words, offsets = batches.tokenize_whitespace(texts)
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(
            pc.binary_length(encoded.dictionary).to_numpy() > _MAX_LITERAL_TOKEN_LENGTH
        ):
            unique_words[i] = f" {hashlib.sha256(unique_words[i].encode()).hexdigest()}"
        ranks = self.tokens.get_indexer(unique_words)[encoded.indices.to_numpy()]
        is_oov = ranks < 0
        oov_offsets = batches.sizes_to_offsets(is_oov)[offsets]
        ranks = np.insert(ranks, offsets[1:], 0)
        return EncodedBatch(
            np.where((ranks >= 0) & (ranks < self.n_embedded), END + ranks, RARE),
            np.where(ranks >= 0, self.counts[ranks], 0),
            offsets + np.arange(len(offsets)),
            pa.ListArray.from_arrays(oov_offsets, words.filter(is_oov)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary and corpus statistics.

    ``counts`` is a materialized table of each training ``token`` and its count ``n``.
    ``rare_mass`` is the sum of the rare tokens' add-one smoothed counts, plus one for all unseen
    tokens combined.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    rare_mass: int
    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    embedded_words: int = 16_000,
    broadcast_words: int = 250_000,
    context_size: int = 2,
    embedding_dim: int = 16,
    shards: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens, then train on each row once, regardless of input partitioning.

    Duplicate rows are included. When assigning embeddings, frequency ties are broken by UTF-8 byte
    order. ``broadcast_words`` affects only how many counts are joined at scoring time, not results.
    """
    spark = docs.sparkSession
    cluster.ship_package(spark)
    texts = docs.select(batches.sanitize_text())
    partial_counts = texts.mapInArrow(_count_tokens, "token string, n bigint")
    with cluster.stepwise(spark):
        counts = cluster.keep(
            partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
        )
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()

    vocabulary = _build_vocabulary(counts, broadcast_words, embedded_words)
    smoothed = vocabulary.counts[: vocabulary.n_embedded] + 1
    rare_mass = max(n_tokens + n_distinct + 1 - int(smoothed.sum()), 1)
    network = LogBilinear.untrained(
        np.insert(smoothed, RARE, rare_mass), context_size, embedding_dim, seed
    )
    broadcast_vocabulary = batches.broadcast_model(spark, vocabulary)
    encoded = batches.add_computed_columns(
        docs.select(F.xxhash64("doc_id", "text").alias("hash"), "text"),
        lambda batch: [_serialize_ids(broadcast_vocabulary.value.encode(batch))],
        "ids binary",
        chunk_bytes=_CHUNK_BYTES,
    )
    network = train_network(encoded.drop("text"), network, n_tokens, shards, seed)
    return LanguageModel(counts, n_tokens, n_distinct, rare_mass, vocabulary, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's log10 probability under the network and a unigram baseline.

    Returns ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``unigram_score`` (the add-one smoothed baseline) and ``score`` (the network) for every row.
    """
    broadcast_model = batches.broadcast_model(
        docs.sparkSession, (model.vocabulary, model.network, model.rare_mass)
    )
    scored = batches.add_computed_columns(
        docs.select("doc_id", "text"),
        lambda texts: _score_batch(*broadcast_model.value, texts),
        "n_tokens bigint, n_known bigint, log_counts double, log_p double, uncounted array<string>",
        chunk_bytes=_CHUNK_BYTES,
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    scored = cluster.stash(scored.select(row_id, *key_columns(), *scored.columns[2:]))
    oov_tokens = scored.select("row_id", F.explode("uncounted").alias("token"))
    oov_stats = (
        skew_join(oov_tokens, model.counts, ["token"])
        .groupBy("row_id")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log1p("n")).alias("more_log_counts"),
        )
    )
    oov_log_counts = F.coalesce("more_log_counts", F.lit(0.0))
    log_mass = math.log1p(model.n_tokens + model.n_distinct)
    unigram_log_prob = (
        F.col("log_counts") + oov_log_counts - F.col("n_tokens") * log_mass
    )
    return scored.join(oov_stats, "row_id", "left").select(
        *DOC_KEY,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (unigram_log_prob / math.log(10)).alias("unigram_score"),
        ((F.col("log_p") + oov_log_counts) / math.log(10)).alias("score"),
    )


def _count_tokens(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in partition:
        for rows in batches.chunk_by_bytes(batch["text"], _COUNTING_CHUNK_BYTES):
            texts = batch["text"][rows]
            words, _ = batches.tokenize_whitespace(texts)
            yield pa.record_batch(words.value_counts().flatten(), ["token", "n"])
            yield pa.record_batch(
                {"token": pa.array([_END_TOKEN], words.type), "n": [len(texts)]}
            )


def _build_vocabulary(
    counts: DataFrame, broadcast_words: int, embedded_words: int
) -> Vocabulary:
    """Build the vocabulary from all words above a frequency cutoff.

    Words tied at the cutoff are included only as needed to reach ``embedded_words``.
    """
    token, n = F.col("token"), F.col("n")
    words = counts.where(token != _END_TOKEN)
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = words.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    cumulative_words = histogram["count"].to_numpy().cumsum()
    within_limit = cumulative_words <= max(broadcast_words, embedded_words)
    cutoff = int(histogram["n"].to_numpy()[~within_limit].max(initial=0))
    n_tied = max(embedded_words - int(cumulative_words[within_limit].max(initial=0)), 0)
    top_words = words.where(n > cutoff).union(
        words.where(n == cutoff).sort(token).limit(n_tied)
    )
    digest = F.concat(F.lit(" "), F.sha2(token, 256))
    token_key = F.when(
        F.octet_length(token) > _MAX_LITERAL_TOKEN_LENGTH, digest
    ).otherwise(token)
    ranked = (
        top_words.sort(n.desc(), token)
        .select(token_key.alias("token"), n)
        .toArrow()
        .to_pydict()
    )
    n_end_tokens = sum(row.n for row in counts.where(token == _END_TOKEN).collect())
    tokens = pd.Index([_END_TOKEN, *ranked["token"]], dtype=object)
    return Vocabulary(
        tokens, np.array([n_end_tokens, *ranked["n"]]), embedded_words + 1
    )


def _serialize_ids(encoded: EncodedBatch) -> list[bytes]:
    return [
        ids.tobytes()
        for ids in np.split(encoded.ids.astype(np.int32), encoded.offsets[1:-1])
    ]


def _score_batch(
    vocabulary: Vocabulary, network: LogBilinear, rare_mass: int, texts: pa.Array
) -> list:
    """Return per-text partial sums and out-of-vocabulary words, which the sums treat as unseen."""
    ids, counts, offsets, oov_tokens = vocabulary.encode(texts)
    log_counts = np.log1p(counts)
    rare_log_probs = (ids == RARE) * (log_counts - math.log(rare_mass))
    terms = (
        counts > 0,
        log_counts,
        network.log_probabilities(ids, offsets) + rare_log_probs,
    )
    return [
        np.diff(offsets),
        *(batches.row_sums(term, offsets) for term in terms),
        oov_tokens,
    ]
