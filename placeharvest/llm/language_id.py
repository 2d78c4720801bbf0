"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts per partition and sums the counts in Spark. The
log-probability matrix, whose size is independent of the corpus, is broadcast. Each batch of texts
is scored by multiplying its sparse count matrix by that matrix. If the languages do not fit in one
matrix, scoring takes several passes.

The posterior only compares known languages, so it can be near 1 even for gibberish. Filtering
therefore also checks a text's n-gram surprisal against a leave-one-out baseline from training.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import batches
from placeharvest.llm.documents import unique_column_name

UNDETERMINED = "und"
MAX_MATRIX_CELLS = 1 << 24

_LETTER = r"\p{L}"
_SPACE = ord(" ")
# ASCII digits and punctuation carry no language signal. The last entry covers all non-ASCII.
_IS_WORD_CHAR = np.array([chr(code).isalpha() for code in range(128)] + [True])
_WINDOW_CHARS = 1 << 16
_LANGUAGES_PER_TASK = 32
# Sampling noise tolerance: a text with n n-grams is allowed _CHANCE / sqrt(n) extra surprisal.
_CHANCE = 4


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse count matrix in chunks of (row, bucket, count), ordered by row."""
        codes, row_indices = _normalize_characters(texts)
        for start in range(0, len(codes), _WINDOW_CHARS):
            window = slice(start, start + _WINDOW_CHARS + self.longest - 1)
            cells = np.concatenate(
                list(self._cells(codes[window], row_indices[window]))
            )
            cells, counts = np.unique(cells, return_counts=True)
            yield cells >> self.bits, cells & ((1 << self.bits) - 1), counts

    def _cells(
        self, codes: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        row_offsets = row_indices[:_WINDOW_CHARS] << self.bits
        hashes = np.ones(len(row_offsets), np.uint32)
        for shift in range(self.longest):
            last_codes = codes[shift : shift + _WINDOW_CHARS]
            n = len(last_codes)
            hashes = (hashes[:n] ^ (hashes[:n] >> 15) ^ last_codes) * np.uint32(
                0x9E3779B1
            )
            is_same_row = row_indices[:n] == row_indices[shift : shift + n]
            yield (row_offsets[:n] | hashes >> (32 - self.bits))[is_same_row]


@dataclass(frozen=True)
class LanguageBlock:
    """The columns of the log-probability matrix for a subset of languages.

    Buckets unseen in every language are stored as zeros; their true log-probability is
    ``log_unseen``. ``typical`` and ``spread`` are the mean and standard deviation of a held-out
    n-gram's log-probability.
    """

    hasher: NgramHasher
    languages: np.ndarray
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_unseen: np.ndarray
    typical: np.ndarray
    spread: np.ndarray

    def judge(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's top language, joint log score, inverse posterior and surprisal."""
        scores = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros((2, len(texts)))
        for rows, buckets, counts in self.hasher.counts(texts):
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            terms = self.log_probabilities.take(buckets, axis=0) * counts[:, None]
            scores += batches.row_sums(terms, offsets)
            totals += [
                batches.row_sums(n, offsets)
                for n in (counts, counts * (terms[:, 0] == 0))
            ]
        log_joint = scores + self.log_priors
        best = log_joint.argmax(axis=1)
        top = log_joint.max(axis=1)
        n = np.maximum(totals[0], 1)
        mean_log_prob = (
            top - self.log_priors[best] + totals[1] * self.log_unseen[best]
        ) / n
        surprisal = (self.typical[best] - mean_log_prob) / self.spread[
            best
        ] - _CHANCE / np.sqrt(n)
        return [
            self.languages[best],
            top,
            np.exp(log_joint - top[:, None]).sum(axis=1),
            surprisal,
        ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained naive Bayes language classifier.

    ``counts`` is a materialized table of ``lang``, ``bucket`` and ``n``. Bucket -1 holds the number
    of training texts.
    """

    hasher: NgramHasher
    counts: DataFrame
    smoothing: float

    def blocks(self) -> Iterator[LanguageBlock]:
        """Yield blocks of languages in alphabetical order, sized to fit ``MAX_MATRIX_CELLS``."""
        n_buckets = 1 << self.hasher.bits
        lang = F.col("lang")
        block_size = max(MAX_MATRIX_CELLS // n_buckets, 1)
        labels = self.counts.filter("bucket < 0")
        ngram_counts = self.counts.filter("bucket >= 0")
        is_seen = np.zeros((n_buckets, 1), bool)
        is_seen[
            ngram_counts.select("bucket").distinct().toArrow()["bucket"].to_numpy()
        ] = True
        while label_rows := labels.sort(lang).take(block_size):
            languages = pa.array([row.lang for row in label_rows])
            cells = ngram_counts.filter(
                lang.between(label_rows[0].lang, label_rows[-1].lang)
            ).toArrow()
            counts = np.zeros((n_buckets, len(label_rows)), np.float32)
            columns = pc.index_in(cells["lang"], languages).to_numpy()
            counts[cells["bucket"].to_numpy(), columns] = cells["n"].to_numpy()
            log_probs, *calibration = _estimate_parameters(counts, self.smoothing)
            names = np.array(languages)
            log_priors = np.log([row.n for row in label_rows])
            yield LanguageBlock(
                self.hasher, names, log_priors, log_probs * is_seen, *calibration
            )
            labels = labels.filter(lang > label_rows[-1].lang)


def train_language_identifier(
    labelled: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageIdentifier:
    """Train on the ``text`` of every row with a non-null ``lang``, including duplicate rows."""
    cluster.ship_package(labelled.sparkSession)
    labelled = labelled.select(
        F.col("lang").cast("string"), batches.sanitize_text()
    ).dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, hasher), "lang string, bucket bigint, n bigint"
    )
    counts = cluster.stash(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    return LanguageIdentifier(hasher, counts, smoothing)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the text.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has
    no languages. Ties are broken alphabetically.
    """
    scored, temp_column, best, score = _predict_languages(docs, identifier)
    has_prediction = F.col("text").rlike(_LETTER) & best.isNotNull()
    lang = F.when(has_prediction, best["lang"]).otherwise(UNDETERMINED)
    output_columns = {
        "lang_pred": lang,
        "score": F.when(has_prediction, score).otherwise(0.0),
    }
    return scored.withColumns(output_columns).drop(temp_column)


def keep_identified(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.8,
    max_surprisal: float = 1,
) -> DataFrame:
    """Keep rows confidently classified as a known language, with all columns unchanged.

    A row needs a score of at least ``min_score`` and a mean n-gram log-probability at most
    ``max_surprisal`` standard deviations below the language's held-out mean. This drops gibberish
    and unknown languages. Texts without letters are always dropped. If the model has no languages,
    all other rows are kept.
    """
    scored, temp_column, best, score = _predict_languages(docs, identifier)
    is_accepted = best.isNull() | (
        (score >= min_score) & (best["surprise"] <= max_surprisal)
    )
    return scored.filter(F.col("text").rlike(_LETTER) & is_accepted).drop(temp_column)


def _count_ngrams(
    hasher: NgramHasher, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(1 + (1 << hasher.bits), np.int64))

    def flush_counts(lang: pa.Scalar) -> pa.RecordBatch:
        totals = counts_by_lang.pop(lang)
        seen = np.flatnonzero(totals)
        columns = {
            "lang": pa.repeat(lang, len(seen)),
            "bucket": seen - 1,
            "n": totals[seen],
        }
        return pa.record_batch(columns)

    for batch in partition:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts_by_lang[lang][0] += len(texts)
            for rows in batches.chunk_by_bytes(texts):
                for _, buckets, counts in hasher.counts(texts[rows]):
                    np.add.at(counts_by_lang[lang][1:], buckets, counts)
            if len(counts_by_lang) > _LANGUAGES_PER_TASK:
                yield flush_counts(lang)
    yield from map(flush_counts, list(counts_by_lang))


def _predict_languages(
    docs: DataFrame, identifier: LanguageIdentifier
) -> tuple[DataFrame, str, Column, Column]:
    """Add a temporary array column with one prediction per language block.

    Returns the DataFrame, that column's name, the best prediction and its posterior probability.
    """
    temp_column = unique_column_name(docs, "_verdicts")
    types = {
        "lang": "string",
        "evidence": "double",
        "odds": "double",
        "surprise": "double",
    }
    columns = {field: unique_column_name(docs, f"_{field}") for field in types}
    schema = ", ".join(f"{columns[field]} {dtype}" for field, dtype in types.items())
    prediction = F.struct(
        *(F.col(column).alias(field) for field, column in columns.items())
    )
    empty_array = F.array().cast(
        f"array<struct<{', '.join(map(': '.join, types.items()))}>>"
    )
    docs = docs.withColumn(temp_column, empty_array)
    for i, block in enumerate(identifier.blocks()):
        predict = partial(
            _predict_block, batches.broadcast_model(docs.sparkSession, block)
        )
        # Materialize between passes so that only one block is applied at a time.
        docs = batches.add_computed_columns(
            cluster.stash(docs) if i else docs, predict, schema
        )
        docs = docs.withColumn(
            temp_column, F.array_append(temp_column, prediction)
        ).drop(*columns.values())
    log_joint = F.col(temp_column)["evidence"]
    top = F.array_max(log_joint)
    best = F.get(temp_column, F.array_position(log_joint, top).cast("int") - 1)
    normalizer = F.aggregate(
        temp_column, F.lit(0.0), lambda acc, x: acc + x.odds * F.exp(x.evidence - top)
    )
    return docs, temp_column, best, F.try_divide(F.lit(1), normalizer)


def _predict_block(block: Broadcast, texts: pa.Array) -> list[np.ndarray]:
    return block.value.judge(texts)


def _normalize_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with one space around each word, and their row indices."""
    codes, offsets = batches.to_code_points(
        [f" {text.lower()} " for text in texts.to_pylist()]
    )
    is_word_char = _IS_WORD_CHAR.take(codes, mode="clip")
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    keep_mask[offsets[:-1]] = True
    return (
        np.where(is_word_char, codes, _SPACE)[keep_mask],
        batches.offsets_to_row_indices(offsets)[keep_mask],
    )


def _estimate_parameters(
    counts: np.ndarray, smoothing: float
) -> tuple[np.ndarray, ...]:
    """Return smoothed log-probabilities, ``log_unseen``, ``typical`` and ``spread`` (minimum 1)."""
    totals = np.maximum(counts.sum(axis=0, dtype=np.float64), 1)
    log_mass = np.log(totals + smoothing * len(counts)).astype(np.float32)
    held_out = np.log(np.maximum(counts - 1, 0) + np.float32(smoothing)) - log_mass
    mean = (counts * held_out).sum(axis=0, dtype=np.float64) / totals
    variance = (counts * held_out**2).sum(axis=0, dtype=np.float64) / totals - mean**2
    log_probs = np.log(counts + np.float32(smoothing)) - log_mass
    return (
        log_probs,
        np.log(smoothing) - log_mass,
        mean,
        np.sqrt(np.maximum(variance, 1)),
    )
