"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from placeharvest.llm import batches

_CHUNK_BYTES = 1 << 21


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Add a ``shingles`` column with each document's distinct shingle hashes."""
    return batches.add_computed_columns(
        docs,
        lambda texts: [
            [hashes.view(np.int64) for hashes in shingle_sets(texts, width)]
        ],
        "shingles array<bigint>",
        chunk_bytes=_CHUNK_BYTES,
    )


def with_shingle_profile(
    docs: DataFrame, width: int, sample_fraction: float
) -> DataFrame:
    """Add the ``size``, 128-bit ``digest`` and ``probes`` of each document's shingle set.

    Probes are the shingles in the lowest ``sample_fraction`` of the hash range. The sampling is
    consistent: a shingle sampled from one set is sampled from every set that contains it.
    """
    max_probe_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def compute_profiles(texts: pa.Array) -> list[list]:
        sets = shingle_sets(texts, width)
        return [
            [len(hashes) for hashes in sets],
            [xxh3_128_digest(hashes) for hashes in sets],
            [hashes[hashes <= max_probe_hash].view(np.int64) for hashes in sets],
        ]

    schema = "size bigint, digest binary, probes array<bigint>"
    return batches.add_computed_columns(
        docs, compute_profiles, schema, chunk_bytes=_CHUNK_BYTES
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words, offsets = batches.tokenize_whitespace(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text's only shingle doesn't include words from the next.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], offsets[1:].repeat(width), 0
    )
    hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        hashes = batches.mix64(hashes + padded[position : position + len(hashes)])

    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]
