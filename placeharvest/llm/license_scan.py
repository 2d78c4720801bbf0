"""Detect license notices using a positional inverted index of each template's rarest words.

Spark computes the document frequency of every license word. The words with the highest inverse
document frequency (IDF) are indexed with their template positions. Each hit in a document implies
a start offset for a template. A candidate is verified only where multiple postings agree on that
offset: it must contain all of the template's key phrases and enough of its words in order.

Enough words are indexed per template that every valid match must contain some of them.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placeharvest import cluster
from placeharvest.llm import batches
from placeharvest.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate

_SCHEMA = (
    "n_words bigint, phrase_starts array<bigint>, phrase_labels array<string>,"
    " licenses array<string>, score double"
)
_MIN_AGREEING_POSTINGS = 2
_CHUNK_BYTES = 1 << 21
WINDOW_POSTINGS = 1 << 17


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_coverage: float = 0.8,
    max_drift: int = 12,
) -> DataFrame:
    """Add license detection columns to each document. Null and empty texts have no matches.

    ``licenses`` lists the labels of templates with at least ``min_coverage`` of their words matched
    in order, with a relative shift of at most ``max_drift`` words. ``score`` is the highest such
    coverage, or 0. ``phrase_starts`` and ``phrase_labels`` hold the word offsets and labels of
    exact ``phrases`` matches, and ``n_words`` is the word count. All lists are sorted, and labels
    are distinct.
    """
    patterns = [
        *phrases,
        *(text for t in templates for text in (t.text, *t.key_phrases)),
    ]
    vocabulary = batches.tokenize_alphanumeric(pa.array(patterns, pa.string()))[
        0
    ].unique()
    idf = _compute_idf(docs, vocabulary)
    index = LicenseIndex(vocabulary, idf, templates, phrases, min_coverage, max_drift)
    broadcast_index = batches.broadcast_model(docs.sparkSession, index)
    return batches.add_computed_columns(
        docs,
        lambda texts: broadcast_index.value.scan(texts),
        _SCHEMA,
        chunk_bytes=_CHUNK_BYTES,
    )


class LicenseIndex:
    """Positional inverted index over license templates.

    Word ids are 1-based positions in ``vocabulary``; 0 marks an out-of-vocabulary word.
    """

    def __init__(
        self,
        vocabulary: pa.Array,
        idf: np.ndarray,
        templates: Sequence[LicenseTemplate],
        phrases: Mapping[str, str],
        min_coverage: float,
        max_drift: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._min_coverage = min_coverage
        self._max_drift = max_drift
        self._labels = [template.label for template in templates]
        self._phrases = list(zip(self._encode(list(phrases)), phrases.values()))
        self._key_phrases = [
            list(map(_ids_to_string, self._encode(t.key_phrases))) for t in templates
        ]
        encoded_templates = self._encode([template.text for template in templates])
        self._wordings = list(map(_ids_to_string, encoded_templates))
        self._reach = max(map(len, encoded_templates), default=0) + max_drift
        self._word_shares = np.zeros((len(encoded_templates), len(vocabulary) + 1))
        for term_frequencies, words in zip(self._word_shares, encoded_templates):
            np.add.at(term_frequencies, words, 1 / max(len(words), 1))

        postings = []
        for template_id, words in enumerate(encoded_templates):
            min_matches = math.ceil(min_coverage * len(words) - 1e-9)
            if min_matches < _MIN_AGREEING_POSTINGS:
                raise ValueError(
                    f"template {templates[template_id].text!r} is too short"
                )
            idf_order = np.argsort(-idf[words], kind="stable")
            indexed = idf_order[: len(words) - min_matches + _MIN_AGREEING_POSTINGS]
            postings += [
                (words[position], template_id, position) for position in indexed
            ]
        words, self._templates, self._positions = (
            np.array(sorted(postings), int).reshape(-1, 3).T
        )
        self._first_posting = np.searchsorted(words, np.arange(len(vocabulary) + 2))

    def scan(self, texts: pa.Array) -> list:
        """Compute the ``scan_licenses`` output columns for a batch of texts."""
        ids, offsets = _encode_words(texts, self._vocabulary)
        phrase_matches = [[] for _ in texts]
        coverages = [{} for _ in texts]
        for words, label in self._phrases:
            starts = _find_phrase_starts(words, ids, offsets)
            rows = _find_row_indices(starts, offsets)
            for row, position in zip(rows.tolist(), (starts - offsets[rows]).tolist()):
                phrase_matches[row].append((position, label))
        for row, template_id, start in self._candidates(ids, offsets):
            label, matches = self._labels[template_id], coverages[row]
            if matches.get(label) != 1:
                begin = max(start - self._max_drift, offsets[row])
                end = min(
                    start + len(self._wordings[template_id]) + self._max_drift,
                    offsets[row + 1],
                )
                coverage = self._coverage(template_id, _ids_to_string(ids[begin:end]))
                if coverage >= matches.get(label, self._min_coverage):
                    matches[label] = coverage
        return [
            np.diff(offsets),
            [sorted(start for start, _ in matches) for matches in phrase_matches],
            [sorted({label for _, label in matches}) for matches in phrase_matches],
            [sorted(matches) for matches in coverages],
            [max(matches.values(), default=0.0) for matches in coverages],
        ]

    def _encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        ids, offsets = _encode_words(pa.array(texts, pa.string()), self._vocabulary)
        return [ids[start:end] for start, end in pairwise(offsets)]

    def _candidates(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each (row, template id, start) on which two postings agree within ``max_drift``.

        Words are processed in windows with a bounded number of postings. Each window has enough
        lookahead to cover every candidate that starts inside it.
        """
        n_postings = np.diff(self._first_posting)
        for window in batches.slice_by_size(
            n_postings.astype(np.int32)[ids], WINDOW_POSTINGS
        ):
            for candidate in self._agreements(ids, offsets, window):
                if window.start <= max(candidate[2], 0) < window.stop:
                    yield candidate

    def _agreements(
        self, ids: np.ndarray, offsets: np.ndarray, window: slice
    ) -> Iterator[tuple]:
        window_ids = ids[window.start : window.stop + self._reach]
        hit_offsets = batches.sizes_to_offsets(np.diff(self._first_posting)[window_ids])
        word_idx = batches.offsets_to_row_indices(hit_offsets)
        postings = (
            self._first_posting[window_ids[word_idx]]
            + np.arange(len(word_idx))
            - hit_offsets[word_idx]
        )
        # Prune templates with too few of their words present to match, e.g. in a numeric dump.
        context_ids = ids[
            max(window.start - self._max_drift, 0) : window.stop + self._reach
        ]
        max_coverage = self._word_shares[
            :, np.flatnonzero(np.bincount(context_ids))
        ].sum(axis=1)
        can_match = (max_coverage >= self._min_coverage - 1e-9)[
            self._templates[postings]
        ]
        word_idx = word_idx[can_match] + window.start
        postings = postings[can_match]
        rows = _find_row_indices(word_idx, offsets)
        positions = self._positions[postings]
        hits = np.stack(
            [rows, self._templates[postings], word_idx - positions, positions]
        )
        hits = hits[:, np.lexsort(hits[::-1])]
        rows, templates, starts, positions = np.diff(hits)
        is_aligned = (
            (rows == 0)
            & (templates == 0)
            & (starts <= self._max_drift)
            & (positions != 0)
        )
        return iter(dict.fromkeys(zip(*hits[:3, np.flatnonzero(is_aligned)].tolist())))

    def _coverage(self, template_id: int, window: str) -> float:
        if not all(phrase in window for phrase in self._key_phrases[template_id]):
            return 0.0
        pattern = self._wordings[template_id]
        blocks = SequenceMatcher(
            None, pattern, window, autojunk=False
        ).get_matching_blocks()
        return sum(block.size for block in blocks) / len(pattern)


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the corpus-wide IDF of each word id. Collects only one row per vocabulary word."""
    n_ids = len(vocabulary) + 1

    def count_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(n_ids, np.int64)
        for batch in partition:
            for rows in batches.chunk_by_bytes(batch["text"], _CHUNK_BYTES):
                ids, offsets = _encode_words(batch["text"][rows], vocabulary)
                doc_word_keys = np.unique(
                    (batches.offsets_to_row_indices(offsets) * n_ids + ids)[ids > 0]
                )
                frequencies += np.bincount(doc_word_keys % n_ids, minlength=n_ids)
            frequencies[0] += len(batch)
        yield pa.record_batch({"word": np.arange(n_ids), "n": frequencies})

    cluster.ship_package(docs.sparkSession)
    partial_counts = docs.select(batches.sanitize_text()).mapInArrow(
        count_partition, "word bigint, n bigint"
    )
    doc_counts = dict(partial_counts.groupBy("word").sum("n").collect())
    frequencies = np.array([doc_counts.get(word_id, 0) for word_id in range(n_ids)])
    return np.log((frequencies[0] + 1) / (frequencies + 1))


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = batches.tokenize_alphanumeric(texts)
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1, offsets


def _ids_to_string(ids: np.ndarray) -> str:
    """Encode each word id as one character so sequences can be searched and aligned as strings."""
    return "".join(map(chr, ids.tolist()))


def _find_row_indices(word_idx: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, word_idx, side="right") - 1


def _find_phrase_starts(
    phrase: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(ids == phrase[0])
    starts = starts[
        starts + len(phrase) <= offsets[_find_row_indices(starts, offsets) + 1]
    ]
    for position, word_id in enumerate(phrase):
        starts = starts[ids[starts + position] == word_id]
    return starts
