import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placeharvest.llm import bin_completion, packing
from placeharvest.llm.word_encoder import DEFAULT_TOKENIZER, WordEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tests.support.frames import assert_rows, rows

CHUNK_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [*"ab AZ'sté1.,-\t\n\v\x1c\x85\xa0 ́̌JΣİ山😀", "<|endoftext|>", "the"]


@cache
def tokenizers(name=DEFAULT_TOKENIZER):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), WordEncoder(path)


def reference_token_ids(text, name=DEFAULT_TOKENIZER):
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def expected_chunks(docs, capacity):
    for doc_id, text in docs:
        ids = np.array([*reference_token_ids(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count.

    ``placements`` holds (sequence_id, offset, length) tuples.
    """
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *offsets, end = accumulate((length for _, length in chunks), initial=0)
        assert offsets == [offset for offset, _ in chunks] and end <= capacity
    return len(sequences)


def optimal_sequence_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum bin count for these items and the minimum load of the last bin."""
        subproblems = [
            (solve(remaining[:i] + remaining[i + 1 :]), length)
            for i, length in enumerate(remaining)
        ]
        candidates = (
            (
                (n_bins, load + length)
                if load + length <= capacity
                else (n_bins + 1, length)
            )
            for (n_bins, load), length in subproblems
        )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=2)
)
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder = tokenizers(name)[1]
    assert encoder.goes_by_words == (name == DEFAULT_TOKENIZER)
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)[1:])
    ]
    assert actual == [reference_token_ids(text, name) for text in texts[1:]]


def test_bin_completion_is_optimal_even_when_best_fit_or_lower_bound_is_not_tight():
    rng = random.Random(1)
    n_improved = 0
    n_above_bound = 0
    for _ in range(300):
        lengths = rng.choices(range(rng.randint(1, 25), 60), k=rng.randint(0, 11))
        best_fit_bins = bin_completion.best_fit_decreasing(lengths, 100)
        bins = bin_completion.improve_packing(best_fit_bins, 100, 10**6)
        assert sorted(sum(bins, [])) == sorted(lengths) and all(
            sum(b) <= 100 for b in bins
        )
        assert (
            bin_completion.bin_count_lower_bound(lengths, 100)
            <= len(bins)
            == optimal_sequence_count(lengths, 100)
        )
        n_improved += len(bins) < len(best_fit_bins)
        n_above_bound += len(bins) > bin_completion.bin_count_lower_bound(lengths, 100)
        assert bin_completion.improve_packing(best_fit_bins, 100, 0) == best_fit_bins
    assert n_improved and n_above_bound


def test_yields_exactly_the_undominated_completions_by_descending_load():
    def subsets(items):
        return {
            subset for n in range(len(items) + 1) for subset in combinations(items, n)
        }

    rng = random.Random(2)
    for _ in range(300):
        longest, *others = sorted(
            rng.choices(range(1, 16), k=rng.randint(1, 8)), reverse=True
        )
        expected = [
            [longest, *completion]
            for completion in subsets(others)
            if (slack := 30 - longest - sum(completion)) >= 0
            and not any(
                sum(subset) <= unused <= sum(subset) + slack and subset != (unused,)
                for unused in Counter(others) - Counter(completion)
                for subset in subsets(completion)
            )
        ]
        items = bin_completion.Items([longest, *others], 10**6)
        actual = list(items.completions(30, max_waste=30, fair_waste=0))
        assert sorted(actual) == sorted(expected) and actual == sorted(
            actual, key=sum, reverse=True
        )
        assert sorted(items.completions(30, 4, 4)) == sorted(
            b for b in expected if sum(b) >= 26
        )


def test_sharded_packing_beats_global_best_fit_regardless_of_partitioning(spark):
    lengths = random.Random(3).choices(range(200, 500), k=6000)
    chunks_df = table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        CHUNK_SCHEMA,
    )

    def collect_placements(df):
        packed_df = packing.pack_pieces(df, 1000, shard_pieces=600)
        return sorted(
            rows(packed_df.select("sequence_id", "offset", "length", "doc_id"))
        )

    placements = collect_placements(chunks_df)
    assert sorted((doc_id, length) for *_, length, doc_id in placements) == list(
        enumerate(lengths)
    )
    n_sequences = validate_and_count_sequences([row[:3] for row in placements], 1000)
    assert n_sequences < 0.97 * len(bin_completion.best_fit_decreasing(lengths, 1000))
    assert collect_placements(chunks_df.repartition(7)) == placements


def test_merges_trailing_sequences_across_shards_of_duplicate_rows(spark):
    packed_df = packing.pack_pieces(
        table(spark, [(None, 0, 1)] * 990, CHUNK_SCHEMA), 8, shard_pieces=100
    )
    assert (
        validate_and_count_sequences(
            rows(packed_df.select("sequence_id", "offset", "length")), 8
        )
        == 124
    )


def test_chunks_with_invalid_length_get_null_offset(spark):
    chunks_df = table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate([None, 0, 9, 8])],
        CHUNK_SCHEMA,
    )
    packed_df = packing.pack_pieces(chunks_df.withColumnRenamed("key", "offset"), 8)
    assert len(packed_df.columns) == len(chunks_df.columns) + 1
    assert_rows(
        packed_df.select("doc_id", "offset"), [(0, None), (1, None), (2, None), (3, 0)]
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_sequences_contain_every_input_token_exactly_once(spark, is_empty):
    rng = random.Random(4)
    texts = [
        "a " * 63,
        "a " * 64,
        "x" * 5000,
        *(generate_text(rng, n) for n in (5, 9, 20, 30_000)),
    ]
    docs = [] if is_empty else [*enumerate(texts), *EDGE_CASE_ROWS]
    chunks_df = packing.tokenize_and_split(
        table(spark, docs), tokenizers()[1], 1, capacity=64
    )
    expected = list(expected_chunks(docs, 64))
    assert_rows(chunks_df, expected)
    sequences_df = packing.assemble_sequences(packing.pack_pieces(chunks_df, 64))
    actual = [
        (
            chunk["doc_id"],
            chunk["piece"],
            ids[4 * chunk["offset"] :][: 4 * chunk["length"]],
        )
        for _, length, ids, chunks in rows(sequences_df)
        for chunk in chunks
        if len(ids) == 4 * length <= 256
    ]
    assert Counter(actual) == Counter((*row[:2], row[4]) for row in expected)
