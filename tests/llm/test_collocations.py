import random
import re
from collections import Counter

import numpy as np
import pytest

from placeharvest import cluster
from placeharvest.llm import collocations
from placeharvest.llm.pair_tiles import count_pairs
from tests.llm.corpus import EDGE_CASE_ROWS, split_on_whitespace, table
from tests.support.frames import assert_rows

LABELLED_DOC_SCHEMA = "doc_id bigint, text string, lang string"


def brute_force(docs, min_count, longest=4):
    def ngrams(words, max_n):
        spans = (
            (i, i + n) for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
        )
        return (tuple(words[start:end]) for start, end in spans)

    counts, totals = Counter(), Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            totals[lang] += len(split_on_whitespace(segment))
            counts.update(
                (lang, words) for words in ngrams(split_on_whitespace(segment), longest)
            )
    frequent = {
        key: freq
        for key, freq in counts.items()
        if freq >= min_count and len(key[1]) > 1
    }
    nested = {
        (lang, ngram)
        for (lang, words), freq in frequent.items()
        for ngram in ngrams(words, len(words) - 1)
        if 100 * freq >= 80 * counts[lang, ngram]
    }
    for (lang, words), freq in frequent.items():
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(splits, key=lambda split: 2_000_000 * freq // sum(split))
        if (lang, words) not in nested:
            yield lang, " ".join(words), freq, *weakest_split, totals[
                lang
            ], 2_000_000 * freq // sum(weakest_split)


def corpus():
    rng = random.Random(1)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "山",
        "x-y",
        "\0",
        "\xa0",
        "new york city",
        "of the",
        "q" * 99,
    ]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\v\f\r"]

    def random_text(n):
        return "".join(
            rng.choice(words[: rng.randint(1, 12)]) + rng.choice(separators)
            for _ in range(n)
        )

    docs = [
        (n, random_text(rng.randrange(60)), rng.choice(["aa", "", "und", None]))
        for n in range(300)
    ]
    docs += [
        (1, random_text(40_000), "aa"),
        (2, "echo " * 50, "bb"),
        (3, "row end", "bb"),
    ]
    return (
        docs + [(*row, "cc") for row in EDGE_CASE_ROWS] * 3 + [(4, "lonely", "bb")] * 9
    )


@pytest.mark.parametrize(
    "broadcast_ranks", [500_000, 7], ids=["broadcast", "mostly joined"]
)
def test_collocations_match_brute_force(spark, broadcast_ranks):
    docs_df = table(spark, corpus(), LABELLED_DOC_SCHEMA)
    result_df = collocations.mine_collocations(
        docs_df, min_count=5, broadcast_ranks=broadcast_ranks
    )
    expected = list(brute_force(corpus(), 5))
    assert {row[1].count(" ") for row in expected} == {1, 2, 3}
    assert ("aa", "new york") not in {row[:2] for row in expected}
    assert_rows(result_df, expected)


def test_joined_ranks_stay_aligned_with_rows_across_batch_chunks(spark):
    docs = [(n, f"{'x' * 1_500_000} a b{n % 2} c. d e", "aa") for n in range(8)]
    result_df = collocations.mine_collocations(
        table(spark, docs, LABELLED_DOC_SCHEMA).coalesce(1), 4, 2, 80, 1
    )
    assert_rows(result_df, brute_force(docs, 4, longest=2))


@pytest.mark.parametrize("side", [1, 16, 512])
def test_dense_and_sparse_tiles_count_each_pair_once(side):
    ids = np.append(
        np.random.default_rng(2).zipf(1.3, 100_000) - 1, [2**62, 2**62 + 1] * 2
    )
    batches = list(count_pairs(ids[:-1], ids[1:], side))
    actual = [
        cell
        for batch in batches
        for cell in zip(*(column.tolist() for column in batch))
    ]
    expected = Counter(zip(ids[:-1].tolist(), ids[1:].tolist()))
    assert len(batches) > 1 and sorted(actual) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    freq = 3 * 10**18
    phrase = (
        "aa",
        ["x", "y", "z"],
        [3 * freq, 3 * freq - 1, freq],
        [freq, 3 * freq - 2, 3 * freq],
        freq,
        1,
    )
    array_fields = "words array<string>, heads array<bigint>, tails array<bigint>"
    schema = f"lang string, {array_fields}, a bigint, n bigint"
    scored_df = collocations._score_phrases(
        cluster.local_table(spark, [phrase], schema)
    )
    assert_rows(scored_df, [("aa", "x y z", freq, 3 * freq, 3 * freq - 2, 1, 333_333)])


def test_ties_are_ranked_by_count_and_then_by_utf8_bytes(spark):
    phrases = [
        ("aa", "😀", 1, 5),
        ("aa", "￿", 1, 5),
        ("aa", "z", 2, 5),
        ("aa", "é", 1, 6),
    ]
    schema = "lang string, phrase string, a bigint, score bigint"
    phrases_df = cluster.local_table(spark, [*phrases, ("bb", "b", 1, 1)], schema)
    top_df = collocations.top_collocations(phrases_df, top=3).select(
        "lang", "rank", "phrase"
    )
    assert_rows(
        top_df, [("aa", 1, "é"), ("aa", 2, "z"), ("aa", 3, "￿"), ("bb", 1, "b")]
    )


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, "rare words", "aa")]])
def test_returns_no_collocations_without_frequent_words(spark, docs):
    phrases_df = collocations.mine_collocations(
        table(spark, docs, LABELLED_DOC_SCHEMA), longest=3
    )
    assert_rows(collocations.top_collocations(phrases_df), [])
