import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from placeharvest.llm import lm_scoring
from placeharvest.llm.queries import read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, split_on_whitespace, table
from tests.support.frames import assert_rows, rows


def generate_markov_words(rng, n):
    """Generate ``n`` words from a Markov chain with two possible successors per word."""
    state, words = rng.randrange(30), []
    for _ in range(n):
        state = (state * 7 + rng.choice([1, 2])) % 30
        words.append(f"w{state}")
    return words


def training_docs():
    rng = random.Random(1)
    texts = [
        f"{' '.join(generate_markov_words(rng, 300))} {generate_text(rng, 5)}"
        for _ in range(400)
    ]
    return [*enumerate([*texts, "x" * 100, "É É é W1"]), *EDGE_CASE_ROWS]


def tokens(text):
    return [*split_on_whitespace(text), None]


@pytest.fixture(scope="module")
def trained(spark):
    docs_df = table(spark, training_docs())
    return lm_scoring.train_language_model(
        docs_df, embedded_words=35, broadcast_words=90
    )


def collect_scores(spark, docs, model):
    scored_df = lm_scoring.score_documents(table(spark, docs), model).drop("text_hash")
    return sorted(rows(scored_df), key=lambda row: repr(row[:3]))


def dense_softmax(network, context_ids):
    """Compute reference next-token probabilities given ``context_ids`` (most recent first)."""
    n_ids = len(network.classes)
    n_outputs = len(network.priors)
    weights = network.weights
    predicted = sum(
        weights[n_outputs + i] * pos_weights
        for i, pos_weights in zip(context_ids, weights[-len(context_ids) :])
    )
    odds = np.exp(weights[:n_outputs].astype(float) @ predicted) * network.priors
    within_class_probs = (
        odds[:n_ids] / np.bincount(network.classes, odds[:n_ids])[network.classes]
    )
    return within_class_probs * (odds[n_ids:] / odds[n_ids:].sum())[network.classes]


def test_unigram_and_neural_scores_match_reference(spark, trained):
    rng = random.Random(2)
    docs = [
        *enumerate(
            [
                generate_text(rng, 20),
                generate_text(rng, 50_000),
                "x" * 100,
                "É unseen W1",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    counts = Counter(token for _, text in training_docs() for token in tokens(text))
    total_mass = counts.total() + len(counts) + 1
    top_words = sorted(filter(None, counts), key=lambda word: (-counts[word], word))[
        :35
    ]
    token_to_id = {token: n for n, token in enumerate([None, *top_words], 1)}
    rare_mass = total_mass - sum(counts[token] + 1 for token in token_to_id)

    def build_expected_row(doc_id, text):
        train_counts = [counts[token] for token in tokens(text)]
        ids = [1, 1, *(token_to_id.get(token, 0) for token in tokens(text))]
        neural_score = sum(
            n * math.log10(dense_softmax(trained.network, [prev1, prev2])[target])
            for (prev2, prev1, target), n in Counter(zip(ids, ids[1:], ids[2:])).items()
        )
        rare_tokens = [token for token in tokens(text) if token not in token_to_id]
        neural_score += sum(
            math.log10((counts[token] + 1) / rare_mass) for token in rare_tokens
        )
        unigram_score = sum(math.log10((n + 1) / total_mass) for n in train_counts)
        return (
            doc_id,
            len(train_counts),
            sum(n > 0 for n in train_counts),
            *map(pytest.approx, (unigram_score, neural_score)),
        )

    assert (
        trained.n_tokens == counts.total() and 36 < len(trained.vocabulary.tokens) <= 91
    )
    expected = sorted(
        (build_expected_row(*doc) for doc in docs), key=lambda row: repr(row[:3])
    )
    assert collect_scores(spark, docs, trained) == expected


def test_next_token_probabilities_sum_to_one(trained):
    n_ids = len(trained.network.classes)
    for context in ([], [5], [0, 9], [3, 4, 20]):
        sequences = np.array([[*context, token] for token in range(n_ids)])
        offsets = np.arange(n_ids + 1) * sequences.shape[1]
        log_probs = trained.network.log_probabilities(sequences.ravel(), offsets)[
            offsets[1:] - 1
        ]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_network_learns_word_order_unlike_unigram_model(spark, trained):
    rng = random.Random(3)
    words = generate_markov_words(rng, 500)
    docs = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    (*_, unigram_score, ordered_score), (*_, shuffled_score) = collect_scores(
        spark, docs, trained
    )
    assert shuffled_score < unigram_score < 2 * ordered_score


def test_tied_and_long_words_get_embeddings_despite_low_broadcast_limit(spark):
    counts = [(f"w{n:03}", 1) for n in range(100)] + [("x" * 65, 9), ("", 1)]
    counts_df = table(spark, counts, "token string, n bigint").select("token", "n")
    vocabulary = lm_scoring._build_vocabulary(
        counts_df, broadcast_words=2, embedded_words=4
    )
    ids = vocabulary.encode(
        pa.array([f"{'X' * 65} w000 w001 w002 w003 {'x' * 66}"])
    ).ids
    assert ids.tolist() == [2, 3, 4, 5, 0, 0, 1]


def test_weights_are_independent_of_partitioning(spark, trained):
    docs_df = table(spark, training_docs()).repartition(32)
    retrained = lm_scoring.train_language_model(
        docs_df, embedded_words=35, broadcast_words=10**6
    )
    assert (retrained.network.weights == trained.network.weights).all()


def test_sharded_training_perplexity_is_close_to_single_shard(spark, data_root):
    docs_df = read_corpus_table(spark, data_root / "sf0.01")

    def compute_perplexity(shards):
        model = lm_scoring.train_language_model(
            docs_df.filter("doc_id % 7 > 0"), shards=shards
        )
        scored_df = lm_scoring.score_documents(docs_df.filter("doc_id % 7 = 0"), model)
        return scored_df.selectExpr("pow(10, -sum(score) / sum(n_tokens))").first()[0]

    assert compute_perplexity(32) < 1.05 * compute_perplexity(1)


def test_handles_empty_training_and_scoring_input(spark):
    untrained = lm_scoring.train_language_model(table(spark, []))
    expected = (1, 3, 0, 0.0, 3 * math.log10(0.5))
    assert collect_scores(spark, [(1, "two words")], untrained) == [
        pytest.approx(expected)
    ]
    assert_rows(lm_scoring.score_documents(table(spark, []), untrained), [])
