import random
from fractions import Fraction
from itertools import combinations

import pytest

from placeharvest import cluster
from placeharvest.llm import jaccard_join, size_aware_join
from placeharvest.llm.size_aware_join import Threshold
from placeharvest.operators.skew import fan_out_join
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    generate_words,
    generate_text,
    split_on_whitespace,
    table,
)
from tests.support.frames import assert_rows


def shingle_set(text, width):
    words = split_on_whitespace(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def find_similar_set_pairs(sets, threshold):
    for a, b in combinations(set(sets) - {frozenset()}, 2):
        overlap = len(a & b)
        if Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(str(threshold)):
            yield a, b


def brute_force(docs, width, threshold):
    sets = [shingle_set(text, width) for _, text in docs]
    components = {shingles: {shingles} for shingles in sets}
    for a, b in find_similar_set_pairs(sets, threshold):
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    for (doc_id, _), doc_shingles in zip(docs, sets):
        ids = [
            other_id
            for (other_id, _), shingles in zip(docs, sets)
            if shingles in components[doc_shingles]
        ]
        yield doc_id, len(doc_shingles), min(ids, key=by_id) if doc_shingles else doc_id


def corpus(seed):
    """Generate near-duplicates of varying length with similarities around the threshold.

    Also includes a transitive chain, a large cluster and a passage shared by many documents.
    """
    rng = random.Random(seed)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 1)
            )
        return words

    texts = []
    for length in (1, 2, 3, 5, 8, 9, 10, 12, 16, 23, 40, 90, 400, 6000):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(original, rng.randint(0, 1 + length // 40))
            for _ in range(6)
        ]
    chain_words, cluster_words, shared_passage = (
        generate_words(rng, n) for n in (200, 70, 60)
    )
    texts += [chain_words[start : start + 80] for start in range(0, 120, 5)]
    texts += [apply_random_edits(cluster_words, rng.randint(0, 4)) for _ in range(80)]
    texts += [
        shared_passage + generate_words(rng, rng.randint(1, 30)) for _ in range(40)
    ]
    texts = [" ".join(words) for words in texts] + ["A\tb", "a B", "É", "é"]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0]), (3, texts[1])]


@pytest.mark.parametrize(
    "width, similarity, boundary",
    [(4, 0.85, None), (4, 0.85, 0), (5, 0.8, 66), (2, 0.5, 10), (3, 1.0, None)],
)
def test_components_match_brute_force_for_any_size_boundary(
    spark, width, similarity, boundary
):
    docs = corpus(seed=width + (boundary or 0))
    result_df = jaccard_join.find_jaccard_components(
        table(spark, docs), width, similarity, boundary
    )
    assert_rows(
        result_df.select("doc_id", "n_shingles", "component_id"),
        brute_force(docs, width, similarity),
    )


@pytest.mark.parametrize("boundary", [0, 68, 500])
def test_finds_all_links_between_distinct_sets(spark, boundary):
    docs = sorted(corpus(seed=boundary), key=lambda doc: by_id(doc[0]), reverse=True)
    set_ids = {
        shingle_set(text, 4): doc_id
        for doc_id, text in docs
        if split_on_whitespace(text)
    }
    members_df, links_df = jaccard_join.find_jaccard_links(
        table(spark, docs), 4, 0.85, boundary
    )
    assert_rows(
        members_df,
        [(doc_id, set_ids.get(shingle_set(text, 4), doc_id)) for doc_id, text in docs],
    )
    pairs = find_similar_set_pairs(set_ids, 0.85)
    expected = [
        (*sorted([set_ids[a], set_ids[b]]), len(a & b) / len(a | b)) for a, b in pairs
    ]
    assert_rows(links_df, expected)


def test_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    words = [f"w{n}" for n in range(104)]
    at_threshold = [(5, " ".join(words)), (2, " ".join(words[:84]))]
    below_threshold = [
        (7, " ".join(reversed(words))),
        (8, " ".join(reversed(words[:83]))),
    ]
    docs_df = table(spark, at_threshold + below_threshold + EDGE_CASE_ROWS)
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        at_threshold[1:] + below_threshold + EDGE_CASE_ROWS,
    )


def test_near_duplicate_cluster_is_connected_without_all_pairs(spark):
    sets_df = spark.range(3000).selectExpr(
        "id AS set_id", "array_append(sequence(-60L, -1L), id) AS elements"
    )
    edges_df = size_aware_join.find_spanning_edges(
        cluster.stash(sets_df), Threshold.of(0.85)
    )
    assert edges_df.count() == 2999


# Each case is (SQL for the elements of set ``id``, expected spanning edge count for 1,200 sets).
NEAR_MISSES = {
    "three neighbouring crowds": (
        "concat(sequence(-89L, -1L), sequence(id % 3 * 10, id % 3 * 10 + 9), array(100 + id))",
        1197,
    ),
    "all one element short of a link": (
        "concat(sequence(-91L, -1L), sequence(id * 9, id * 9 + 8))",
        0,
    ),
    "a crowd and as many stragglers": (
        "concat(sequence(id % 2 * 10 - 99, -1L), sequence(id * 11, id * 11 + id % 2 * 10))",
        599,
    ),
}


@pytest.mark.parametrize("elements, n_links", NEAR_MISSES.values(), ids=NEAR_MISSES)
def test_prunes_candidate_pairs_just_below_threshold(
    spark, monkeypatch, elements, n_links
):
    pair_counts = []

    def counting_join(*args):
        pairs_df = fan_out_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(size_aware_join, "fan_out_join", counting_join)
    sets_df = cluster.stash(
        spark.range(1200).selectExpr("id AS set_id", f"{elements} AS elements")
    )
    assert (
        size_aware_join.find_spanning_edges(sets_df, Threshold.of(0.85)).count()
        == n_links
    )
    assert sum(pair_counts) < 1200


def test_size_boundary_minimizes_total_cost():
    costs = [(40, 90, 50), (10, 5, 30), (20, 25, 20), (30, 10, 40)]
    assert size_aware_join.choose_size_boundary(costs) == 30
    assert size_aware_join.choose_size_boundary([(10, 9, 8)]) == 0


@pytest.mark.parametrize("docs", [[], [(1, generate_text(random.Random(0), 50))]])
def test_handles_empty_or_single_document_input(spark, docs):
    result_df = jaccard_join.find_jaccard_components(table(spark, docs))
    assert_rows(
        result_df.select("doc_id", "n_shingles", "component_id"),
        brute_force(docs, 5, 0.8),
    )
