import random

import pytest

from placeharvest.llm import decontamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_words,
    split_alphanumeric_words,
    generate_text,
    table,
)
from tests.support.frames import assert_rows, rows

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force(docs, items):
    for doc_id, text in docs:
        words = split_alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = split_alphanumeric_words(item_text)
            width = min(len(item_words), 10)
            ngrams = {
                tuple(item_words[i : i + width])
                for i in range(len(item_words) - width + 1)
            } - {()}
            for start in range(len(words)):
                if tuple(words[start : start + width]) in ngrams:
                    matched_positions.update(range(start, start + width))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_contamination_report_matches_brute_force(spark, max_broadcast):
    rng = random.Random(2)
    passage = generate_words(rng, 30)
    items = [
        (9, " ".join(passage)),
        (10, " ".join(passage[15:])),
        (10, " ".join(passage[15:])),
        (11, "Été à Paris?"),
        (None, "nameless item"),
        (12, "..."),
        (13, None),
    ]
    docs = [
        (1, f"{generate_text(rng, 5)} {', '.join(passage).upper()}!"),
        (2, " ".join(passage[:9])),
        (3, "_".join(passage[3:13])),
        (4, f"{generate_text(rng, 40_000)} {' '.join(passage[:12] * 2)}"),
        (5, "Été à PARIS, twice: Été à paris"),
        (6, "été à paris"),
        (7, "a nameless item"),
        (7, "a nameless item"),
        (None, "nameless, item"),
        *EDGE_CASE_ROWS,
    ]
    matches = decontamination.find_contamination(
        table(spark, docs),
        table(spark, items, ITEM_SCHEMA),
        max_broadcast=max_broadcast,
    )
    report = rows(decontamination.contamination_report(table(spark, docs), matches))
    assert sorted(report, key=repr) == sorted(brute_force(docs, items), key=repr)


def test_removes_contaminated_documents_or_spans(spark):
    contaminated = [
        (1, "- Keep this. The secret, ANSWER! And this."),
        (None, "the secret answer"),
    ]
    docs_df = table(spark, contaminated + EDGE_CASE_ROWS)
    matches = decontamination.find_contamination(
        docs_df, table(spark, [(1, "the secret answer")], ITEM_SCHEMA)
    )
    filtered_df = decontamination.drop_contaminated(docs_df, matches)
    cleaned_df = decontamination.cut_contaminated_spans(docs_df, matches)
    assert filtered_df.columns == cleaned_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    expected = [(1, "- Keep this. And this."), (None, "")]
    assert_rows(cleaned_df.select("doc_id", "text"), expected + EDGE_CASE_ROWS)


def test_removes_matches_created_by_span_removal(spark):
    nested = (1, "Keep this. The secret the secret answer answer! And this.")
    docs_df = table(
        spark, [nested, nested, (1, "the secret answer, alone"), *EDGE_CASE_ROWS]
    )
    cleaned_df = decontamination.cut_until_clean(
        docs_df, table(spark, [(1, "the secret answer")], ITEM_SCHEMA)
    )
    assert cleaned_df.columns == docs_df.columns
    expected = [(1, "Keep this. And this.")] * 2 + [(1, "alone")]
    assert_rows(cleaned_df.select("doc_id", "text"), expected + EDGE_CASE_ROWS)


@pytest.mark.parametrize("docs, items", [([], [(1, "an item")]), ([(1, "a text")], [])])
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    matches = decontamination.find_contamination(
        table(spark, docs), table(spark, items, ITEM_SCHEMA)
    )
    report_df = decontamination.contamination_report(table(spark, docs), matches)
    assert rows(report_df) == list(brute_force(docs, items))
