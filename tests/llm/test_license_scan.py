import random
import tracemalloc
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pytest

from placeharvest.llm import license_scan
from placeharvest.llm.license_scan import scan_licenses
from placeharvest.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_alphanumeric_words,
    generate_text,
    table,
)
from tests.support.frames import assert_rows, rows

MIT = TEMPLATES[0].text


def verdicts(spark, texts, **options):
    scanned_df = scan_licenses(table(spark, list(enumerate(texts))), **options)
    return [
        row[1:]
        for row in sorted(rows(scanned_df.select("doc_id", "licenses", "score")))
    ]


def test_phrase_positions_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General public",
        "LICENSE",
        "all rights",
        "reserved.",
        "é",
        "_",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)]
    docs = [
        *enumerate([*texts, f"{generate_text(rng, 500_000)} All rights reserved"]),
        *EDGE_CASE_ROWS,
    ]

    def build_expected_row(doc_id, text):
        words = split_alphanumeric_words(text)
        labels_by_start = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        return (
            doc_id,
            len(words),
            sorted(labels_by_start),
            sorted(set(labels_by_start.values())),
        )

    scanned_df = scan_licenses(table(spark, docs))
    actual = rows(
        scanned_df.select("doc_id", "n_words", "phrase_starts", "phrase_labels")
    )
    assert sorted(actual, key=repr) == sorted(
        (build_expected_row(*doc) for doc in docs), key=repr
    )


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 30)}\n// {t.text.upper()} {generate_text(rng, 30)}"
        for t in TEMPLATES
    ]
    assert verdicts(spark, texts) == [([template.label], 1.0) for template in TEMPLATES]


def test_matching_tolerates_edits_but_requires_word_order_and_key_phrases(spark):
    rng = random.Random(3)
    edited = MIT.replace("any person", "anybody at all").replace("merge, ", "")
    negated = MIT.replace("is hereby granted", "is hereby denied")
    with_long_gap = MIT.replace("a copy", generate_text(rng, 200))
    shuffled = " ".join(rng.sample(MIT.split(), len(MIT.split())))
    (labels, score), *others = verdicts(
        spark, [edited, negated, with_long_gap, shuffled, None, ""]
    )
    assert labels == ["mit"] and 0.9 < score < 1
    assert others == [([], 0.0)] * 5


def test_index_finds_match_regardless_of_which_words_are_missing(spark):
    rng = random.Random(4)
    words = [f"term{n}" for n in range(30)]
    texts, expected = [], []
    for n_missing in rng.choices(range(10), k=300):
        missing = rng.sample(words, n_missing)
        texts.append(
            " ".join(rng.choice(["", "x"]) if w in missing else w for w in words)
        )
        expected.append(
            (["own"], round(1 - n_missing / 30, 9)) if n_missing <= 6 else ([], 0.0)
        )
    assert (
        verdicts(spark, texts, templates=[LicenseTemplate("own", " ".join(words), ())])
        == expected
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = table(spark, [(1, "Released under the"), (2, "MIT License")]).coalesce(1)
    assert rows(scan_licenses(docs_df).select("licenses")) == [([],), ([],)]


@pytest.fixture(scope="module")
def index():
    combined_text = " ".join([*PHRASES, *(template.text for template in TEMPLATES)])
    vocabulary = pa.array(sorted(set(split_alphanumeric_words(combined_text))))
    idf = np.array(
        [0, *(word in ("0", "cc") for word in vocabulary.to_pylist())], float
    )
    return license_scan.LicenseIndex(vocabulary, idf, TEMPLATES, PHRASES, 0.8, 12)


@pytest.mark.parametrize("filler", ["0,", "cc "])
def test_memory_is_bounded_for_10mb_of_repeated_indexed_word(index, filler):
    texts = pa.array([f"{filler * (10**7 // len(filler))} {MIT}"])
    tracemalloc.start()
    labels = index.scan(texts)[3]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert labels == [["mit"]] and peak_bytes < 250e6


@pytest.mark.parametrize("window_postings", [9, license_scan.WINDOW_POSTINGS])
def test_labels_and_scores_match_brute_force_alignment(
    index, monkeypatch, window_postings
):
    def align_templates(words):
        for template in TEMPLATES:
            template_words = split_alphanumeric_words(template.text)
            key_phrases = [
                f" {' '.join(split_alphanumeric_words(phrase))} "
                for phrase in template.key_phrases
            ]
            for start in range(-len(template_words), len(words)):
                window = words[max(start - 12, 0) : start + len(template_words) + 12]
                if all(phrase in f" {' '.join(window)} " for phrase in key_phrases):
                    blocks = SequenceMatcher(
                        None, template_words, window, autojunk=False
                    ).get_matching_blocks()
                    if (
                        coverage := sum(block.size for block in blocks)
                        / len(template_words)
                    ) >= 0.8:
                        yield template.label, coverage

    def add_noise(template):
        rate = rng.choice([0, 0.05, 0.2])
        return " ".join(
            "x" if rng.random() < rate else word for word in template.text.split()
        )

    rng = random.Random(5)
    weights = [len(template.text) for template in TEMPLATES]
    texts = [
        f"{generate_text(rng, 9)} {add_noise(t)}"
        for t in rng.choices(TEMPLATES, weights, k=60)
    ]
    expected = [list(align_templates(split_alphanumeric_words(text))) for text in texts]
    monkeypatch.setattr(license_scan, "WINDOW_POSTINGS", window_postings)
    *_, labels, scores = index.scan(pa.array(texts))
    assert labels == [sorted(dict(matches)) for matches in expected]
    assert scores == [
        max((score for _, score in matches), default=0) for matches in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert_rows(scan_licenses(table(spark, [])), [])
