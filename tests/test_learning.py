"""Evaluate models on held-out labels and check that they handle scarce training labels."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placeharvest.cluster import local_table
from placeharvest.learning import (
    classifiers,
    layouts,
    matching,
    page_kinds,
    place_types,
)
from placeharvest.learning.selector_induction import learn_selectors
from placeharvest.operators.extraction import extract_fields, responses_to_pages
from placeharvest.queries import ledger, pages, places
from placeharvest.schemas import PLACE_FIELDS
from placeharvest.sources.tables import read_table
from tests.support.frames import assert_rows, rows
from tests.support.model import ReferenceModel, first_match, group_by_key, decode_body
from tests.support.odd_tables import START, render_place_page


@pytest.fixture(scope="module")
def large(data_root) -> ReferenceModel:
    return ReferenceModel(data_root / "sf0.1")


def error_ratio(outcomes: list[tuple]) -> float:
    """Return the ratio of held-out errors to those of a majority-class baseline.

    Each outcome is a (held_out, label, predicted) tuple.
    """
    majority_label = Counter(
        label for held_out, label, _ in outcomes if not held_out
    ).most_common(1)[0][0]
    test_set = [
        (label, predicted) for held_out, label, predicted in outcomes if held_out
    ]
    assert len(test_set) >= 200
    return sum(a != b for a, b in test_set) / sum(
        label != majority_label for label, _ in test_set
    )


def test_page_kind_classifier_beats_majority_baseline(spark, large):
    labels = dict(large.table("page_labels"))
    predictions = rows(pages.classify_page_kind(spark, large.data_dir))
    outcomes = [
        (held_out, labels[page_id], kind)
        for page_id, held_out, kind, _ in predictions
        if labels.get(page_id)
    ]
    assert error_ratio(outcomes) <= 1 / 3


def test_rare_kinds_are_learned_from_few_labels(spark, data_root):
    labels = dict(ReferenceModel(data_root / "sf0.01").table("page_labels"))
    predictions = rows(
        pages.classify_page_kind(spark, data_root / "sf0.01").filter("held_out")
    )
    correct = [
        kind == labels[n]
        for n, _, kind, _ in predictions
        if labels.get(n) not in (None, "place")
    ]
    assert sum(correct) / len(correct) >= 0.8


def test_place_type_classifier_beats_majority_baseline(spark, large):
    predictions = rows(places.predict_place_type(spark, large.data_dir))
    assert (
        error_ratio(
            [
                (held_out, label, predicted)
                for _, label, held_out, predicted, _ in predictions
                if label
            ]
        )
        <= 0.5
    )


def test_place_matching_beats_majority_baseline(spark, large):
    labels = {pair.pair_id: pair.same_place for pair in large.table("match_labels")}
    scored = rows(places.match_places(spark, large.data_dir))
    outcomes = [
        (held_out, labels[n], is_match)
        for n, held_out, _, is_match in scored
        if labels[n] is not None
    ]
    assert error_ratio(outcomes) <= 0.5


def test_retry_success_auc_meets_threshold(spark, large):
    scored = rows(
        ledger.predict_retry_success(spark, large.data_dir).filter("held_out")
    )
    by_label = group_by_key(scored, lambda row: row[3])
    concordance = [
        (a[5] > b[5]) + (a[5] == b[5]) / 2
        for a in by_label[True]
        for b in by_label[False]
    ]
    assert sum(concordance) / len(concordance) >= 0.75


def test_every_row_gets_one_score(spark, model):
    record_links = {record.link for record in model.records}
    failures = {
        (*e[:2], e.run_id) for e in model.table("run_ledger") if e.status != "ok"
    }
    for query, keys, score_column in (
        (pages.classify_page_kind, [page[:1] for page in model.pages], "confidence"),
        (
            places.predict_place_type,
            [r[:1] for r in model.records if r.name],
            "confidence",
        ),
        (ledger.predict_retry_success, failures, "probability"),
        (
            places.match_places,
            [p[:1] for p in model.table("match_labels") if record_links >= set(p[1:3])],
            "probability",
        ),
    ):
        result_df = query(spark, model.data_dir)
        key_columns = result_df.columns[: len(next(iter(keys), [None]))]
        in_range = F.col(score_column).between(0, 1)
        assert_rows(
            result_df.select(*key_columns, in_range), [(*key, True) for key in keys]
        )


def test_predictions_are_invariant_to_held_out_labels_and_pair_order(spark, data_root):
    data_dir = data_root / "sf0.01"
    records_df = ledger.latest_record_per_link(spark, data_dir)

    def corrupt_held_out(df, id_column, label_column, replacement):
        return df.withColumn(
            label_column,
            F.when(F.col(id_column) % 5 == 0, replacement).otherwise(
                F.col(label_column)
            ),
        )

    pairs_df = read_table(spark, data_dir, "match_labels")
    swapped_df = corrupt_held_out(pairs_df, "pair_id", "same_place", True).toDF(
        "pair_id", "link_b", "link_a", "same_place"
    )
    assert_rows(
        matching.score_pairs(records_df, swapped_df),
        rows(matching.score_pairs(records_df, pairs_df)),
    )

    predicted_types_df = place_types.predict_types(
        corrupt_held_out(records_df, "row_no", "type", "other")
    )
    assert_rows(
        predicted_types_df.drop("type"),
        rows(place_types.predict_types(records_df).drop("type")),
    )

    pages_df = responses_to_pages(read_table(spark, data_dir, "http_responses"))
    labels_df = read_table(spark, data_dir, "page_labels")
    predicted_kinds_df = page_kinds.classify_pages(
        pages_df, corrupt_held_out(labels_df, "response_id", "kind", "other")
    )
    assert_rows(
        predicted_kinds_df, rows(page_kinds.classify_pages(pages_df, labels_df))
    )


@pytest.mark.parametrize(
    "labels, answer", [([], (None, None)), ([(1, "gone")], ("gone", 1.0))]
)
def test_classify_pages_with_zero_or_one_training_class(spark, labels, answer):
    pages_df = local_table(
        spark, [(1, "<p>a"), (5, "")], "response_id bigint, html string"
    )
    labels_df = local_table(
        spark, [*labels, (5, "place")], "response_id bigint, kind string"
    )
    assert_rows(
        page_kinds.classify_pages(pages_df, labels_df),
        [(1, False, *answer), (5, True, *answer)],
    )


def test_layouts_ignore_optional_blocks_and_are_not_merged_by_empty_page(spark):
    rng = random.Random(0)
    bodies = {
        "place": render_place_page("店"),
        "list": "<table class=list></table>",
        "gone": "<p class=tip>",
    }
    kinds = [
        kind for kind, n_pages in zip(bodies, (90, 60, 40)) for _ in range(n_pages)
    ]
    page_rows = [
        (n, kind, START, bodies[kind] + rng.choice(["", "", "", f"<div class=ad{n}>"]))
        for n, kind in enumerate(kinds)
    ]
    schema = "response_id bigint, host string, fetched_at timestamp, html string"
    assigned_df = layouts.assign_layouts(
        local_table(spark, [*page_rows, *page_rows, (-1, "list", START, "")], schema)
    )
    summary_df = layouts.summarize_layouts(assigned_df).select(
        "landmarks", "n_pages", "n_hosts", "is_missed"
    )
    assert_rows(
        summary_df,
        [
            ("div.POILeftA li.telCls ul.POI_ulA", 90, 1, False),
            ("table.list", 61, 1, True),
            ("p.tip", 40, 1, True),
        ],
    )


def test_layouts_cover_every_page(spark, model):
    page_counts = rows(
        pages.group_page_layouts(spark, model.data_dir).select("n_pages")
    )
    assert sum(n_pages for (n_pages,) in page_counts) == len(model.pages)


def test_learned_selectors_match_manual_selectors_on_new_layout(spark, data_root):
    model = ReferenceModel(data_root / "sf0.01")
    top_selectors_df = pages.learn_selectors(spark, model.data_dir).filter(
        "priority = 1"
    )
    learned_xpaths = dict(rows(top_selectors_df.select("field", "xpath")))
    manual_xpaths = {
        s.field: s.xpath for s in model.table("field_selectors") if s.priority == 2
    }
    redesigned = [
        (p.response_id, decode_body(p))
        for p in model.pages
        if 'class="card"' in decode_body(p)
    ]
    expected = [
        (
            response_id,
            *(first_match(html, manual_xpaths[field]) for field in PLACE_FIELDS),
        )
        for response_id, html in redesigned
    ]
    pages_df = local_table(spark, redesigned, "response_id bigint, html string")
    assert redesigned
    assert_rows(
        extract_fields(
            pages_df, {field: learned_xpaths[field] for field in PLACE_FIELDS}
        ),
        expected,
    )


def test_learned_selectors_are_ranked_without_gaps(spark, model):
    selectors = rows(
        pages.learn_selectors(spark, model.data_dir).select("field", "priority")
    )
    for ranked in group_by_key(selectors, lambda row: row[0]).values():
        assert sorted(priority for _, priority in ranked) == list(
            range(1, len(ranked) + 1)
        )


def test_learns_selector_per_redesigned_layout_and_reports_coverage(spark):
    htmls = [f"<div class=v{n % 5}><b>place {n}</b>" for n in range(90)] + [
        "<p>closed"
    ] * 10
    known_records = [(f"u{n}", f"place {n}", *[""] * 5) for n in range(100)]
    selectors_df = learn_selectors(
        local_table(
            spark,
            [(n, f"u{n}", html) for n, html in enumerate(htmls)],
            "response_id bigint, url string, html string",
        ),
        local_table(
            spark,
            known_records,
            ", ".join(f"{name} string" for name in ("link", *PLACE_FIELDS)),
        ),
    )
    expected = [
        (f"//div[@class='v{n}']/b[1]/text()[1]", 1.0, 0.18, 0.9) for n in range(5)
    ]
    assert_rows(
        selectors_df.select("xpath", "agreement", "coverage", "field_coverage"),
        expected,
    )


def test_page_specific_css_classes_yield_one_selector_per_field(spark):
    template = "<div class='post post-{0}'><h1>place {0}</h1><p class=note-{0}>city {0}"
    page_rows = [(n, f"u{n}", template.format(n)) for n in range(1000)]
    known_records = [
        (f"u{n}", f"place {n}", f"city {n}", *[""] * 4) for n in range(1000)
    ]
    pages_df = local_table(
        spark, page_rows, "response_id bigint, url string, html string"
    )
    schema = ", ".join(f"{name} string" for name in ("link", *PLACE_FIELDS))
    selectors = learn_selectors(
        pages_df, local_table(spark, known_records, schema)
    ).collect()
    assert sorted((s.field, s.held_out_agreement) for s in selectors) == [
        ("city", 1),
        ("name", 1),
    ]
    extracted_df = extract_fields(
        pages_df, {selector.field: selector.xpath for selector in selectors}
    )
    assert_rows(
        extracted_df.select("url", "name", "city"),
        [record[:3] for record in known_records],
    )


def test_splitting_classes_across_models_preserves_predictions(spark, monkeypatch):
    rng = random.Random(0)
    samples = [
        (n, [f"t{n % 7}", *rng.sample("abcdef", 3)], f"c{n % 7}") for n in range(60)
    ]
    df = local_table(spark, samples, "id int, tokens array<string>, label string")

    def predict():
        return sorted(
            rows(classifiers.predict_class(df.drop("label"), df, smoothing=0.5))
        )

    single_model_predictions = predict()
    monkeypatch.setattr(classifiers, "CLASSES_PER_MODEL", 3)
    assert [row[1] for row in single_model_predictions] == [row[2] for row in samples]
    assert predict() == [pytest.approx(row) for row in single_model_predictions]
