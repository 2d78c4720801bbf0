"""Compare queries over stored pages with an independent parse of the same HTML."""

import hashlib
from datetime import timedelta
from fractions import Fraction
from itertools import groupby

from placeharvest.operators.selectors import judge_selectors, usable_selectors
from placeharvest.queries import pages, web
from placeharvest.sources.link_files import LinkFiles
from placeharvest.sources.tables import read_table
from tests.support.frames import assert_rows
from tests.support.model import (
    first_match,
    group_by_key,
    matches,
    place,
    is_redirect,
    decode_body,
)


def test_decode_pages(spark, model):
    def summarize_text(text):
        return (
            len(text),
            text.count("\ufffd"),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (
            r.response_id,
            r.http_status,
            *(summarize_text(decode_body(r)) if r.http_status == 200 else [None] * 3),
        )
        for r in model.responses
    ]
    assert_rows(pages.decode_pages(spark, model.data_dir), expected)


def test_extract_poi(spark, model):
    expected = [
        (page.response_id, page.url, *place(decode_body(page))) for page in model.pages
    ]
    assert_rows(pages.extract_poi(spark, model.data_dir), expected)


def test_extract_fields(spark, model):
    expected = [
        (
            page.page_id,
            *(first_match(page.html or "", p) for p in pages.ARTICLE_XPATHS.values()),
        )
        for page in model.table("pages")
    ]
    assert_rows(pages.extract_fields(spark, model.data_dir), expected)


def test_extract_matches_and_selector_match_counts(spark, model):
    validated_selectors = judge_selectors(
        read_table(spark, model.data_dir, "field_selectors")
    )
    expected_matches, expected_report = [], []
    for selector_id, field, _, xpath, status in validated_selectors:
        match_rows = [
            (page.response_id, selector_id, position, field, value)
            for page in (model.pages if status == "usable" else [])
            for position, value in enumerate(matches(decode_body(page), xpath), 1)
        ]
        counts = (
            (len({row[0] for row in match_rows}), len(match_rows))
            if status == "usable"
            else (None, None)
        )
        expected_matches += match_rows
        expected_report.append((selector_id, field, status, *counts))
    assert_rows(pages.extract_matches(spark, model.data_dir), expected_matches)
    assert_rows(pages.validate_selectors(spark, model.data_dir), expected_report)


def test_extract_with_fallback(spark, model):
    usable = usable_selectors(read_table(spark, model.data_dir, "field_selectors"))
    usable.sort(
        key=lambda s: (
            float("inf") if s.priority is None else s.priority,
            s.selector_id,
        )
    )
    expected = []
    for field, selectors in group_by_key(
        usable, lambda selector: selector.field
    ).items():
        for page in model.pages:
            results = [
                (first_match(decode_body(page), s.xpath), s.selector_id)
                for s in selectors
            ]
            first_non_empty = next(
                (result for result in results if result[0]), ("", None)
            )
            expected.append((page.response_id, field, *first_non_empty))
    assert_rows(pages.extract_with_fallback(spark, model.data_dir), expected)


def test_selector_drift(spark, model):
    daily_pages = group_by_key(
        model.pages, lambda page: (page.host, page.fetched_at.date())
    )
    has_name = {
        key: [bool(place(decode_body(page))[0]) for page in group]
        for key, group in daily_pages.items()
    }
    expected = []
    for (host, day), current in has_name.items():
        prior = [
            n
            for lag in range(1, 8)
            for n in has_name.get((host, day - timedelta(lag)), [])
        ]
        rate = Fraction(sum(current), len(current))
        has_min_samples = len(current) >= 3 and len(prior) >= 10
        drifted = has_min_samples and rate < Fraction(sum(prior), 2 * len(prior))
        prior_rate = sum(prior) / len(prior) if prior else None
        expected.append(
            (
                host,
                day,
                len(current),
                sum(current),
                float(rate),
                len(prior),
                prior_rate,
                drifted,
            )
        )
    assert_rows(pages.selector_drift(spark, model.data_dir), expected)


def test_blank_record_pages(spark, model):
    blank_pages = [page for page in model.pages if not any(place(decode_body(page)))]
    groups = group_by_key(
        blank_pages,
        lambda page: (page.host, first_match(decode_body(page), "//h1/text()")),
    )
    expected = [
        (
            *key,
            len(g),
            len({p.url for p in g}),
            g[0].fetched_at,
            g[-1].fetched_at,
            min(g)[0],
        )
        for key, g in groups.items()
    ]
    assert_rows(pages.blank_record_pages(spark, model.data_dir), expected)


def test_place_history(spark, model):
    expected = []
    for url, visits in model.named_visits.items():
        versions = [
            (key, list(g))
            for key, g in groupby(visits, lambda page: place(decode_body(page)))
        ]
        start_times = [
            *(version_visits[0].fetched_at for _, version_visits in versions),
            None,
        ]
        for index, (record, version_visits) in enumerate(versions):
            expected.append(
                (
                    url,
                    index + 1,
                    *record,
                    *start_times[index : index + 2],
                    len(version_visits),
                )
            )
    assert_rows(pages.place_history(spark, model.data_dir), expected)


def test_discover_links_writes_readable_link_files(spark, model, tmp_path):
    known_links = {
        row.link for name in ("link_rows", "run_ledger") for row in model.table(name)
    }
    stored_urls = {page.url for page in model.pages}
    expected = [
        (
            target,
            len({page.url for page, _ in links}),
            links[0][0].fetched_at,
            target in stored_urls,
        )
        for target, links in group_by_key(
            model.page_links, lambda link: link[1]
        ).items()
        if target not in known_links
    ]
    assert_rows(web.discover_links(spark, model.data_dir, tmp_path), expected)
    links_df = LinkFiles.below(spark, [tmp_path]).load()
    assert_rows(links_df.select("link"), [row[:1] for row in expected])


def test_crawl_depth(spark, model):
    edges = {(page.url, target) for page, target in model.page_links}
    edges |= {(r.url, r.redirect_to) for r in model.responses if is_redirect(r)}
    visited = {row.link: (0, None) for row in model.links}
    frontier, depth = set(visited), 0
    while frontier:
        depth += 1
        parents = {
            target: url
            for url, target in sorted(edges, reverse=True)
            if url in frontier and target not in visited
        }
        visited |= {target: (depth, parent) for target, parent in parents.items()}
        frontier = set(parents)
    assert_rows(
        web.crawl_depth(spark, model.data_dir),
        [(u, *entry) for u, entry in visited.items()],
    )
