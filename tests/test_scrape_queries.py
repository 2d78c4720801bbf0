"""Fetch and scrape queries over the link queue, checked against a request-by-request replay."""

import re
from collections import Counter
from itertools import count

from placeharvest.operators.selectors import build_field_map, usable_selectors
from placeharvest.plans.fetch import missing_pages_table
from placeharvest.queries import ledger, scrape
from placeharvest.schemas import PLACE_FIELDS
from placeharvest.sources.tables import read_table
from placeharvest.sources.pages import PageTable
from tests.support.frames import assert_rows, rows
from tests.support.model import (
    first_match,
    group_by_key,
    place,
    extract_record,
    decode_body,
)


def test_fetch_with_retry_stores_outcomes_and_bodies(spark, model, tmp_path):
    outcomes = {row: model.fetch(row.link) for row in model.links}
    expected = [
        (*row[:3], status, attempts, http_status, response and response.response_id)
        for row, (status, http_status, attempts, response) in outcomes.items()
    ]
    assert_rows(
        scrape.fetch_with_retry(spark, model.data_dir, tmp_path).drop("error"), expected
    )
    pages = {
        outcome.response for outcome in outcomes.values() if outcome.status == "ok"
    }
    bodies = PageTable(spark, tmp_path / "pages").read().select("response_id", "body")
    assert_rows(bodies, [(page.response_id, page.body) for page in pages])


def test_fetch_place_details(spark, model):
    expected = []
    for link, n_rows in Counter(row.link for row in model.links).items():
        outcome = model.fetch(link)
        final_url = outcome.response.url if outcome.status == "ok" else None
        expected.append(
            (link, n_rows, *outcome[:3], final_url, *extract_record(outcome))
        )
    assert_rows(scrape.fetch_place_details(spark, model.data_dir), expected)


def test_retries_failed_links_until_converged(spark, model):
    latest, failing = {}, {row.link for row in model.links}
    for round_no in count(1):
        outcomes = {
            link: model.fetch(link, range(3 * round_no - 2, 3 * round_no + 1))
            for link in failing
        }
        latest |= {
            link: (o.status, round_no, o.attempts, o.http_status)
            for link, o in outcomes.items()
        }
        failing = {link for link, outcome in outcomes.items() if outcome.status != "ok"}
        if len(failing) in (0, len(outcomes)):
            break
    expected = [(link, *outcome) for link, outcome in latest.items()]
    assert_rows(scrape.retry_until_settled(spark, model.data_dir), expected)


def test_scrape_stored_pages(spark, model, tmp_path):
    latest_pages = {page.url: page for page in model.pages}
    matched_by_source = group_by_key(
        sorted(row for row in model.links if row.link in latest_pages),
        lambda row: row[0],
    )
    expected = [
        (source, position, *place(decode_body(latest_pages[row.link])))
        for source, source_rows in matched_by_source.items()
        for position, row in enumerate(source_rows, 1)
    ]
    assert_rows(scrape.scrape_stored_pages(spark, model.data_dir, tmp_path), expected)
    unmatched = [row[:3] for row in model.links if row.link not in latest_pages]
    assert_rows(missing_pages_table(spark, tmp_path).read(), unmatched)


def test_scrape_resume_from_ledger(spark, model, tmp_path):
    expected = [
        (*row[:3], model.next_run_id, *model.scraped(row.link)) for row in model.pending
    ]
    assert_rows(
        scrape.scrape_resume_from_ledger(spark, model.data_dir, tmp_path), expected
    )
    assert_rows(scrape.scrape_resume_from_ledger(spark, model.data_dir, tmp_path), [])


def test_scrape_retry_failed(spark, model):
    expected = [
        (*entry[:3], model.next_run_id, entry.http_status, *model.scraped(entry.link))
        for entry in model.current_entries.values()
        if entry.status != "ok"
    ]
    assert_rows(scrape.scrape_retry_failed(spark, model.data_dir), expected)


def test_backfill_nameless_records(spark, model, tmp_path):
    paths = build_field_map(
        usable_selectors(read_table(spark, model.data_dir, "field_selectors"))
    )
    latest_pages = {page.url: page for page in model.pages}
    expected = []
    for record in rows(
        ledger.flatten_records(spark, model.data_dir).filter("name = ''")
    ):
        page = latest_pages.get(record[2])
        html = decode_body(page) if page else ""
        candidates = (
            [first_match(html, path) for path in paths.get(f, ())] for f in PLACE_FIELDS
        )
        fields = [next(filter(None, values), "") for values in candidates]
        fields[4] = "" if fields[4] == "无，" else fields[4]
        outcome = "filled" if fields[0] else "still_nameless" if page else "no_page"
        final_values = (model.next_run_id, *fields) if fields[0] else record[3:]
        expected.append(
            (*record[:3], outcome, page and page.response_id, *final_values)
        )
    assert_rows(
        scrape.backfill_nameless_records(spark, model.data_dir, tmp_path), expected
    )
    exported = "".join(path.read_text() for path in tmp_path.glob("details/*/detail_*"))
    assert all(row[6].replace('"', '""') in exported for row in expected)
    rerun = scrape.backfill_nameless_records(spark, model.data_dir, tmp_path)
    assert_rows(rerun, [row for row in expected if row[3] != "filled"])


def test_crawl_listed_sites(spark, model):
    def parse_host(url):
        match = re.match(r"(?i)https?://([a-z0-9.-]+)(:[0-9]+)?([/?#]|$)", url.strip())
        return match and match[1].lower()

    targets = group_by_key(model.page_links, lambda link: link[0].response_id)
    frontier, visited = dict.fromkeys(row.link for row in model.links), {}
    hosts = set(map(parse_host, frontier)) - {None}
    for depth in count():
        visited |= {
            url: (depth, referrer, *model.scraped(url))
            for url, referrer in frontier.items()
        }
        pages = {
            url: model.fetch(url).response
            for url in frontier
            if model.fetch(url).status == "ok"
        }
        frontier = {
            target: url
            for url in sorted(pages, reverse=True)
            for _, target in targets.get(pages[url].response_id, ())
            if target not in visited and parse_host(target) in hosts
        }
        if not frontier:
            break
    expected = [(url, *visit) for url, visit in visited.items()]
    assert_rows(scrape.crawl_listed_sites(spark, model.data_dir), expected)
