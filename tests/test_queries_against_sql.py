"""Check that every query expressible in SQL returns the same rows as its SQL equivalent."""

import pytest

from placeharvest.queries import ledger, links, pages, places, scrape, sql, web
from tests.support.frames import assert_matches_sql

QUERIES = [
    links.valid_links,
    links.pending_links,
    links.pending_ranges,
    links.canonical_links,
    links.plan_fetch_waves,
    ledger.source_progress,
    ledger.failed_links,
    ledger.flatten_records,
    ledger.latest_record_per_link,
    ledger.run_summary,
    ledger.audit_ledger_links,
    ledger.field_fill_rates,
    ledger.export_detail_files,
    ledger.refresh_due_links,
    ledger.compact_ledger,
    pages.charset_audit,
    places.place_counts_rollup,
    places.top_types_per_city,
    scrape.lookup_stored_pages,
    web.dead_links,
    web.retry_yield,
    web.host_outages,
    web.links_hit_by_outages,
    web.resolve_redirects,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_equivalent(spark, model, query):
    result_df = query(spark, model.data_dir)
    assert_matches_sql(result_df, sql.load_statement(query.__name__), model.data_dir)
