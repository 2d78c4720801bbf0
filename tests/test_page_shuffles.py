"""Check that no job shuffles the full page table, even with broadcast joins disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from placeharvest.operators import membership
from placeharvest.queries import pages, scrape
from tests.support.frames import assert_rows, configured

PAGE_COLUMN_PATTERN = re.compile(r"\b(?:body|html|xml)#")


def find_exchanges(node):
    if node.nodeName() == "Exchange":
        yield node
    children = node.children()
    for n in range(children.size()):
        yield from find_exchanges(children.apply(n))


@pytest.mark.parametrize(
    "query",
    [
        pages.decode_pages,
        pages.normalize_page_markup,
        pages.learn_selectors,
        pages.classify_page_kind,
        scrape.fetch_with_retry,
        scrape.fetch_place_details,
        scrape.scrape_stored_pages,
    ],
)
def test_pages_are_filtered_before_shuffle_and_never_partition_keys(
    spark, data_root, monkeypatch, query
):
    captured_dfs = []

    def make_spy(write):
        def spy_write(writer, *args, **kwargs):
            captured_dfs.append(writer._df)
            write(writer, *args, **kwargs)

        return spy_write

    for name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    # Skip this repartition: it only applies to scans too small to use every core.
    monkeypatch.setattr("placeharvest.cluster.use_all_cores", lambda df, scan=None: df)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, large_input_conf):
        captured_dfs.append(query(spark, data_root / "sf0.001"))
        plans = [df._jdf.queryExecution().executedPlan() for df in captured_dfs]
    assert any(
        "body:binary" in plan.toString() or "body#" in plan.toString() for plan in plans
    )
    for exchange in (exchange for plan in plans for exchange in find_exchanges(plan)):
        assert not PAGE_COLUMN_PATTERN.search(exchange.outputPartitioning().toString())
        shuffled_columns = exchange.output().toString()
        if "Aggregate" in exchange.child().toString().partition("\n")[0]:
            shuffled_columns += exchange.child().toString().partition("\n")[0]
        if PAGE_COLUMN_PATTERN.search(shuffled_columns):
            assert re.search(r"_slot#\d+L\], LeftSemi", exchange.toString())


@pytest.mark.parametrize("n_words", [1, 30, membership.MAX_WORDS])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(membership, "MAX_WORDS", n_words)
    df = (
        spark.range(1000)
        .union(spark.range(0, 1000, 7))
        .selectExpr("id", "-id AS payload")
    )
    assert_rows(membership.deduplicate_by_key(df, "id"), [(n, -n) for n in range(1000)])
    subset_df = membership.deduplicate_by_key(df, "id", spark.range(0, 2000, 3))
    assert_rows(subset_df, [(n, -n) for n in range(0, 1000, 3)])
