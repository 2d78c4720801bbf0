"""Check sketch estimates against exact results, within their documented error bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from placeharvest.operators import sketches
from placeharvest.queries import links, web
from tests.support.frames import rows
from tests.support.model import group_by_key


def assert_heavy_hitters(estimates: list[tuple], exact: Counter) -> None:
    total = exact.total()
    assert {link for link, n in exact.items() if n >= total / 1000} <= {
        row[0] for row in estimates
    }
    for link, n_rows, n_total in estimates:
        assert n_total == total
        assert abs(n_rows - exact[link]) <= total / 2000 <= exact[link]


def test_distinct_urls(spark, model):
    groups = {
        **group_by_key(model.responses, lambda r: (2, r.host, r.fetched_at.date())),
        **group_by_key(model.responses, lambda r: (1, r.host, None)),
        **group_by_key(model.responses, lambda r: (0, None, None)),
    }
    estimates = rows(web.approx_distinct_urls(spark, model.data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for row in estimates:
        requested = {response.url for response in groups[row[:3]]}
        successful = {
            response.url for response in groups[row[:3]] if response.http_status == 200
        }
        for estimate, exact in zip(row[3:], (len(requested), len(successful))):
            assert abs(estimate - exact) <= 0.05 * exact


def test_latency_quantiles(spark, model):
    timed_responses = [
        r for r in model.responses if None not in (r.http_status, r.elapsed_ms)
    ]
    responses_by_host = group_by_key(timed_responses, lambda response: response.host)
    estimates = rows(web.approx_latency_quantiles(spark, model.data_dir))
    assert Counter(row[0] for row in estimates) == Counter(responses_by_host.keys())
    for host, n, *quantiles, max_latency in estimates:
        latencies = sorted(response.elapsed_ms for response in responses_by_host[host])
        assert (n, max_latency) == (len(latencies), latencies[-1])
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = math.ceil((q + 0.005) * n)
            assert estimate in latencies[min_rank - 1 : max_rank]


def test_frequent_links(spark, model):
    estimates = rows(links.approx_frequent_links(spark, model.data_dir))
    assert_heavy_hitters(estimates, Counter(row.link for row in model.links))


def test_frequent_links_when_cardinality_exceeds_sketch_capacity(spark):
    link = F.when(F.col("id") % 2 == 0, F.floor(F.sqrt("id"))).otherwise(-F.col("id"))
    links_df = spark.range(400_000).select(link.cast("string").alias("link"))
    estimates = rows(sketches.frequent_links(links_df))
    assert estimates
    assert_heavy_hitters(estimates, Counter(row[0] for row in rows(links_df)))
