"""Operators for skewed keys and long chains, and query plan checks for scans and shuffles."""

import random
import re
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from placeharvest.cluster import local_table
from placeharvest.operators import extraction, graphs, ordering, skew
from placeharvest.operators.similarity import find_similar_sets
from placeharvest.queries import ledger, places, web
from placeharvest.sources.tables import read_table
from tests.support.frames import assert_rows, configured, get_query_plan, rows
from tests.support.model import group_by_key

EDGE_SCHEMA = "source bigint, target bigint"


@pytest.fixture
def many_slices(spark, monkeypatch):
    monkeypatch.setattr("placeharvest.cluster.task_count", lambda _spark: 23)
    settings = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=[20, 400])
def series(spark, many_slices, request):
    """Generate rows with a hot key, a null key and rare keys, whose values change occasionally."""
    rng, data, value = random.Random(0), [], None
    for at in range(request.param):
        value = (
            rng.choice([None, "a", "b"]) if rng.random() < 0.06 or at < 12 else value
        )
        data.append((rng.choice(["hot", "hot", "hot", None, str(at % 40)]), at, value))
    df = local_table(
        spark, rng.sample(data, len(data)), "key string, at int, value string"
    )
    return df, group_by_key(data, lambda row: row[0]).values()


def test_positions_are_consecutive_across_partitions(series):
    df, groups = series
    expected = [
        (*row, position) for group in groups for position, row in enumerate(group, 1)
    ]
    assert_rows(ordering.with_position(df, ["key"], ["at"]), expected)
    assert_rows(
        ordering.with_position(df, [], ["at"]), [(*r[:3], r[1] + 1) for r in expected]
    )


def test_finds_previous_and_next_rows_across_partitions(series):
    df, groups = series
    padded_times = [[None, *(row[1] for row in group), None] for group in groups]
    previous = ordering.with_previous(df, ["key"], ["at"], ["at"]).select(
        "at", "previous.at"
    )
    assert_rows(
        previous, [pair for times in padded_times for pair in zip(times[1:-1], times)]
    )
    following = ordering.with_next(df, ["key"], ["at"], ["at"]).select("at", "next.at")
    assert_rows(
        following,
        [pair for times in padded_times for pair in zip(times[1:], times[2:])],
    )


def test_as_of_join_finds_latest_match_across_partitions(series):
    df, groups = series
    marks = df.filter("at % 90 = 3").selectExpr("key", "at", "at AS mark")
    expected = [
        (
            *row,
            max(
                (at for _, at, _ in group if at % 90 == 3 and at <= row[1]),
                default=None,
            ),
        )
        for group in groups
        for row in group
    ]
    assert_rows(ordering.as_of_join(df, marks, ["key"], ["at"], "mark"), expected)


def test_groups_consecutive_rows_across_partitions(series):
    df, groups = series
    expected = []
    for group in groups:
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        for run_no, run in enumerate(runs, 1):
            next_at = runs[run_no][0][1] if run_no < len(runs) else None
            expected.append((*run[0], run_no, len(run), run[-1][1], next_at))
    actual = ordering.group_consecutive_rows(df, ["key"], ["at"], "value")
    assert_rows(
        actual.select(
            "key", "first.at", "value", "stretch_no", "n_rows", "last.at", "next.at"
        ),
        expected,
    )


def test_with_position_shuffles_rows_once_and_splits_hot_key(spark, many_slices):
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id", "'x' AS payload"
    )
    numbered = ordering.with_position(df, ["key"], ["id"])
    plan = get_query_plan(numbered)
    assert (
        len(re.findall(r"\) Exchange\nInput.*payload#", plan)) == 1
        and "from_json" not in plan
    )
    assert (
        max(n for _, n in rows(numbered.groupBy(F.spark_partition_id()).count()))
        < 2_500
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = spark.range(0, 90_000, 1, 16).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    key_counts = df.groupBy("key").count()

    def get_max_partition_fraction(joined):
        partition_stats = joined.groupBy(F.spark_partition_id()).agg(
            F.count("id"), F.max("id"), F.max("count")
        )
        return max(row[1] for row in rows(partition_stats)) / 90_000

    with configured(spark, large_table_settings):
        assert get_max_partition_fraction(df.join(key_counts, "key")) > 1 / 3
        assert get_max_partition_fraction(skew.skew_join(df, key_counts, ["key"])) < 0.1


def test_fan_out_join_distributes_key_skewed_on_both_sides(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 2)
    left, right = (
        spark.range(200).selectExpr(f"id AS {n}", "id * 0 AS key", "200 AS size")
        for n in "ab"
    )
    joined = rows(
        skew.fan_out_join(left, right, ["key"], "size", "b").select(
            "a", "b", F.spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in joined) == [
        (a, b) for a in range(200) for b in range(200)
    ]
    assert (
        max(map(len, group_by_key(joined, lambda row: row[2]).values()))
        < len(joined) / 5
    )


@pytest.mark.parametrize(
    "length, max_hops", [(6, None), (36, None), (500, None), (40, 30), (9, 5)]
)
def test_resolve_chains_handles_long_chains_and_cycles(spark, length, max_hops):
    cycles = [(-1, -1), (-2, -3), (-3, -2), (-4, -3)]
    edges = local_table(
        spark, [*((n, n - 1) for n in range(1, length + 1)), *cycles], EDGE_SCHEMA
    )
    resolved = [(n, 0, n) for n in range(1, (max_hops or length) + 1)]
    unresolved = [
        (n, None, None) for n in [*range(-4, 0), *range(len(resolved) + 1, length + 1)]
    ]
    assert_rows(graphs.resolve_chains(edges, max_hops=max_hops), resolved + unresolved)


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_100)),
        (5_000, 5_000),
    ]
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1_000) for n in (*range(1_001, 1_100), 2_000)
    ]
    assert_rows(
        graphs.connected_components(local_table(spark, edges * 2, EDGE_SCHEMA)),
        expected,
    )


def test_bfs_depths_on_layered_graph_with_back_edges(spark):
    forward_edges = [
        (2 * n + a, 2 * n + 2 + b) for n in range(20) for a in (0, 1) for b in (0, 1)
    ]
    edges = local_table(
        spark,
        [*forward_edges, *((b, a) for a, b in forward_edges), (7, 7), (99, 0)],
        EDGE_SCHEMA,
    )
    visited = graphs.breadth_first_search(
        local_table(spark, [(0,), (1,), (-1,)], "node bigint"), edges
    )
    descendants = [(node, node // 2, node // 2 * 2 - 2) for node in range(2, 42)]
    assert_rows(visited, [(-1, 0, None), (0, 0, None), (1, 0, None), *descendants])


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10)])
def test_similar_sets_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 16)
    rng = random.Random(0)
    sets = [(n, n % 2, rng.sample(range(14), rng.randint(1, 12))) for n in range(300)]
    expected = [
        (a, b, float(similarity))
        for (a, block_a, x), (b, block_b, y) in combinations(sets, 2)
        if block_a == block_b
        and (similarity := Fraction(len({*x} & {*y}), len({*x, *y}))) >= threshold
    ]
    pairs = find_similar_sets(
        local_table(spark, sets, "id int, block int, tokens array<int>"), threshold
    )
    assert_rows(
        pairs.selectExpr("least(id_a, id_b)", "greatest(id_a, id_b)", "similarity"),
        expected,
    )


def test_pages_are_parsed_once_and_never_shuffled(spark, data_root):
    responses = read_table(spark, data_root / "sf0.001", "http_responses")
    plan = get_query_plan(extraction.named_visits(responses))
    assert (
        len(re.findall(r"\) ArrowEvalPython", plan))
        == plan.count("XPathStringEvaluator")
        == 1
    )
    assert "EqualNullSafe(http_status,200)" in plan
    assert not re.search(r"\) Exchange\nInput.*(body|html|xml)#", plan)


@pytest.mark.parametrize(
    "query, unread",
    [
        (web.dead_links, "body"),
        (web.approx_latency_quantiles, "body"),
        (ledger.failed_links, "poi"),
        (ledger.source_progress, "poi"),
        (ledger.audit_ledger_links, "poi"),
        (places.top_types_per_city, "street"),
    ],
)
def test_reports_prune_wide_columns(spark, data_root, query, unread):
    read_schemas = re.findall(
        "ReadSchema: .*", get_query_plan(query(spark, data_root / "sf0.001"))
    )
    assert read_schemas and not any(f"{unread}:" in schema for schema in read_schemas)


def test_review_sample_applies_partial_limit_before_shuffle(spark, data_root):
    plan = get_query_plan(places.review_sample(spark, data_root / "sf0.001"))
    assert re.search(r"row_number\(\), 20, Partial", plan)
