"""Test live fetching through a real HTTP session with a mocked socket."""

from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from placeharvest.cluster import local_table
from placeharvest.operators.fetching import fetch_places
from placeharvest.plans.fetch import retry_until_converged
from placeharvest.schemas import HTTP_RESPONSES_SCHEMA
from placeharvest.sources.live_web import USER_AGENT, LiveWeb
from placeharvest.sources.recorded_web import RecordedWeb
from placeharvest.sources.web import FIRST_ATTEMPTS
from tests.support.frames import assert_rows, rows
from tests.support.model import group_by_key


def make_links_df(spark, links):
    return local_table(spark, zip(links), "link string")


def test_default_concurrency_retry_delay_and_timeout():
    web = LiveWeb()
    assert (web.max_in_flight, web.retry_delay, web.timeout) == (3, 1.0, 30.0)


def test_each_link_gets_up_to_three_attempts_and_an_outcome(spark, site):
    outcomes = {
        "http://s/a": ("ok", 1, 200, None, "a"),
        "http://s/b?503,200": ("ok", 2, 200, None, "b"),
        "http://s/c?error,error,200": ("ok", 3, 200, None, "c"),
        "http://s/d?404,404,404,200": ("failed", 3, 404, None, None),
        "http://s/e?204": ("failed", 3, 204, None, None),
        "http://s/f?500,error": ("failed", 3, None, "ConnectionError", None),
        "http://s/g?301": ("ok", 1, 200, None, "moved"),
        "http://s/loop?302": ("failed", 3, None, "TooManyRedirects", None),
        "http://": ("failed", 3, None, "InvalidURL", None),
        "no url": ("failed", 3, None, "InvalidURL", None),
        "s/a": ("failed", 3, None, "MissingSchema", None),
    }
    fetched_df = fetch_places(
        make_links_df(spark, [*outcomes] * 2), site.web(timeout=7)
    )
    actual_df = fetched_df.selectExpr(
        "link", "status", "attempts", "http_status", "split(error, ':')[0]", "poi.name"
    )
    for _ in range(2):
        assert_rows(
            actual_df, [(link, *outcome) for link, outcome in outcomes.items()] * 2
        )
    assert site.counts() == dict(a=1, b=2, c=3, d=3, e=3, f=3, g=1, moved=1, loop=93)
    for request in site.requests():
        assert (request["agent"], request["timeout"]) == (USER_AGENT, 7)


def test_retries_are_delayed_without_blocking_other_links(site, monkeypatch):
    clock = [0.0]
    fake_time = SimpleNamespace(
        monotonic=lambda: clock[-1],
        sleep=lambda seconds: clock.append(clock[-1] + seconds),
    )
    monkeypatch.setattr("placeharvest.sources.live_web.time", fake_time)
    links = ({"link": f"http://s/{name}"} for name in ("a?404", "b?503,200", "c"))
    exchanges = site.web(retry_delay=1.0).request_all(FIRST_ATTEMPTS, links)
    timeline = [(site.requests()[-1]["name"], clock[-1]) for _ in exchanges]
    assert timeline == [("a", 0), ("b", 0), ("c", 0), ("a", 1), ("b", 1), ("a", 2)]
    assert clock[-1] == 2


def test_slow_or_stalled_response_times_out_and_releases_slot(site):
    links = ({"link": f"http://s/{name}"} for name in ("drip", "stall", "a"))
    *slow, fast = site.web(timeout=0.5).request_all(range(1, 2), links)
    for *_, elapsed_ms, error, http_status, _, _, body in slow:
        assert 500 <= elapsed_ms < 3_000 and http_status is body is None
        assert error == "TimeoutError: no complete answer within 0.5 seconds"
    assert b"<h1> a" in fast[-1]


@pytest.mark.parametrize("requests_per_task", [1, 4])
def test_concurrency_is_limited_globally_and_per_host(spark, site, requests_per_task):
    links = [f"http://host{n % 5}/{n}" for n in range(100)]
    web = site.web(max_in_flight=6, max_per_host=2, requests_per_task=requests_per_task)
    assert_rows(
        web.fetch(make_links_df(spark, links)).outcomes.select("final_url"), zip(links)
    )
    assert 2 < len({request["session"] for request in site.requests()}) <= 6
    for requests in group_by_key(
        site.requests(), lambda request: request["url"][:12]
    ).values():
        assert len({request["session"] for request in requests}) <= 2


def test_replayed_recording_matches_live_outcomes(spark, site, tmp_path):
    web = site.web(record_to=tmp_path / "responses")
    outcomes = []
    names = ["a", "b?503,200", "c?error", "d?404", "e?500,301", "f?error,error,200"]
    links = [f"http://s/{name}" for name in names]
    for batch in (links[:3], links[3:]):
        outcomes += rows(web.fetch(make_links_df(spark, batch)).outcomes)
    recording_df = spark.read.parquet(str(tmp_path / "responses"))
    assert recording_df.schema == StructType.fromDDL(HTTP_RESPONSES_SCHEMA)
    assert (
        recording_df.select("response_id").distinct().count() == site.counts().total()
    )
    assert_rows(
        RecordedWeb(recording_df).fetch(make_links_df(spark, links)).outcomes, outcomes
    )


def test_retry_until_converged_retries_only_failures_and_is_idempotent(
    spark, site, tmp_path
):
    links_df = make_links_df(
        spark, ["http://s/a", "http://s/b?503,503,503,503,200", "http://s/c?404"]
    )
    for _ in range(2):
        outcomes_df = retry_until_converged(
            links_df, site.web(), tmp_path / "outcomes"
        ).drop("link")
        assert_rows(
            outcomes_df, [("ok", 1, 1, 200), ("ok", 2, 5, 200), ("failed", 3, 9, 404)]
        )
    assert site.counts() == dict(a=1, b=5, c=9)
