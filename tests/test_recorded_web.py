"""Test replay of retry attempts, using synthetic recordings."""

import random

import pytest
from pyspark.sql import functions as F

from placeharvest.cluster import local_table
from placeharvest.sources.recorded_web import RecordedWeb
from tests.support.frames import assert_rows, stored_sizes


def make_recording(spark, responses_by_url: dict[str, list[int | str]]):
    """Build a recording from each URL's ordered responses (status codes or redirect targets)."""
    exchanges = (
        (url, response)
        for url, history in responses_by_url.items()
        for response in history
    )
    response_rows = [
        (
            n,
            url,
            *((302, response) if isinstance(response, str) else (response, None)),
            None,
        )
        for n, (url, response) in enumerate(exchanges)
    ]
    schema = "response_id bigint, url string, http_status int, redirect_to string, error string"
    extra_columns = {
        "fetched_at": F.timestamp_seconds("response_id"),
        "body": F.lit(b""),
    }
    return local_table(spark, response_rows, schema).withColumns(extra_columns)


def expected_replay_outcome(
    responses_by_url: dict, link: str, attempts: range
) -> tuple:
    for attempt in attempts:
        response, n_requests = link, 0
        while isinstance(response, str) and n_requests <= 30:
            url, n_requests = response, n_requests + 1
            response = responses_by_url.get(url, [404])[:attempt][-1]
        if response == 200:
            return link, attempt, 200, url
    return link, attempt, None if isinstance(response, str) else response, None


@pytest.mark.parametrize("attempts", [range(1, 4), range(4, 7)])
def test_static_and_changing_redirects_share_redirect_limit(spark, attempts):
    rng = random.Random(0)
    urls = [f"u{n}" for n in range(300)]
    choices = [*urls, "unknown", *[200, 503, 503, None] * 50]
    responses = {
        url: rng.choices(choices, k=rng.choice([1, 1, 2, 5, 9])) for url in urls
    }
    for n in range(1, 40):
        next_url = f"step{n - 1}"
        responses[f"step{n}"] = [next_url] if n % 7 else [503, next_url, next_url] * 2
    responses |= {
        "step0": [200],
        "loop": ["loop"],
        "into": [503, "loop"] * 3,
        "flip": ["flip", 503],
    }
    responses["behind"] = [503, "into"] * 3
    links_df = local_table(spark, zip(responses), "link string")
    outcomes_df = (
        RecordedWeb(make_recording(spark, responses)).fetch(links_df, attempts).outcomes
    )
    assert_rows(
        outcomes_df.select("link", "attempts", "http_status", "final_url"),
        [expected_replay_outcome(responses, link, attempts) for link in responses],
    )


def test_late_attempts_materialize_no_more_rows_than_recorded_urls(spark):
    responses = {f"old{n}": ["new"] for n in range(200)} | {"new": [*[503] * 30, 200]}
    web = RecordedWeb(make_recording(spark, responses))
    with stored_sizes() as row_counts:
        outcomes_df = web.fetch(
            local_table(spark, [("old7",)], "link string"), range(31, 34)
        ).outcomes
    assert_rows(
        outcomes_df.select("status", "attempts", "final_url"), [("ok", 31, "new")]
    )
    assert max(row_counts) <= len(responses)
