"""Replay requests from a table of recorded HTTP exchanges, using joins instead of the network."""

import threading
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions import status
from placeharvest.operators.graphs import resolve_chains
from placeharvest.operators.membership import BloomFilter
from placeharvest.operators.skew import min_row_per_key, skew_join
from placeharvest.schemas import VISIT_ORDER
from placeharvest.sources.journal import Journal
from placeharvest.sources.pages import PageTable, ScannedPages
from placeharvest.sources.tables import read_table
from placeharvest.sources.web import FIRST_ATTEMPTS, OUTCOME_COLUMNS, FetchResult

# Callers that retry past the first attempts tend to keep retrying, so index ahead by this factor.
_LOOKAHEAD_ATTEMPTS = 8


class _ResponseIndex(NamedTuple):
    """Each URL's ordered responses (``answers``) and its resolved redirects for the ``attempts``.

    ``steady`` has one row per URL whose redirect is the same in every attempt, resolved to the
    first URL without such a redirect. ``changing`` has one row per attempt for URLs whose target
    varies, resolved to the end of the chain. A target can change in attempt n only if the URL has
    n responses, so both tables are bounded by the size of the recording.
    """

    attempts: range
    answers: DataFrame
    steady: DataFrame
    changing: DataFrame


class RecordedWeb:
    """Replay a recording: attempt n returns a URL's n-th response, or its last if it has fewer.

    Unknown URLs return 404. The recording's narrow columns are indexed once for all later
    fetches, which shuffle only the entries they need. Bodies are read only when the successful
    responses are consumed.

    Each such read scans the recording, unless a ``page_table`` is given. The page table is updated
    before the first fetch, and speeds up subsequent fetches and later runs.
    """

    rows_per_commit = None

    def __init__(self, responses: DataFrame, page_table: PageTable | None = None):
        self._responses = responses
        self._page_table = page_table
        self._index: _ResponseIndex | None = None
        self._preparing = threading.Lock()

    def prepare(self, attempts: range = FIRST_ATTEMPTS) -> None:
        with self._preparing:
            if self._index and set(attempts) <= set(self._index.attempts):
                return
            last_attempt = max(attempts[-1], (attempts[0] - 1) * _LOOKAHEAD_ATTEMPTS)
            steps = [
                partial(
                    _build_index, self._responses, range(attempts[0], last_attempt + 1)
                )
            ]
            if self._page_table and not self._index:
                steps.append(partial(self._page_table.catch_up, self._responses))
            self._index, *_ = cluster.side_by_side(self._responses.sparkSession, *steps)

    def fetch(
        self,
        links: DataFrame,
        attempts: range = FIRST_ATTEMPTS,
        journal: Journal | None = None,
    ) -> FetchResult:
        self.prepare(attempts)
        outcomes = cluster.stash(
            _resolve_outcomes(links.select("link").distinct(), attempts, self._index)
        )
        pages = self._page_table or ScannedPages(self._responses)
        return FetchResult(outcomes, pages.pick(outcomes.filter(status.is_ok())))


def load_recorded_web(
    spark: SparkSession, data_dir: str, in_batches: bool = False
) -> RecordedWeb:
    """Load the recording from ``data_dir``, backed by a page table if ``in_batches`` is set."""
    responses = read_table(spark, data_dir, "http_responses")
    return RecordedWeb(responses, PageTable(spark) if in_batches else None)


def _build_index(responses: DataFrame, attempts: range) -> _ResponseIndex:
    response_cols = ("response_id", "http_status", "error", "target")
    visits = responses.withColumn(
        "target", F.when(status.is_redirect(), F.col("redirect_to"))
    )
    # Spark also applies the rank limit before the shuffle, so a hot URL shuffles few rows.
    # Duplicates share a rank. URLs have common prefixes, so sorting by hash first is much faster.
    rank = F.dense_rank().over(Window.partitionBy("hash", "url").orderBy(*VISIT_ORDER))
    url_responses = cluster.keep(
        visits.select(F.hash("url").alias("hash"), "url", "fetched_at", *response_cols)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= attempts[-1])
        .groupBy("hash", "url")
        .agg(
            F.sort_array(F.collect_set(F.struct("rank", *response_cols))).alias(
                "answers"
            )
        )
        .drop("hash")
    )
    redirecting = url_responses.filter(
        "exists(answers, answer -> answer.target IS NOT NULL)"
    )
    is_steady = (
        F.size(F.array_distinct(_response_field_for_attempts(attempts, "target"))) == 1
    )
    with cluster.scratch_space(responses.sparkSession):
        edges = _build_redirect_edges(redirecting.filter(is_steady), attempts[:1]).drop(
            "attempts"
        )
        steady_chains = cluster.keep(
            _resolve_redirect_chains(edges.filter("n_redirects > 0"))
        )
        edges = _build_redirect_edges(redirecting.filter(~is_steady), attempts)
        extended_edges = _follow_redirect_chains(
            edges.filter("n_redirects > 0"), steady_chains
        )
        # Turn an edge into an unresolvable chain into a self-loop, so upstream chains fail too.
        changing_chains = _resolve_redirect_chains(
            extended_edges.withColumn("target", F.coalesce("target", "source")),
            "attempts",
        )
        changing_chains = cluster.keep(
            changing_chains.unionByName(edges.filter("n_redirects = 0"))
        )
    return _ResponseIndex(attempts, url_responses, steady_chains, changing_chains)


def _build_redirect_edges(url_responses: DataFrame, attempts: range) -> DataFrame:
    """Return each ``source``'s ``target`` per attempt, or the URL itself if it doesn't redirect."""
    target = _response_for_attempt()["target"]
    return url_responses.withColumn("attempts", _explode_attempts(attempts)).select(
        "attempts",
        F.col("url").alias("source"),
        F.coalesce(target, "url").alias("target"),
        target.isNotNull().cast("bigint").alias("n_redirects"),
    )


def _resolve_redirect_chains(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Return each ``source``'s final ``target`` and ``n_redirects``; both are null for a cycle."""
    edges = cluster.stash(edges)
    if edges.isEmpty():
        return edges
    return resolve_chains(
        edges, group_cols, status.MAX_REDIRECTS, ["n_redirects"]
    ).drop("hops")


def _follow_redirect_chains(df: DataFrame, chains: DataFrame) -> DataFrame:
    """Replace ``target`` with the end of each chain starting there, and sum the redirect counts."""
    chain_end = F.struct("target", "n_redirects")
    chain_ends = chains.withColumns({"end": chain_end, "target": F.col("source")}).drop(
        "source", "n_redirects"
    )
    updated_cols = {
        "target": F.when(F.col("end").isNull(), F.col("target")).otherwise(
            F.col("end.target")
        ),
        "n_redirects": F.col("n_redirects") + F.coalesce("end.n_redirects", F.lit(0)),
    }
    return (
        skew_join(df, chain_ends, ["target"], "left")
        .withColumns(updated_cols)
        .drop("end")
    )


def _resolve_final_urls(
    links: DataFrame, attempts: range, index: _ResponseIndex
) -> DataFrame:
    """Return each link's final ``url``, or null if it exceeds the redirect limit.

    A link that resolves the same way in every attempt has one row, with null ``attempts``.
    """
    initial_targets = links.selectExpr("link", "link AS target", "0L AS n_redirects")
    redirected = _follow_redirect_chains(
        initial_targets, BloomFilter(links).candidates(index.steady, "source")
    )
    changing_chains = index.changing.filter(
        F.col("attempts").between(attempts[0], attempts[-1])
    )
    url = F.when(F.col("n_redirects") <= status.MAX_REDIRECTS, F.col("target")).alias(
        "url"
    )
    return _follow_redirect_chains(redirected, changing_chains).select(
        "link", "attempts", url
    )


def _resolve_outcomes(
    links: DataFrame, attempts: range, index: _ResponseIndex
) -> DataFrame:
    """Return the outcome of each link's first successful attempt, or its last if all fail."""
    requests = cluster.stash(_resolve_final_urls(links, attempts, index))
    url_responses = BloomFilter(requests.select("url")).candidates(index.answers)
    too_many_redirects = F.col("url").isNull()
    is_unknown = ~too_many_redirects & F.col("answers").isNull()
    http_status = F.when(is_unknown, status.NOT_FOUND).otherwise(
        F.col("answer.http_status")
    )
    error = F.when(too_many_redirects, "too many redirects").otherwise(
        F.col("answer.error")
    )
    first_ok_pos = F.array_position(
        _response_field_for_attempts(attempts, "http_status"), status.HTTP_OK
    ).cast("int")
    final_attempt = F.when(first_ok_pos > 0, first_ok_pos + attempts[0] - 1).otherwise(
        attempts[-1]
    )
    attempt_results = (
        skew_join(requests, url_responses, ["url"], "left")
        .withColumn("attempts", F.coalesce("attempts", final_attempt))
        .withColumn("answer", _response_for_attempt())
        .withColumns({"http_status": http_status, "error": error})
        .select("link", "attempts", "url", "answer.response_id", "http_status", "error")
    )
    terminal_results = attempt_results.filter(
        status.has_page() | (F.col("attempts") == attempts[-1])
    )
    return (
        min_row_per_key(
            terminal_results.withColumn("hash", F.hash("link")),
            ["hash", "link"],
            ["attempts"],
        )
        .withColumn("status", status.outcome_status())
        .withColumn("final_url", F.when(status.has_page(), F.col("url")))
        .select(*OUTCOME_COLUMNS)
    )


def _explode_attempts(attempts: range) -> Column:
    return F.explode(F.sequence(F.lit(attempts[0]), F.lit(attempts[-1])))


def _response_field_for_attempts(attempts: range, field: str) -> Column:
    """Return ``field`` from a URL's responses for ``attempts``, without repeating the last one."""
    start = F.least(F.size("answers"), F.lit(attempts[0]))
    return F.slice(f"answers.{field}", start, len(attempts))


def _response_for_attempt() -> Column:
    return F.expr("get(answers, least(attempts, size(answers)) - 1)")
