"""Fetch a column of links over HTTP."""

import math
import threading
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeharvest import cluster
from placeharvest.functions import status
from placeharvest.functions.urls import url_host
from placeharvest.schemas import HTTP_RESPONSES_SCHEMA
from placeharvest.sources import filesystem
from placeharvest.sources.journal import Journal
from placeharvest.sources.pages import ScannedPages
from placeharvest.sources.web import FIRST_ATTEMPTS, OUTCOME_COLUMNS, FetchResult

# This User-Agent header makes the site serve the desktop pages that the selectors expect.
USER_AGENT = (
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
    "Chrome/89.0.4389.90 Safari/537.36"
)

_ROWS_PER_SLOT_AND_COMMIT = 2_000
_LINKS_PER_THREAD = 100
_PAGES_PER_BATCH = 64
_READ_BYTES = 1 << 16
_MILLISECOND = timedelta(milliseconds=1)
_EXCHANGE_SCHEMA = (
    "link string, attempts int, is_final boolean, url string, fetched_at timestamp, elapsed_ms int,"
    " error string, http_status int, redirect_to string, content_type string, body binary"
)


class _Exchange(NamedTuple):
    url: str
    fetched_at: datetime
    elapsed_ms: int
    error: str | None = None
    http_status: int | None = None
    redirect_to: str | None = None
    content_type: str | None = None
    body: bytes | None = None


def open_http_session() -> Any:
    import requests

    return requests.Session()


@dataclass(frozen=True, kw_only=True)
class LiveWeb:
    """Fetch links with one GET per attempt, a fixed ``User-Agent`` and a ``timeout`` in seconds.

    The timeout covers the whole attempt, including redirects and bodies. A response that streams
    too slowly or never ends fails the attempt; bodies are never truncated.

    Links are hash-partitioned into ``max_in_flight`` slots, each making one request at a time. The
    low default keeps a large cluster from accidentally overloading a site. When it is raised for
    many sites, ``max_per_host`` limits the slots per host, and ``requests_per_task`` lets several
    slots share a core, since they are I/O-bound.

    If ``record_to`` is set, every exchange is appended to that Parquet folder, as the
    ``http_responses`` table used by replays, reports and streams.

    Failed tasks are retried, so a link may be requested more often than its outcome reports. A
    journal limits this to ``links_per_flush`` completed links per slot, even across job restarts.
    """

    max_in_flight: int = 3
    max_per_host: int | None = None
    requests_per_task: int = 1
    links_per_flush: int = 20
    timeout: float = 30.0
    retry_delay: float = 1.0
    user_agent: str = USER_AGENT
    record_to: str | None = None
    open_session: Callable[[], Any] = open_http_session

    @property
    def rows_per_commit(self) -> int:
        return self.max_in_flight * _ROWS_PER_SLOT_AND_COMMIT

    def prepare(self) -> None:
        """Do nothing, as live fetching needs no setup."""

    def fetch(
        self,
        links: DataFrame,
        attempts: range = FIRST_ATTEMPTS,
        journal: Journal | None = None,
    ) -> FetchResult:
        slot_hash = F.xxhash64("link")
        if self.max_per_host:
            host_offset = F.xxhash64(url_host("link")) % self.max_in_flight
            slot_hash = host_offset + F.pmod(slot_hash, self.max_per_host)
        slot = F.pmod(slot_hash, self.max_in_flight).cast("int")
        n_tasks = math.ceil(self.max_in_flight / self.requests_per_task)
        distinct_links = links.select("link").distinct()
        journaled = journal and journal.recovered(links.sparkSession, _EXCHANGE_SCHEMA)
        pending_links = (
            distinct_links
            if journaled is None
            else distinct_links.join(journaled, "link", "left_anti")
        )
        partitioned_links = pending_links.withColumn("slot", slot).repartitionById(
            n_tasks, "slot"
        )
        fetch_partition = partial(
            self._request_slots, partial(self.request_all, attempts)
        )
        if journal:
            schema = to_arrow_schema(StructType.fromDDL(_EXCHANGE_SCHEMA))
            fetch_partition = partial(self._request_unsaved, journal, schema, attempts)
        exchanges = cluster.map_rows(
            partitioned_links, fetch_partition, _EXCHANGE_SCHEMA, _PAGES_PER_BATCH
        )
        if journaled is not None:
            recovered = journaled.join(distinct_links, "link", "left_semi").repartition(
                n_tasks
            )
            exchanges = exchanges.union(recovered)
            n_tasks = 2 * n_tasks
        # The low 33 bits are the row index within a partition. Interleaving keeps id gaps small.
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        response_id = row_index * n_tasks + F.spark_partition_id()
        exchanges = cluster.stash(exchanges.withColumn("response_id", response_id))
        if self.record_to:
            exchanges = _record_exchanges(exchanges, self.record_to)
        final_responses = exchanges.where("is_final").withColumns(
            {
                "status": status.outcome_status(),
                "final_url": F.when(status.has_page(), F.col("url")),
            }
        )
        pages = cluster.use_all_cores(ScannedPages(final_responses).read())
        return FetchResult(final_responses.select(*OUTCOME_COLUMNS), pages)

    def _request_unsaved(
        self, journal: Journal, schema: pa.Schema, attempts: range, rows: Iterator[dict]
    ) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        completed_links = set()

        def fetch_and_save(queue: Iterator[dict]) -> Iterator[tuple]:
            exchanges = self.request_all(attempts, queue)
            return journal.save(partition_id, exchanges, schema, self.links_per_flush)

        yield from journal.replay(partition_id, completed_links)
        yield from self._request_slots(
            fetch_and_save, (row for row in rows if row["link"] not in completed_links)
        )

    def _request_slots(
        self, fetch_slot: Callable, rows: Iterator[dict]
    ) -> Iterator[tuple]:
        """Run each of a task's slots in its own thread, batching links to bound memory use."""
        if self.requests_per_task == 1:
            yield from fetch_slot(rows)
            return
        slot_key = itemgetter("slot")
        with ThreadPoolExecutor(self.requests_per_task) as pool:
            for batch in batched(rows, self.requests_per_task * _LINKS_PER_THREAD):
                queues = [
                    list(queue)
                    for _, queue in groupby(sorted(batch, key=slot_key), slot_key)
                ]
                slot_iterators = (fetch_slot(iter(queue)) for queue in queues)
                yield from chain.from_iterable(pool.map(list, slot_iterators))

    def request_all(self, attempts: range, rows: Iterator[dict]) -> Iterator[tuple]:
        """Fetch one slot's links sequentially. A link awaiting a retry does not block others."""
        retry_queue: deque[tuple[float, str, int]] = deque()
        with self.open_session() as session:
            session.max_redirects = status.MAX_REDIRECTS
            while True:
                retry_is_due = retry_queue and retry_queue[0][0] <= time.monotonic()
                row = None if retry_is_due else next(rows, None)
                if row is not None:
                    link, attempt = row["link"], attempts[0]
                elif retry_queue:
                    retry_at, link, attempt = retry_queue.popleft()
                    time.sleep(max(retry_at - time.monotonic(), 0))
                else:
                    return
                *redirects, response = self._get(session, link)
                is_final = (
                    response.http_status == status.HTTP_OK or attempt == attempts[-1]
                )
                if not is_final:
                    retry_queue.append(
                        (time.monotonic() + self.retry_delay, link, attempt + 1)
                    )
                for redirect in redirects:
                    yield link, attempt, False, *redirect
                yield link, attempt, is_final, *response

    def _get(self, session: Any, link: str) -> list[_Exchange]:
        """Return the exchanges of one attempt: any redirects, then the final response."""
        session.cookies.clear()
        sent_at = datetime.now(UTC)
        try:
            hops = self._download(session, link)
        except Exception as error:
            # Links are arbitrary text, so any exception they cause must fail only this attempt.
            elapsed_ms = (datetime.now(UTC) - sent_at) // _MILLISECOND
            return [
                _Exchange(link, sent_at, elapsed_ms, f"{type(error).__name__}: {error}")
            ]
        redirect_urls = [hop.url for hop, _ in hops[1:]]
        return [
            _Exchange(
                url,
                sent_at,
                hop.elapsed // _MILLISECOND,
                http_status=hop.status_code,
                redirect_to=target,
                content_type=hop.headers.get("Content-Type"),
                body=body,
            )
            for (hop, body), url, target in zip(
                hops, [link, *redirect_urls], [*redirect_urls, None]
            )
        ]

    def _download(self, session: Any, link: str) -> list[tuple[Any, bytes]]:
        """Return one attempt's (response, body) pairs, or raise ``TimeoutError`` at the deadline.

        A socket timeout resets with every byte received, so the request runs in its own thread.
        At the deadline the thread is abandoned, and it exits as soon as its current read returns.
        """
        deadline = time.monotonic() + self.timeout
        hops = []
        future = Future()

        def read_body(response: Any, **_kwargs) -> None:
            body = bytearray()
            with response:
                while chunk := response.raw.read1(_READ_BYTES, decode_content=True):
                    if time.monotonic() > deadline:
                        raise TimeoutError
                    body += chunk
            hops.append((response, bytes(body)))

        def send_request() -> None:
            headers = {"User-Agent": self.user_agent}
            hooks = {"response": read_body}
            try:
                session.get(
                    link,
                    headers=headers,
                    hooks=hooks,
                    timeout=self.timeout,
                    stream=True,
                )
                future.set_result(hops)
            except Exception as error:
                future.set_exception(error)

        threading.Thread(target=send_request, daemon=True).start()
        try:
            return future.result(self.timeout)
        except TimeoutError:
            raise TimeoutError(
                f"no complete answer within {self.timeout:g} seconds"
            ) from None


def _record_exchanges(exchanges: DataFrame, path: str) -> DataFrame:
    """Append the exchanges to a recording, and return them with their stored response ids."""
    spark = exchanges.sparkSession
    location = filesystem.make_folder(filesystem.qualify_path(spark, path))
    recording = cluster.read_parquet(spark, HTTP_RESPONSES_SCHEMA, location)
    first_id = (recording.agg(F.max("response_id")).first()[0] or 0) + 1
    exchanges = exchanges.withColumns(
        {"response_id": F.col("response_id") + first_id, "host": url_host("url")}
    )
    exchanges.select(recording.columns).write.parquet(location, mode="append")
    return exchanges
