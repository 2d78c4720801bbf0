"""Common interface for fetching pages from the live web or from recorded responses."""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from placeharvest.sources.journal import Journal

MAX_ATTEMPTS = 3
FIRST_ATTEMPTS = range(1, MAX_ATTEMPTS + 1)

OUTCOME_COLUMNS = (
    "link",
    "status",
    "attempts",
    "http_status",
    "response_id",
    "error",
    "final_url",
)


class FetchResult(NamedTuple):
    """The result of a fetch. Re-reading it does not send any requests.

    ``outcomes`` has one row of ``OUTCOME_COLUMNS`` per link, describing its last attempt.
    ``responses`` holds the successful responses as ``pages.PAGE_SCHEMA`` rows and may include a few
    others. Multiple links may resolve to the same response, and responses may be duplicated.
    """

    outcomes: DataFrame
    responses: DataFrame


class Web(Protocol):
    @property
    def rows_per_commit(self) -> int | None:
        """Number of rows to fetch between commits, or None if fetches are fast at any size."""

    def prepare(self) -> None:
        """Eagerly run the initialization that would otherwise delay the first fetch."""

    def fetch(
        self,
        links: DataFrame,
        attempts: range = FIRST_ATTEMPTS,
        journal: Journal | None = None,
    ) -> FetchResult:
        """Request each distinct ``link``, retrying until status 200 or ``attempts`` is exhausted.

        Redirects are followed within an attempt. A failed link does not stop the others.
        Requests that are expensive to repeat are recorded in the ``journal`` as they are made.
        """
