"""Constants and column expressions for classifying HTTP and ledger statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK, FAILED = "ok", "failed"

HTTP_OK = 200
NOT_FOUND = 404
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
GONE_STATUSES = (404, 410)
THROTTLED_STATUSES = (403, 429)
MAX_REDIRECTS = 30


def is_ok(status_col: str = "status") -> Column:
    return F.col(status_col).eqNullSafe(OK)


def has_page() -> Column:
    return F.col("http_status").eqNullSafe(HTTP_OK)


def outcome_status() -> Column:
    return F.when(has_page(), OK).otherwise(FAILED)


def is_redirect() -> Column:
    is_followable = F.col("http_status").isin(*REDIRECT_STATUSES) & (
        F.col("redirect_to") != ""
    )
    return F.coalesce(is_followable, F.lit(False))


def is_server_unavailable() -> Column:
    """Check for a server error (status >= 500) or no response (null status)."""
    return F.coalesce(F.col("http_status") >= 500, F.lit(True))
