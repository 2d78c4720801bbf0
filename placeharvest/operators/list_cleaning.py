"""Clean link lists using past responses, so the next scrape avoids unnecessary requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.status import GONE_STATUSES
from placeharvest.functions.urls import canonicalize_url
from placeharvest.operators.site_health import find_dead_links, resolve_redirects
from placeharvest.operators.skew import skew_join, with_key_aggregates
from placeharvest.schemas import ROW_KEY

_HOME_PAGE_PATTERN = r"\Ahttps?://[^/]+/\z"


def classify_links(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Assign each row a ``verdict``, plus the ``new_link`` to list if it is ``kept`` or ``moved``.

    The other verdicts are ``no_url``, ``dead`` and ``duplicate``. A link that now redirects to a
    home page also counts as dead (a soft 404), since sites often handle removed pages that way.
    """
    dead_links = find_dead_links(links, responses).select(
        "link", F.lit(True).alias("is_gone")
    )
    redirects = resolve_redirects(responses).withColumnRenamed("url", "link")
    is_redirected = F.col("outcome").isNotNull()
    target = F.col("target")
    is_broken_redirect = (
        (F.col("outcome") == "loop")
        | F.col("final_status").isin(*GONE_STATUSES)
        | (
            is_redirected
            & target.rlike(_HOME_PAGE_PATTERN)
            & ~canonicalize_url("link").rlike(_HOME_PAGE_PATTERN)
        )
    )
    verdict = (
        F.when(target.isNull(), "no_url")
        .when(F.col("is_gone") | is_broken_redirect, "dead")
        .when(is_redirected, "moved")
        .otherwise("kept")
    )
    is_live = F.col("verdict").isin("kept", "moved")
    classified = cluster.stash(
        skew_join(links, dead_links.join(redirects, "link", "full"), ["link"], "left")
        .withColumn("target", canonicalize_url(F.coalesce("final_url", "link")))
        .withColumn("verdict", verdict)
        .select(*ROW_KEY, "link", "verdict", F.when(is_live, target).alias("new_link"))
    )
    row_key = F.struct(*ROW_KEY)
    is_duplicate = row_key != F.col("first")
    return with_key_aggregates(classified, ["new_link"], first=F.min(row_key)).select(
        *ROW_KEY,
        "link",
        F.when(is_duplicate, "duplicate").otherwise(F.col("verdict")).alias("verdict"),
        F.when(~is_duplicate, F.col("new_link")).alias("new_link"),
    )
