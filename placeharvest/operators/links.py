"""Validate link rows, track which are pending, and schedule them for fetching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.urls import canonicalize_url, is_valid_link, url_host
from placeharvest.operators.ordering import group_consecutive_rows, with_position
from placeharvest.operators.skew import with_key_aggregates
from placeharvest.schemas import ROW_KEY

BUCKET_KEY = ["source_file", "bucket"]


def valid_links(link_rows: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated rows with a valid link, without trimming links or renumbering rows."""
    valid_rows = link_rows.filter(is_valid_link(F.col("link")))
    return valid_rows.select(*ROW_KEY, "link", *columns).dropDuplicates(list(ROW_KEY))


def pending_links(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows with neither a successful nor a failed ledger entry.

    Tasks finish out of order, so a single offset per source cannot replace this join.
    """
    return (
        with_done_flag(links, done_bitmaps(ledger))
        .filter("NOT is_done")
        .drop("is_done")
    )


def with_bucket(df: DataFrame) -> DataFrame:
    """Add a ``bucket`` column. Each bucket covers 32,768 consecutive rows of a source."""
    return df.withColumn("bucket", F.bitmap_bucket_number("row_no"))


def done_bitmaps(
    entries: DataFrame, previous_bitmaps: DataFrame | None = None
) -> DataFrame:
    """Build a per-bucket ``bitmap`` of rows with an entry, merged with any ``previous_bitmaps``."""
    bitmap_agg = F.bitmap_construct_agg(F.bitmap_bit_position("row_no")).alias("bitmap")
    bitmaps = with_bucket(entries).groupBy(BUCKET_KEY).agg(bitmap_agg)
    if previous_bitmaps is None:
        return bitmaps
    return (
        bitmaps.union(previous_bitmaps)
        .groupBy(BUCKET_KEY)
        .agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    )


def with_done_flag(links: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add an ``is_done`` flag. Large sources span many buckets, which avoids hot join keys."""
    bit_position = "int(bitmap_bit_position(row_no))"
    byte_value = (
        f"int(conv(hex(substring(bitmap, int({bit_position} div 8) + 1, 1)), 16, 10))"
    )
    is_done = F.expr(f"bit_get({byte_value}, {bit_position} % 8) <=> 1 AS is_done")
    # Force a sort-merge join: stored bitmaps compress so well that Spark would broadcast too many.
    joined = with_bucket(links).join(bitmaps.hint("merge"), BUCKET_KEY, "left")
    return joined.select(*links.columns, is_done)


def count_rows_per_link(links: DataFrame) -> DataFrame:
    return links.groupBy("link").agg(F.count("*").alias("n_rows"))


def pending_ranges(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ranges of pending rows per source. ``is_hole`` marks those followed by a done row."""
    flagged_rows = with_done_flag(links.select(*ROW_KEY), done_bitmaps(ledger))
    return (
        group_consecutive_rows(flagged_rows, ["source_file"], ["row_no"], "is_done")
        .filter("NOT is_done")
        .select(
            "source_file",
            F.col("first.row_no").alias("first_row"),
            F.col("last.row_no").alias("last_row"),
            "n_rows",
            F.col("next").isNotNull().alias("is_hole"),
        )
    )


def canonicalize_links(links: DataFrame) -> DataFrame:
    """Return each row's ``host`` and ``canonical`` URL. ``is_first`` marks a URL's first row."""
    url_columns = url_host("link").alias("host"), canonicalize_url("link").alias(
        "canonical"
    )
    urls = cluster.checkpoint(links.select(*ROW_KEY, *url_columns))
    row_key = F.struct(*ROW_KEY)
    is_first = row_key.eqNullSafe(F.col("first")).alias("is_first")
    return with_key_aggregates(urls, ["canonical"], first=F.min(row_key)).select(
        *urls.columns, is_first
    )


def plan_waves(pending: DataFrame, slots_per_host: int = 3) -> DataFrame:
    """Assign each host's distinct URLs, oldest first, to waves of up to ``slots_per_host`` URLs."""
    urls = (
        pending.groupBy("link")
        .agg(F.count("*").alias("n_rows"), F.min("listed_at").alias("first_listed_at"))
        .select("link", url_host("link").alias("host"), "n_rows", "first_listed_at")
        .filter(F.col("host").isNotNull())
    )
    ranked_urls = with_position(urls, ["host"], ["first_listed_at", "link"])
    waves = _assign_groups(ranked_urls, slots_per_host, "wave", "slot")
    return waves.withColumn("slot", F.col("slot").cast("int"))


def split_into_lists(
    links: DataFrame, order_by: Sequence[str], links_per_file: int
) -> DataFrame:
    """Assign links to list files in ``order_by`` order, adding 1-based ``file_no`` and ``row_no``."""
    return _assign_groups(
        with_position(links, [], order_by), links_per_file, "file_no", "row_no"
    )


def _assign_groups(
    df: DataFrame, group_size: int, group_column: str, index_column: str
) -> DataFrame:
    assignments = {
        group_column: F.expr(f"(position - 1) div {group_size:d} + 1"),
        index_column: F.expr(f"(position - 1) % {group_size:d} + 1"),
    }
    return df.withColumns(assignments).drop("position")
