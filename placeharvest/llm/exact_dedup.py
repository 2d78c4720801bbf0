"""Sort-based exact deduplication using only DataFrame operations.

Normalized texts are range-partitioned on sampled bounds. Each range is sorted, spilling to disk if
needed, so duplicates become adjacent and each text can be compared in full with the previous one.
Equality is never determined by a hash.

A range bound can fall inside a group of duplicates, so a very large group spans many ranges. These
boundary runs, at most two per range, are merged afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm.documents import (
    DOC_KEY,
    key_columns,
    filter_kept_docs,
    text_or_empty,
)
from placeharvest.operators.ordering import search_sorted_right

# Matches any run of whitespace that is not already a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_RANGE_BOUND_CHARS = 24
_SAMPLES_PER_RANGE = 40


def find_exact_duplicates(docs: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Group texts that are identical after collapsing each run of whitespace to one space.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``keep_id`` (the group's minimum
    id), ``group_size``, ``kept`` and the normalized text's ``text_sha256``. Exactly one row per
    group is kept, even among fully identical rows. Null and empty texts form one group, and null
    ids sort last. ``n_ranges`` defaults to the number of shuffle partitions.
    """
    n_ranges = n_ranges or cluster.task_count(docs.sparkSession)
    runs = cluster.stash(_find_sorted_runs(docs, _sample_range_bounds(docs, n_ranges)))
    merged = runs.join(
        F.broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    )
    return merged.select(
        *DOC_KEY,
        F.coalesce("group_id", "run_id").alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("leads_run") & F.coalesce("leads_group", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return filter_kept_docs(docs, find_exact_duplicates(docs))


def _with_range_key(docs: DataFrame) -> DataFrame:
    """Compute the normalized ``content`` and a short range-partitioning key, ``place``.

    Keys sort by text prefix, with ties broken by the text hash and then the id hash. This lets a
    common prefix or a large group of duplicates spread across several ranges.
    """
    content = F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ")
    prefix = F.hex(F.substring("content", 1, _RANGE_BOUND_CHARS))
    return (
        docs.select(*key_columns(), content.alias("content"))
        .withColumn(
            "text_place", F.concat_ws(" ", prefix, F.xxhash64("content"), F.lit(""))
        )
        .withColumn("place", F.concat("text_place", F.hex(F.xxhash64("doc_id"))))
    )


def _sample_range_bounds(docs: DataFrame, n_ranges: int) -> list[str]:
    """Return each range's lower bound, from a sample whose size depends only on ``n_ranges``."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(docs.count(), 1))
    sample = _with_range_key(
        docs.select("doc_id", "text").sample(fraction, seed=0)
    ).select("place")
    keys = sorted(row.place for row in sample.collect())
    bounds = (keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys)
    return sorted({"", *bounds})


def _find_sorted_runs(docs: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Sort each range and assign every row to a run of consecutive equal texts.

    If a range bound may have split a run, its first row retains the text as ``cut_content``.
    """
    bounds = F.split(F.lit(",".join(range_bounds)), ",")
    lower, upper = (F.get(bounds, F.col("range") + offset) for offset in (0, 1))
    on_boundary = lower.startswith(F.col("text_place")) | upper.startswith(
        F.col("text_place")
    )
    partitioned = (
        _with_range_key(docs)
        .withColumn(
            "range", search_sorted_right(F.col("place"), bounds, len(range_bounds)) - 1
        )
        .select(*DOC_KEY, "content", "range", on_boundary.alias("is_cut"))
        .repartitionById(len(range_bounds), "range")
    )
    range_window = Window.partitionBy("range")
    content_window = range_window.orderBy(
        "content", F.asc_nulls_last("doc_id"), "text_hash"
    )
    flagged = partitioned.withColumns(
        {
            "leads_run": ~F.col("content").eqNullSafe(
                F.lag("content").over(content_window)
            ),
            "position": F.row_number().over(content_window),
        }
    ).select(
        *DOC_KEY,
        "range",
        "position",
        "leads_run",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("leads_run") & F.col("is_cut"), F.col("content")).alias(
            "cut_content"
        ),
    )
    run_window = Window.partitionBy("range", "run")
    run_number = F.count_if("leads_run").over(range_window.orderBy("position"))
    stats = {
        "run_id": F.min("doc_id").over(run_window),
        "run_size": F.count("*").over(run_window),
    }
    return flagged.withColumn("run", run_number).withColumns(stats).drop("position")


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Compute group-level aggregates for runs on a range boundary (about two rows per range)."""
    group_window = Window.partitionBy("cut_content")
    rank = F.row_number().over(
        group_window.orderBy(F.asc_nulls_last("run_id"), "range")
    )
    return runs.filter(F.col("cut_content").isNotNull()).select(
        "range",
        "run",
        F.min("run_id").over(group_window).alias("group_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (rank == 1).alias("leads_group"),
    )
