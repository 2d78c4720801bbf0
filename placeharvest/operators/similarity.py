"""An exact Jaccard self-join, based on Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008).

Uses prefix filtering: with tokens sorted by ascending frequency, two similar sets must share a
prefix token. Only prefix tokens are used as join keys, so frequent tokens, such as a retail chain's
name, generate no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.operators.skew import fan_out_join, skew_join, with_key_aggregates


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of sets in the same ``block`` with Jaccard similarity of at least ``threshold``.

    ``sets`` is a materialized DataFrame with a unique ``id``, a ``block`` and distinct ``tokens``.
    Returns ``id_a``, ``id_b`` and ``similarity``. Each pair appears once, in either order.
    """
    postings = cluster.stash(_prefix_tokens(sets, threshold))
    larger, smaller = (
        _add_column_suffix(postings, side, "id", "size", "rest") for side in "ab"
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    # A higher fraction of the smaller set must overlap, so a shorter prefix is enough.
    smaller = smaller.filter(
        _meets_threshold(F.col("rest_b"), size_b, 2 * threshold / (1 + threshold))
    )
    max_overlap = F.least("rest_a", "rest_b")
    candidates = (
        fan_out_join(
            larger, smaller, ["token"], right_size="frequency", right_id="id_b"
        )
        .filter(
            (size_a > size_b) | ((size_a == size_b) & (F.col("id_a") > F.col("id_b")))
        )
        .filter(_meets_threshold(max_overlap, size_a + size_b - max_overlap, threshold))
        .select("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        token_sets = _add_column_suffix(
            sets.select("id", "block", "tokens"), side, "id", "block", "tokens"
        )
        candidates = skew_join(candidates, token_sets, [f"id_{side}"])
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union_size = F.size("tokens_a") + F.size("tokens_b") - overlap
    similar_pairs = candidates.filter("block_a = block_b").filter(
        _meets_threshold(overlap, union_size, threshold)
    )
    return similar_pairs.select(
        "id_a", "id_b", (overlap / union_size).alias("similarity")
    )


def _prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix (rarest) tokens; ``rest`` counts its tokens from that one onward."""
    tokens = sets.select("id", "block", F.explode("tokens").alias("value"))
    tokens = tokens.select("id", F.xxhash64("block", "value").alias("token"))
    set_window = Window.partitionBy("id")
    frequency_window = set_window.orderBy(F.desc("frequency"), F.desc("token"))
    return (
        with_key_aggregates(tokens, ["token"], frequency=F.count("*"))
        .withColumn("rest", F.row_number().over(frequency_window))
        .withColumn("size", F.count("*").over(set_window))
        .filter(
            (F.col("frequency") > 1)
            & _meets_threshold(F.col("rest"), F.col("size"), threshold)
        )
    )


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return (
        count.cast("bigint") * threshold.denominator
        >= total.cast("bigint") * threshold.numerator
    )


def _add_column_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})
