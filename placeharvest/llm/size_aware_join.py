"""Exact Jaccard similarity self-join with separate strategies for small and large sets.

Elements are ordered by ascending frequency. The first two common elements of two similar sets fall
within short prefixes, so the join runs on prefixes only (prefix filtering), and the candidate pairs
are verified against the full sets.

- A *small* set enumerates the two-element subsets of its prefix. These subsets are the join keys,
  so one frequent element alone produces no candidate pairs among small sets.
- A *large* set would have too many subsets. It scans the posting lists of its prefix elements and
  counts how many it shares with each other set.
- The size boundary between the two is chosen to minimize the estimated cost.

A cluster of near-duplicates (the ``crowd`` column) has a quadratic number of edges. When only
connectivity matters, members of heavy posting lists are therefore first compared with a central
set, and sets connected this way are never paired with each other. A positional filter prunes sets
with high but insufficient overlap from each posting list before any pairs are generated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.evaluation import prevent_inlining
from placeharvest.operators.membership import BloomFilter
from placeharvest.operators.skew import fan_out_join, skew_join

HEAVY_LIST_THRESHOLD = 16

_SUBSET_SIZE = 2
# Approximate cost of shuffling one row through the join, measured in comparisons.
_ROW_COST = 8
_SIZE_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity and its overlap bounds, in exact integer arithmetic."""

    ratio: Fraction

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        return cls(Fraction(similarity).limit_denominator(1_000_000))

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return _ceil_multiply(size, self.ratio)

    def needed_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the overlap that two sets of these sizes need to meet the threshold."""
        return _ceil_multiply(size + other_size, self.ratio / (1 + self.ratio))


def find_similarity_edges(
    sets: DataFrame, threshold: Threshold, boundary: int | None = None
) -> DataFrame:
    """Return each similar pair of ``sets`` once, as ``source``, ``target`` and ``similarity``.

    ``sets`` is a materialized table with a unique ``set_id`` and distinct ``elements``. Sets with
    up to ``boundary`` elements count as small. The boundary affects only performance; if None, it
    is chosen from cost estimates.
    """
    postings = _prefix_postings(sets, threshold).withColumn("crowd", F.col("set_id"))
    return _verify_pairs(_candidates(postings, threshold, boundary), sets, threshold)


def find_spanning_edges(
    sets: DataFrame, threshold: Threshold, boundary: int | None = None
) -> DataFrame:
    """Return a subset of ``find_similarity_edges`` with the same connected components.

    This avoids enumerating every pair in a large cluster of near-duplicates.
    """
    postings = cluster.stash(_prefix_postings(sets, threshold))
    star_edges = _build_star_edges(postings, sets, threshold)
    centres = star_edges.select(
        F.col("source").alias("set_id"), F.col("target").alias("crowd")
    )
    postings = skew_join(postings, centres, ["set_id"], "left")
    postings = postings.withColumn("crowd", F.coalesce("crowd", "set_id"))
    return star_edges.union(
        _verify_pairs(_candidates(postings, threshold, boundary), sets, threshold)
    )


def choose_size_boundary(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the boundary between small and large sets that minimizes the total cost.

    ``costs`` has one (max size, cost if small, cost if large) tuple per size class.
    """
    costs = sorted(costs)
    extra_costs = accumulate((small - large for _, small, large in costs), initial=0)
    sizes = [0, *(size for size, _, _ in costs)]
    return min(zip(extra_costs, sizes))[1]


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    scaled = value * factor.numerator + (factor.denominator - 1)
    return F.call_function("div", scaled, F.lit(factor.denominator))


def _passes_positional_filter(
    tail: Column, size: Column, other_size: Column, threshold: Threshold
) -> Column:
    """Check whether an element can be among the first two shared by similar sets of these sizes."""
    return tail > threshold.needed_overlap(size, other_size) - _SUBSET_SIZE


def _prefix_postings(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Explode each set's prefix into one row per ``key``, skipping elements unique to that set."""
    size = F.size("elements").cast("bigint").alias("size")
    postings = sets.select("set_id", size, F.explode("elements").alias("key"))
    key_counts = (
        postings.groupBy("key")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    tail_window = Window.partitionBy("set_id").orderBy(F.desc("frequency"), "key")
    # ``tail`` is the length of the set's suffix starting at this element.
    return (
        skew_join(postings, key_counts, ["key"])
        .withColumn("tail", F.row_number().over(tail_window))
        .filter(F.col("tail") > threshold.least_overlap(F.col("size")) - _SUBSET_SIZE)
    )


def _build_star_edges(
    postings: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Materialize at most one edge from each member of a heavy posting list to a central set.

    Each member is first compared with the most central set across all its lists. That set may
    belong to a neighbouring cluster, so a second pass matches the remaining members among
    themselves, each using the list of its rarest element.
    """
    heavy_postings = postings.filter(F.col("frequency") > HEAVY_LIST_THRESHOLD)
    star_edges = cluster.stash(
        _verify_pairs(_pair_with_centres(heavy_postings), sets, threshold)
    )
    unmatched = heavy_postings.join(
        _explode_set_ids(star_edges).distinct(), "set_id", "left_anti"
    )
    second_pass_edges = _verify_pairs(
        _pair_with_centres(unmatched, "tail"), sets, threshold
    )
    return star_edges.union(cluster.stash(second_pass_edges))


def _pair_with_centres(postings: DataFrame, *priority_cols: str) -> DataFrame:
    """Pair each set with the centre of one of its posting lists.

    A list's centre is its least distinctive member, the one that maximizes ``2 * tail - size``.
    Each set uses the list that ranks highest by ``priority_cols``, then by its centre's score.
    """
    centrality = 2 * F.col("tail") - F.col("size")
    centres = postings.groupBy("key").agg(
        F.max(F.struct(centrality, "set_id")).alias("centre")
    )
    return (
        skew_join(postings, centres, ["key"])
        .groupBy(F.col("set_id").alias("source"))
        .agg(
            F.max(F.struct(*priority_cols, "centre"))["centre"]["set_id"].alias(
                "target"
            )
        )
        .filter("source != target")
    )


def _candidates(
    postings: DataFrame, threshold: Threshold, boundary: int | None
) -> DataFrame:
    """Return cross-cluster candidate pairs that share a subset or at least two posting lists."""
    postings = cluster.stash(
        _filter_viable_postings(
            _filter_cross_cluster_postings(postings, threshold), threshold
        )
    )
    if boundary is None:
        boundary = choose_size_boundary(_estimate_join_costs(postings).collect())
    # Sets that can match on one common element must count as small, so they enumerate singletons.
    boundary = max(boundary, int(1 / threshold.ratio))
    size = F.col("size")
    subset_postings = _build_subset_postings(
        postings.filter(size <= boundary), threshold
    )
    # Include small sets that are close enough to the boundary to match a large set.
    element_postings = postings.filter(
        size >= threshold.least_overlap(F.lit(boundary + 1))
    )
    weighted = subset_postings.withColumn("weight", F.lit(_SUBSET_SIZE)).unionByName(
        element_postings.select(*subset_postings.columns, F.lit(1).alias("weight"))
    )
    pairs = _self_join_postings(
        cluster.stash(_filter_cross_cluster_postings(weighted, threshold))
    )
    passes_filter = _passes_positional_filter(
        F.least("tail", "other.tail"), size, F.col("other.size"), threshold
    )
    is_subset_or_large = (F.col("weight") == _SUBSET_SIZE) | (
        F.greatest(size, "other.size") > boundary
    )
    id_cols = ("set_id", "other.set_id")
    return (
        pairs.filter(passes_filter & is_subset_or_large)
        .groupBy(
            F.greatest(*id_cols).alias("source"), F.least(*id_cols).alias("target")
        )
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") >= _SUBSET_SIZE)
        .drop("weight")
    )


def _filter_cross_cluster_postings(
    postings: DataFrame, threshold: Threshold
) -> DataFrame:
    """Keep postings that may connect different clusters, and add their posting list's ``length``.

    ``is_early`` marks postings that pass the positional filter for a set of the same size, and
    ``n_early`` counts them per list. Any other posting can only match an early posting of a smaller
    set, and is dropped if it fails the filter even for the smallest one. ``in_majority`` marks
    postings in the list's largest cluster, and ``rivals`` is an upper bound on the number of
    comparisons per posting.
    """
    tail = F.col("tail")
    size = F.col("size")
    is_early = F.col("is_early")
    postings = postings.withColumn(
        "is_early", _passes_positional_filter(tail, size, size, threshold)
    )
    cluster_stats = postings.groupBy("key", "crowd").agg(
        F.count("*").alias("count"),
        F.count_if(is_early).alias("n_early"),
        F.min(F.when(is_early, size)).alias("least_size"),
    )
    list_stats = cluster_stats.groupBy("key").agg(
        F.sum("count").alias("length"),
        F.sum("n_early").alias("n_early"),
        F.min("least_size").alias("least_size"),
        F.max(F.struct("count", "crowd")).alias("majority"),
    )
    in_majority = F.col("crowd") == F.col("majority.crowd")
    n_others = F.col("length") - F.when(in_majority, F.col("majority.count")).otherwise(
        1
    )
    max_comparisons = F.least(n_others, F.when(~is_early, F.col("n_early")))
    return (
        skew_join(
            postings,
            list_stats.filter("length > majority.count AND n_early > 0"),
            ["key"],
        )
        .filter(_passes_positional_filter(tail, size, F.col("least_size"), threshold))
        .withColumns({"in_majority": in_majority, "rivals": max_comparisons})
        .drop("majority", "least_size")
    )


def _filter_viable_postings(postings: DataFrame, threshold: Threshold) -> DataFrame:
    """Drop sets that have too few postings left to produce a match."""
    min_postings = F.least(threshold.least_overlap(F.col("size")), F.lit(_SUBSET_SIZE))
    n_postings = F.count("*").over(Window.partitionBy("set_id"))
    return (
        postings.withColumn("viable", n_postings >= min_postings)
        .filter("viable")
        .drop("viable")
    )


def _estimate_join_costs(postings: DataFrame) -> DataFrame:
    """Estimate costs for ``choose_size_boundary``, with at most four rows per doubling of set size.

    A subset needs no more comparisons than either of its elements, so its cost is attributed to
    the element that needs fewer.
    """
    n_subsets = (
        F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("rivals"))) - 1
    )
    posting_cost = (F.col("rivals") + _ROW_COST).cast("double")
    return (
        postings.withColumn("n_subsets", n_subsets)
        .groupBy(
            F.floor(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING).alias("size_class")
        )
        .agg(
            F.max("size"), F.sum(posting_cost * F.col("n_subsets")), F.sum(posting_cost)
        )
        .drop("size_class")
    )


def _build_subset_postings(postings: DataFrame, threshold: Threshold) -> DataFrame:
    """Build a posting for each pair of a set's prefix elements, using the later one's ``tail``."""
    prefix = F.sort_array(F.collect_list(F.struct("tail", "key"))).alias("prefix")
    include_self_pair = (threshold.least_overlap(F.col("size")) < _SUBSET_SIZE).cast(
        "int"
    )
    return (
        postings.groupBy("set_id", "size", "crowd")
        .agg(prefix)
        .select("*", F.posexplode("prefix").alias("n_later", "first"))
        .withColumn(
            "second",
            F.explode(F.slice("prefix", 1, F.col("n_later") + include_self_pair)),
        )
        .withColumn("key", F.xxhash64("first.key", "second.key"))
        .select("key", "set_id", "size", "crowd", "second.tail")
    )


def _self_join_postings(postings: DataFrame) -> DataFrame:
    """Self-join postings on ``key``, returning each cross-cluster pair once.

    The right side is nested in the ``other`` struct. Early postings join against their whole
    posting list; the rest join only against its early postings.
    """
    other = F.struct("set_id", "size", "tail", "crowd", "in_majority").alias("other")
    early_join_key = F.explode(
        F.array_distinct(F.array(F.lit(True), ~F.col("is_early")))
    )
    members = postings.select(
        "key", "length", "n_early", other, early_join_key.alias("is_early")
    )
    fan_out = F.when(F.col("is_early"), F.col("length")).otherwise(F.col("n_early"))
    minority_postings = postings.filter("NOT in_majority")
    sides = (side.withColumn("n_met", fan_out) for side in (minority_postings, members))
    return fan_out_join(*sides, ["key", "is_early"], "n_met", "other.set_id").filter(
        F.col("other.in_majority") | (F.col("crowd") < F.col("other.crowd"))
    )


def _explode_set_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("source", "target")).alias("set_id"))


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Keep the pairs that meet the threshold. A Bloom filter avoids shuffling unpaired sets."""
    pairs = cluster.stash(pairs)
    sets = BloomFilter(_explode_set_ids(pairs)).candidates(sets)
    for id_col, set_col in (("source", "these"), ("target", "those")):
        pairs = skew_join(
            pairs, sets.select("set_id", "elements").toDF(id_col, set_col), [id_col]
        )
    sizes = [F.size(set_col).cast("bigint") for set_col in ("these", "those")]
    overlap = F.col("overlap")
    return (
        pairs.withColumn(
            "overlap", prevent_inlining(F.size(F.array_intersect("these", "those")))
        )
        .filter(overlap >= threshold.needed_overlap(*sizes))
        .select(
            "source", "target", (overlap / (sum(sizes) - overlap)).alias("similarity")
        )
    )
