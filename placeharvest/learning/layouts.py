"""Cluster pages by the structure of their markup.

A page's ``shape`` is a fingerprint of its layout features (``landmarks``): elements with a class,
and structural elements without one. Shapes that differ by one feature, such as an optional ad, are
neighbours. Each shape takes its most frequent neighbour as its parent, if that neighbour is more
frequent, and shapes with the same root form a layout. A rare shape therefore never merges two
layouts. Neighbours are found with an equi-join on hashes instead of pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.operators.extraction import PLACE_XPATHS, extract_fields, repair_pages
from placeharvest.operators.graphs import resolve_chains
from placeharvest.operators.skew import skew_join

_CLASSED_TAG = r'<([\w.-]+)[^<>]*? class="([^"]*)"'
_STRUCTURAL_NAMES = "article|aside|dl|footer|form|header|iframe|main|nav|table"
_STRUCTURAL_TAG = rf"<({_STRUCTURAL_NAMES})(?=[ >])(?![^<>]* class=)"


def assign_layouts(pages: DataFrame) -> DataFrame:
    """Add ``shape``, ``layout_id`` and the ``is_named`` flag to each distinct page."""
    shape = F.aggregate(
        "landmarks",
        F.lit(0).cast("bigint"),
        lambda acc, feature: acc.bitwiseXOR(F.xxhash64(feature)),
    )
    featurized = repair_pages(pages).withColumn(
        "landmarks", _extract_layout_features(F.col("xml"))
    )
    page_shapes = cluster.stash(
        extract_fields(featurized, {"name": PLACE_XPATHS["name"]})
        .withColumns({"shape": shape, "is_named": F.col("name") != ""})
        .drop("name")
        .distinct()
    )
    shape_counts = page_shapes.groupBy("shape", "landmarks").agg(
        F.count("*").alias("n_pages")
    )
    roots = resolve_chains(cluster.stash(_build_parent_edges(shape_counts))).select(
        "source", "target"
    )
    return skew_join(
        page_shapes, roots.toDF("shape", "layout_id"), ["shape"], "left"
    ).withColumn("layout_id", F.coalesce("layout_id", "shape"))


def summarize_layouts(page_layouts: DataFrame) -> DataFrame:
    """Summarize each layout's size, time range and features, and flag low name extraction rates."""
    representative = F.when(
        F.col("shape") == F.col("layout_id"), F.struct("response_id", "landmarks")
    )
    return page_layouts.groupBy("layout_id").agg(
        F.array_join(F.min(representative)["landmarks"], " ").alias("landmarks"),
        F.min(representative)["response_id"].alias("example_response_id"),
        F.count("*").alias("n_pages"),
        F.count_distinct("host").alias("n_hosts"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.avg(F.col("is_named").cast("int")).alias("named_rate"),
        (F.count_if(F.col("is_named")) * 2 < F.count("*")).alias("is_missed"),
    )


def _extract_layout_features(xml: Column) -> Column:
    def extract_class_features(tag: Column) -> Column:
        tag_name = F.regexp_extract(tag, _CLASSED_TAG, 1)
        # Mask numbers in class names, as they usually identify the item rather than the layout.
        class_attr = F.regexp_replace(
            F.regexp_extract(tag, _CLASSED_TAG, 2), "[0-9]+", "#"
        )
        class_names = F.regexp_extract_all(class_attr, F.lit(r"\S+"), 0)
        return F.transform(
            class_names, lambda class_name: F.concat_ws(".", tag_name, class_name)
        )

    class_tags = F.array_distinct(F.regexp_extract_all(xml, F.lit(_CLASSED_TAG), 0))
    structural_tags = F.regexp_extract_all(xml, F.lit(_STRUCTURAL_TAG))
    return F.sort_array(
        F.array_union(
            F.flatten(F.transform(class_tags, extract_class_features)), structural_tags
        )
    )


def _build_parent_edges(shape_counts: DataFrame) -> DataFrame:
    """Build ``source -> target`` edges from each shape to its top neighbour, if it ranks higher."""
    rank_key = F.struct("n_pages", "shape")
    subsets = shape_counts.select(
        rank_key.alias("fuller"), F.explode("landmarks").alias("mark")
    ).select(
        "fuller", F.col("fuller.shape").bitwiseXOR(F.xxhash64("mark")).alias("shape")
    )
    neighbours = skew_join(
        subsets, shape_counts.select("shape", rank_key.alias("barer")), ["shape"]
    )
    lower = F.least("fuller", "barer")
    higher = F.greatest("fuller", "barer")
    return neighbours.groupBy(lower["shape"].alias("source")).agg(
        F.max(higher)["shape"].alias("target")
    )
