"""Find and cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width has
one shingle. A null or blank text has none and never matches, not even its own duplicates.

Two lossless steps reduce the input to ``size_aware_join``. Identical shingle sets are deduplicated,
and a document is pruned if too many of its shingles occur nowhere else for it to reach the
threshold. For most documents, probing a fixed fraction of the shingles is enough to prove this.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import documents, shingles, size_aware_join
from placeharvest.llm.documents import DOC_KEY, document_key, key_columns
from placeharvest.llm.size_aware_join import Threshold
from placeharvest.operators.graphs import connected_components
from placeharvest.operators.membership import BloomFilter
from placeharvest.operators.skew import skew_join, with_key_aggregates

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Number of shingles probed for each unshared shingle that a document can have and still match.
_PROBES_PER_SPARE_SHINGLE = 1.6


class JaccardLinks(NamedTuple):
    """Equivalence classes of documents with identical shingle sets, and the links between them.

    ``members`` maps each row's ``doc_id`` to its ``class_id``, the minimum id in its class.
    ``links`` has one row per similar pair of classes: ``class_a``, ``class_b`` and ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def find_jaccard_links(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    boundary: int | None = None,
) -> JaccardLinks:
    """Find all pairs of distinct shingle sets that meet the similarity threshold.

    For ``boundary``, see ``size_aware_join.find_similarity_edges``.
    """
    threshold = Threshold.of(similarity)
    with cluster.stepwise(docs.sparkSession):
        profiles, classes, sets = _prepare_join_inputs(docs, width, threshold)
        links = size_aware_join.find_similarity_edges(sets, threshold, boundary)
        for endpoint in ("source", "target"):
            class_ids = classes.select("set_id", "least.doc_id").toDF(
                endpoint, f"{endpoint}_id"
            )
            links = skew_join(links, class_ids, [endpoint])
        id_columns = ("source_id", "target_id")
        links = links.select(
            F.least(*id_columns), F.greatest(*id_columns), "similarity"
        )
        links = cluster.keep(links.toDF("class_a", "class_b", "similarity"))
    members = _with_class_representative(profiles, classes).selectExpr(
        "doc_id", "least.doc_id AS class_id"
    )
    return JaccardLinks(members, links)


def find_jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    boundary: int | None = None,
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_least``.
    ``component_id`` is the minimum id in the component, with null ids sorting last. Rows that
    share an id are still matched independently by their own text.
    """
    threshold = Threshold.of(similarity)
    with cluster.stepwise(docs.sparkSession):
        profiles, classes, sets = _prepare_join_inputs(docs, width, threshold)
        roots = connected_components(
            size_aware_join.find_spanning_edges(sets, threshold, boundary)
        )
        joined = classes.join(roots, F.col("set_id") == F.col("node"), "left")
        joined = joined.select(
            "digest", "least", F.coalesce("component", "set_id").alias("root")
        )
        grouped = with_key_aggregates(joined, ["root"], first=F.min("least"))
        grouped = cluster.keep(grouped.select("digest", F.col("first").alias("least")))
    return _with_class_representative(profiles, grouped).select(
        *DOC_KEY,
        F.col("size").alias("n_shingles"),
        F.col("least.doc_id").alias("component_id"),
        (F.col("least") == F.col("row")).alias("is_least"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the document with the minimum id in each component, with all columns unchanged.

    If that row is repeated in the input, it is repeated in the result. All blank texts are kept.
    """
    duplicates = find_jaccard_components(docs, width, similarity).filter(
        ~F.col("is_least")
    )
    return documents.anti_join_docs(docs, cluster.stash(duplicates.select(*DOC_KEY)))


def _prepare_join_inputs(
    docs: DataFrame, width: int, threshold: Threshold
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the per-row profiles, the candidate classes and their shingle sets."""
    docs = docs.select("doc_id", "text")
    probe_fraction = _PROBES_PER_SPARE_SHINGLE * (1 - threshold.ratio)
    with cluster.scratch_space(docs.sparkSession):
        probed = shingles.with_shingle_profile(docs, width, probe_fraction)
        probed = cluster.stash(
            probed.select(*key_columns(), "size", "digest", "probes")
        )
        sort_key = F.struct(F.col("doc_id").isNull().alias("is_nameless"), *DOC_KEY)
        profiles = cluster.keep(probed.drop("probes")).withColumn("row", sort_key)
        classes = (
            profiles.filter("size > 0")
            .join(_find_isolated_docs(probed, threshold), "doc_id", "left_anti")
            .groupBy("digest")
            .agg(F.min("row").alias("least"))
        )
        classes = cluster.keep(
            classes.withColumn("set_id", F.monotonically_increasing_id())
        )
    return profiles, classes, cluster.stash(_build_shingle_sets(docs, classes, width))


def _find_isolated_docs(probed: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the ids of documents that share too few shingles to match any other document."""
    probed = probed.filter("size > 0")
    unshared_probes = (
        probed.select("doc_id", F.explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.count("*").alias("n_sets"), F.min("doc_id").alias("doc_id"))
        .filter("n_sets = 1")
        .select("doc_id", F.lit(-1).alias("shareable"))
    )
    min_overlap = threshold.least_overlap(F.col("size")).alias("needed")
    return (
        probed.select("doc_id", F.col("size").alias("shareable"), min_overlap)
        .unionByName(unshared_probes, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg((F.sum("shareable") < F.min("needed")).alias("is_alone"))
        .filter("is_alone")
    )


def _build_shingle_sets(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """Return each class's ``set_id`` and ``elements``, built from its representative document."""
    set_ids = classes.select(
        F.struct(*(f"least.{name}" for name in DOC_KEY)).alias("key"), "set_id"
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    candidates = (
        BloomFilter(set_ids.select("key"))
        .candidates(keyed_docs)
        .dropDuplicates(["key"])
    )
    sets = shingles.with_shingles(candidates.join(set_ids, "key"), width)
    return sets.select("set_id", F.col("shingles").alias("elements"))


def _with_class_representative(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each profile's class representative as ``least``, defaulting to the row itself."""
    joined = skew_join(profiles, classes.select("digest", "least"), ["digest"], "left")
    return joined.withColumn("least", F.coalesce("least", "row"))
