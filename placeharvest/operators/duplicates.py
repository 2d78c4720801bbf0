"""Find duplicate listings of the same business. Input is one flat record per ``link``."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.evaluation import prevent_inlining
from placeharvest.functions.places import count_non_empty_fields, extract_phone_numbers
from placeharvest.functions.text import char_ngrams, normalize_for_matching
from placeharvest.operators.graphs import connected_components
from placeharvest.operators.similarity import find_similar_sets
from placeharvest.operators.skew import (
    fan_out_join,
    min_row_per_key,
    skew_join,
    with_key_aggregates,
)
from placeharvest.schemas import PLACE_FIELDS


def deduplicate_places(records: DataFrame) -> DataFrame:
    """Keep the most complete, then latest, record per normalized name and address, with ``n_links``."""
    named_records = _with_normalized_fields(
        records, "name", "city", "district", "street"
    ).filter("folded.name != ''")
    sort_keys = [-count_non_empty_fields(), -F.unix_micros("logged_at"), "link"]
    candidates = named_records.select("folded", "link", "logged_at", *PLACE_FIELDS)
    deduplicated = min_row_per_key(
        candidates, ["folded"], sort_keys, n_links=F.count("*")
    )
    return deduplicated.select("link", *PLACE_FIELDS, "n_links")


def find_similar_pairs(
    records: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return same-city link pairs whose name and street are similar by character bigrams.

    Identical texts are deduplicated before comparison and only expanded back to links at the end.
    """
    listings = cluster.stash(
        _with_normalized_fields(records, "name", "city", "street")
        .filter("folded.name != '' AND folded.city != '' AND folded.street != ''")
        .select(
            "link",
            "folded.city",
            F.concat("folded.name", "folded.street").alias("text"),
        )
    )
    texts = cluster.stash(
        listings.groupBy("city", "text")
        .agg(F.count("*").alias("n_links"))
        .withColumn("id", F.monotonically_increasing_id())
        .withColumns({"block": F.col("city"), "tokens": char_ngrams("text", 2)})
    )
    exact_matches = texts.filter("n_links > 1").selectExpr(
        "id AS id_a", "id AS id_b", "1D AS similarity"
    )
    pairs = find_similar_sets(texts, threshold).unionByName(exact_matches)
    text_links = skew_join(listings, texts, ["city", "text"]).select(
        "id", "n_links", "link"
    )
    for side in "ab":
        join_key = f"id_{side}"
        link_column = f"link_{side}"
        pairs_with_counts = skew_join(
            pairs, texts.select("id", "n_links").toDF(join_key, "n_links"), [join_key]
        )
        links = text_links.toDF(join_key, "n_links", link_column)
        pairs = fan_out_join(
            pairs_with_counts, links, [join_key], "n_links", link_column
        ).drop("n_links")
    return pairs.filter("id_a != id_b OR link_a < link_b").select(
        F.least("link_a", "link_b").alias("link_a"),
        F.greatest("link_a", "link_b").alias("link_b"),
        "similarity",
    )


def cluster_places(records: DataFrame) -> DataFrame:
    """Assign each link a ``cluster_link`` and ``cluster_size`` by transitive matching in a city.

    Two records match if they share two of name, street and a phone number. Records with the same
    match key are connected to their minimum link, so a group of n yields n edges, not all pairs.
    """
    places = cluster.stash(
        _with_normalized_fields(records, "name", "city", "street").select(
            "link", "folded.*", extract_phone_numbers("phone_number").alias("phones")
        )
    )
    name = F.col("name")
    street = F.col("street")
    empty = F.lit("")
    match_keys = F.concat(
        F.array(F.array(name, street, empty)),
        F.transform("phones", lambda phone: F.array(name, empty, phone)),
        F.transform("phones", lambda phone: F.array(empty, street, phone)),
    )
    keyed_links = (
        places.filter(F.col("city") != "")
        .select(
            F.col("link").alias("source"), "city", F.explode(match_keys).alias("traits")
        )
        .filter(F.size(F.array_remove("traits", "")) == 2)
    )
    edges = with_key_aggregates(keyed_links, ["city", "traits"], target=F.min("source"))
    components = connected_components(edges).toDF("link", "cluster_link")
    cluster_sizes = components.groupBy("cluster_link").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    labelled = places.select("link").join(components, "link", "left")
    labelled = labelled.withColumn("cluster_link", F.coalesce("cluster_link", "link"))
    return skew_join(labelled, cluster_sizes, ["cluster_link"], "left").select(
        "link",
        "cluster_link",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _with_normalized_fields(records: DataFrame, *fields: str) -> DataFrame:
    normalized = F.struct(
        *(normalize_for_matching(field).alias(field) for field in fields)
    )
    return records.withColumn("folded", prevent_inlining(normalized))
