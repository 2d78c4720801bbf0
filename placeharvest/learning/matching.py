"""Entity matching: learn from labelled pairs whether two listings are the same business."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.places import extract_phone_numbers
from placeharvest.functions.text import char_ngrams, normalize_for_matching
from placeharvest.learning.classifiers import is_held_out, predict_probability
from placeharvest.operators.skew import skew_join

_SET_FIELDS = ("name", "brand", "street", "house_numbers", "phones")
_TEXT_FIELDS = ("city", "district", "type")


def score_pairs(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute ``probability`` and ``predicted_same`` for pairs where both links have a record."""
    paired_links = pairs.select(
        F.explode(F.array("link_a", "link_b")).alias("link")
    ).distinct()
    profiles = cluster.stash(
        _build_profiles(records.join(paired_links, "link", "left_semi"))
    )
    for side in "ab":
        pairs = skew_join(pairs, profiles.toDF(f"link_{side}", side), [f"link_{side}"])
    featurized = pairs.select(
        "pair_id",
        is_held_out("pair_id").alias("held_out"),
        F.when(~is_held_out("pair_id"), F.col("same_place")).alias("label"),
        array_to_vector(_build_pair_features(F.col("a"), F.col("b"))).alias("features"),
    )
    return predict_probability(featurized).withColumn(
        "predicted_same", F.col("probability") >= 0.5
    )


def _build_profiles(records: DataFrame) -> DataFrame:
    normalized = records.withColumns(
        {
            name: normalize_for_matching(name)
            for name in ("name", "street", *_TEXT_FIELDS)
        }
    )
    profile = F.struct(
        char_ngrams("name", 2).alias("name"),
        char_ngrams(F.substring_index("name", "(", 1), 1).alias("brand"),
        char_ngrams("street", 2).alias("street"),
        F.array_distinct(F.regexp_extract_all("street", F.lit("[0-9]+"), 0)).alias(
            "house_numbers"
        ),
        extract_phone_numbers("phone_number").alias("phones"),
        *_TEXT_FIELDS,
    )
    return normalized.select("link", profile.alias("profile"))


def _build_pair_features(a: Column, b: Column) -> Column:
    """Build symmetric similarity features that distinguish missing values from mismatches."""
    jaccard, features = {}, []
    for field in _SET_FIELDS:
        intersection_size = F.size(F.array_intersect(a[field], b[field]))
        union_size = F.size(F.array_union(a[field], b[field]))
        jaccard[field] = intersection_size / F.greatest(union_size, F.lit(1))
        is_missing = F.least(F.size(a[field]), F.size(b[field])) == 0
        features += [jaccard[field], jaccard[field] == 1, is_missing]
    for field in _TEXT_FIELDS:
        both_present = (a[field] != "") & (b[field] != "")
        features += [
            both_present & (a[field] == b[field]),
            both_present & (a[field] != b[field]),
        ]
    # Add interaction terms, since one matching field is weak evidence: neighbouring businesses
    # share a street, and branches share a name or hotline.
    brand = jaccard["brand"]
    street = jaccard["street"]
    phones = jaccard["phones"]
    features += [brand * street, brand * phones, street * phones]
    return F.array(*(feature.cast("double") for feature in features))
