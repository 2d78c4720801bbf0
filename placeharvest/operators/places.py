"""Reports on flat place records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.places import split_categories, extract_phone_numbers
from placeharvest.functions.text import REPLACEMENT_CHARACTER
from placeharvest.operators.skew import with_key_aggregates
from placeharvest.schemas import PLACE_FIELDS


def fill_rates(records: DataFrame) -> DataFrame:
    """Compute the fill rate and counts of non-empty and garbled values per source and field."""
    field_stats = [
        F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("n_records"),
            F.count_if(F.col(field) != "").alias("n_filled"),
            F.count_if(F.col(field).contains(REPLACEMENT_CHARACTER)).alias("n_garbled"),
        )
        for field in PLACE_FIELDS
    ]
    return (
        records.groupBy("source_file")
        .agg(F.array(*field_stats).alias("per_field"))
        .select("source_file", F.inline("per_field"))
        .withColumn("fill_rate", F.col("n_filled") / F.col("n_records"))
    )


def split_phones(records: DataFrame) -> DataFrame:
    """Explode to one row per link and ``phone``, with the number of links sharing that phone."""
    exploded_phones = F.posexplode(extract_phone_numbers("phone_number")).alias(
        "position", "phone"
    )
    phones = cluster.checkpoint(records.select("link", exploded_phones))
    return with_key_aggregates(phones, ["phone"], n_links=F.count("*")).select(
        "link", "phone", (F.col("position") + 1).alias("position"), "n_links"
    )


def counts_rollup(records: DataFrame) -> DataFrame:
    """Count named places by city, district and type, with subtotals.

    The grand total row is always present, even when it is 0.
    """
    group_cols = ("city", "district", "type")
    counts = {
        "n_places": F.count("*"),
        "n_with_phone": F.count_if(F.col("phone_number") != ""),
        "n_names": F.count_distinct("name"),
    }
    level = (len(group_cols) - F.bit_count(F.grouping_id())).alias("level")
    return (
        records.filter(F.col("name") != "")
        .rollup(*group_cols)
        .agg(level, *(count.alias(name) for name, count in counts.items()))
        .unionByName(
            cluster.local_table(records.sparkSession, [(0,)], "level int"), True
        )
        .groupBy("level", *group_cols)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts))
    )


def top_categories(records: DataFrame, per_city: int = 5) -> DataFrame:
    """Return each city's most common business categories and their share of its named places."""
    # Add an empty sentinel category to every place, so the row at rank 0 holds the city total.
    category = F.explode(F.array_append(split_categories("type"), "")).alias("category")
    rank_window = Window.partitionBy("city").orderBy(F.desc("n_places"), "category")
    return (
        records.filter((F.col("name") != "") & (F.col("city") != ""))
        .select("city", category)
        .groupBy("city", "category")
        .agg(F.count("*").alias("n_places"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= per_city + 1)
        .select(
            "city",
            "category",
            (F.col("place") - 1).alias("rank"),
            "n_places",
            (F.col("n_places") / F.first("n_places").over(rank_window)).alias("share"),
        )
        .filter(F.col("rank") > 0)
    )


def sample_per_city(records: DataFrame, per_city: int = 20, seed: int = 0) -> DataFrame:
    """Return a deterministic sample stratified by city, with inverse-probability weights.

    Each city is sampled uniformly by a hash of the link. Spark also applies the rank limit before
    the shuffle, so each task shuffles at most ``per_city`` rows even for a large city.
    """
    sample_window = Window.partitionBy("city").orderBy(
        F.xxhash64(F.lit(seed), "link"), "link"
    )
    sampled = records.withColumn("lot", F.row_number().over(sample_window)).filter(
        F.col("lot") <= per_city
    )
    city_counts = records.groupBy("city").agg(F.count("*").alias("n_city"))
    weight = F.col("n_city") / F.least("n_city", F.lit(per_city))
    return sampled.join(city_counts, "city").select(
        "link", *PLACE_FIELDS, "n_city", weight.alias("weight")
    )
