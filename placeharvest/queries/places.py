"""Queries on scraped places: aggregation, sampling, deduplication and type imputation."""

from pyspark.sql import DataFrame, SparkSession

from placeharvest import cluster
from placeharvest.learning import matching, place_types
from placeharvest.operators import duplicates, places
from placeharvest.operators.ledger import get_latest_records
from placeharvest.plans.catalog import PlaceCatalog
from placeharvest.schemas import PLACE_FIELDS
from placeharvest.sources.tables import read_table_for_parsing, read_table


def distinct_places(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the places, deduplicated by name and address."""
    deduplicated = duplicates.deduplicate_places(_records(spark, data_dir))
    return cluster.write_table(
        deduplicated, cluster.resolve_output_folder(spark, out_dir)
    )


def upsert_place_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the pages' records into the catalog in ``out_dir``, seeded from the ledger."""
    catalog = PlaceCatalog(spark, cluster.resolve_output_folder(spark, out_dir))
    catalog.start_from(read_table(spark, data_dir, "run_ledger"))
    catalog.merge(read_table_for_parsing(spark, data_dir))
    return catalog.read()


def split_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's phone numbers, and count the listings that share each number."""
    return places.split_phones(_records(spark, data_dir, "phone_number"))


def place_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage as place counts by city, district and type, with subtotals."""
    records = _records(
        spark, data_dir, "name", "city", "district", "phone_number", "type"
    )
    return places.counts_rollup(records)


def top_types_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common business types in each city."""
    return places.top_categories(_records(spark, data_dir, "name", "city", "type"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 records per city for manual review."""
    return places.sample_per_city(_records(spark, data_dir))


def similar_place_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicates: listings in the same city with similar names and streets."""
    return duplicates.find_similar_pairs(
        _records(spark, data_dir, "name", "city", "street")
    )


def cluster_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same business by following partial matches transitively."""
    records = _records(spark, data_dir, "name", "city", "street", "phone_number")
    return duplicates.cluster_places(records)


def predict_place_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each place's type from its name, to impute missing types."""
    return place_types.predict_types(_records(spark, data_dir, "name", "type"))


def match_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each pair in ``match_labels``, labelled or not, is the same business."""
    pairs = read_table(spark, data_dir, "match_labels")
    return matching.score_pairs(_records(spark, data_dir), pairs)


def _records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return get_latest_records(
        read_table(spark, data_dir, "run_ledger"), fields or PLACE_FIELDS
    )
