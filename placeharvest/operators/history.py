"""Track changes to places across the visits returned by ``extraction.named_visits``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest.functions.places import flatten_place
from placeharvest.operators.ordering import group_consecutive_rows
from placeharvest.schemas import PLACE_FIELDS, VISIT_ORDER


def place_versions(visits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per URL, merging consecutive visits with the same record."""
    return group_consecutive_rows(visits, ["url"], VISIT_ORDER, "poi").select(
        "url",
        F.col("stretch_no").cast("int").alias("version"),
        *flatten_place(),
        F.col("first.fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        F.col("n_rows").alias("n_visits"),
    )


def changed_fields(old_column: str, new_column: str) -> Column:
    """Return an array of ``field``, ``old_value`` and ``new_value`` for the fields that differ."""
    comparisons = [
        F.struct(
            F.lit(field).alias("field"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        for field, old_value, new_value in zip(
            PLACE_FIELDS, flatten_place(old_column), flatten_place(new_column)
        )
    ]
    return F.filter(
        F.array(*comparisons), lambda pair: pair["old_value"] != pair["new_value"]
    )
