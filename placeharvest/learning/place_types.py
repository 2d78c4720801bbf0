"""Predict a place's business type from its name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.text import char_ngrams, normalize_for_matching
from placeharvest.learning.classifiers import is_held_out, predict_class


def predict_types(records: DataFrame) -> DataFrame:
    """Compute ``predicted_type`` and ``confidence`` for every named record, labelled or not."""
    # The business type is usually the last word, before any branch name in parentheses, so add a
    # boundary marker both before "(" and at the end.
    padded_name = F.concat(
        F.replace(normalize_for_matching("name"), F.lit("("), F.lit(" (")), F.lit(" ")
    )
    named_records = cluster.checkpoint(
        records.filter(F.col("name") != "").select(
            "link",
            "type",
            is_held_out("row_no").alias("held_out"),
            padded_name.alias("text"),
        )
    )
    tokens = F.concat(*(char_ngrams("text", length) for length in (1, 2, 3)))
    tokenized = named_records.withColumn("tokens", tokens).drop("text")
    label = F.when(~F.col("held_out") & (F.col("type") != ""), F.col("type"))
    predictions = predict_class(
        tokenized, tokenized.withColumn("label", label), smoothing=0.3
    )
    return predictions.withColumnRenamed("predicted", "predicted_type")
