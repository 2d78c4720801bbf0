"""Predict from past reruns which failures are likely to succeed on retry."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest.functions.status import is_ok
from placeharvest.functions.urls import canonicalize_url, url_host
from placeharvest.learning.classifiers import is_held_out, predict_probability
from placeharvest.operators.ledger import adjacent_run_value
from placeharvest.schemas import ROW_KEY

_N_FEATURES = 1 << 12


def score_failures(ledger: DataFrame) -> DataFrame:
    """Score each failed entry with the ``probability`` that the row's next run succeeds."""
    entry_key = (*ROW_KEY, "run_id")
    failures = (
        ledger.select(*entry_key, "status", "link", "http_status", "error", "attempts")
        .distinct()
        .withColumn("next_ok", adjacent_run_value(is_ok(), 1))
        .filter(~is_ok())
    )
    features = {
        "status": F.col("http_status"),
        "status_class": F.expr("http_status div 100"),
        "error": F.substring_index("error", ":", 1),
        "attempts": F.col("attempts"),
        "host": url_host("link"),
        "is_canonical": F.col("link") == canonicalize_url("link"),
    }
    terms = [
        F.concat_ws("=", F.lit(name), feature) for name, feature in features.items()
    ]
    featurized = failures.select(
        *entry_key,
        "next_ok",
        is_held_out("row_no").alias("held_out"),
        F.when(~is_held_out("row_no"), F.col("next_ok")).alias("label"),
        F.array(*terms).alias("traits"),
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_N_FEATURES
    )
    return predict_probability(hashing_tf.transform(featurized).drop("traits"))
