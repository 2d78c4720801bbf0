"""Classify HTTP 200 responses as place pages, list pages, soft 404s or block pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest.learning.classifiers import is_held_out, predict_class
from placeharvest.operators.membership import BloomFilter
from placeharvest.operators.skew import skew_join

# Start tags and class attributes.
_MARKUP_TOKEN = r"""<[a-zA-Z][a-zA-Z0-9]*+|class=(?:"[^"<>]*+"|'[^'<>]*+'|[^\s<>]++)"""
# Pairs of Chinese characters, which are written without spaces, and words in alphabetic scripts.
_WORD = r"[\u4e00-\u9fff]{1,2}|[a-zA-Z\u00c0-\u1fff]{3,}+"


def classify_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``predicted_kind`` and ``confidence`` for each distinct page from its content."""
    train_labels = labels.filter(
        F.col("kind").isNotNull() & ~is_held_out("response_id")
    )
    tokenized = pages.select("response_id", _tokenize_html(F.col("html")))
    candidates = BloomFilter(train_labels.select("response_id")).candidates(pages)
    examples = candidates.select(
        "response_id", _tokenize_html(F.col("html"))
    ).dropDuplicates(["response_id"])
    train_df = skew_join(
        examples, train_labels.withColumnRenamed("kind", "label"), ["response_id"]
    )
    return (
        predict_class(tokenized, train_df, smoothing=0.01)
        .distinct()
        .select(
            "response_id",
            is_held_out("response_id").alias("held_out"),
            F.col("predicted").alias("predicted_kind"),
            "confidence",
        )
    )


def _tokenize_html(html: Column) -> Column:
    text = F.regexp_replace(html, "<[^<>]*>", " ")
    markup_tokens = F.regexp_extract_all(html, F.lit(_MARKUP_TOKEN), 0)
    return F.array_union(
        markup_tokens, F.regexp_extract_all(text, F.lit(_WORD), 0)
    ).alias("tokens")
