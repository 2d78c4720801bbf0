"""Column expressions and joins for applying narrow tables of findings to wide document rows.

Findings identify a document by ``DOC_KEY``: its id and the hash of its text. This composite key
matches the right row even when ids are null or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest.operators.membership import BloomFilter

DOC_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY`` from a document row."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def document_key() -> Column:
    """Return the document key as a struct, which matches in joins even if a field is null."""
    return F.struct(*key_columns())


def unique_column_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), func)[0]


def left_join_on_key(left: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join two narrow tables on ``DOC_KEY``."""
    key = F.struct(*DOC_KEY)
    right = findings.withColumn("_key", key).drop(*DOC_KEY)
    return left.withColumn("_key", key).join(right, "_key", "left").drop("_key")


def anti_join_docs(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with no match in ``findings``, which should be materialized."""
    keys = _keys(findings)
    candidates, unmatched = _split_by_candidate_keys(docs, keys)
    return unmatched.union(
        candidates.join(keys, document_key() == keys["key"], "left_anti")
    )


def semi_join_docs(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with a match in ``findings``; the complement of ``anti_join_docs``."""
    keys = _keys(findings)
    candidates, _ = _split_by_candidate_keys(docs, keys)
    return candidates.join(keys, document_key() == keys["key"], "left_semi")


def filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``; duplicates marked both ways are reduced to one row."""
    candidates, unmatched = _split_by_candidate_keys(
        docs, _keys(decisions.filter(~F.col("kept")))
    )
    kept_keys = _keys(decisions.filter("kept"))
    retained = candidates.join(
        kept_keys, document_key() == kept_keys["key"], "left_semi"
    )
    return unmatched.union(retained.dropDuplicates(["doc_id", "text"]))


def update_text(
    docs: DataFrame,
    findings: DataFrame,
    column: str,
    update_fn: Callable[[Column], Column],
) -> DataFrame:
    """Replace the text of each document matched in ``findings`` with ``update_fn(column)``."""
    temp_name = unique_column_name(docs, "_finding")
    updates = findings.select(
        F.struct(F.struct(*DOC_KEY).alias("key"), column).alias(temp_name)
    )
    candidates, unmatched = _split_by_candidate_keys(docs, _keys(findings))
    finding = F.col(temp_name)
    text = F.when(finding.isNull(), F.col("text")).otherwise(update_fn(finding[column]))
    updated = candidates.join(
        updates, document_key() == finding["key"], "left"
    ).withColumn("text", text)
    return unmatched.union(updated.drop(temp_name))


def _keys(findings: DataFrame) -> DataFrame:
    return findings.select(F.struct(*DOC_KEY).alias("key"))


def _split_by_candidate_keys(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for ``keys`` and the rest, which need no shuffle."""
    bloom_filter = BloomFilter(keys)
    return bloom_filter.candidates(docs, document_key()), bloom_filter.others(
        docs, document_key()
    )
