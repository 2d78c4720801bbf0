"""Predefined queries over a directory of Parquet tables, each named ``NAME.parquet``.

The input tables are ``documents``, ``benchmark``, ``conversations`` and ``embeddings``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import (
    chat_format,
    collocations,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    license_scan,
    lm_scoring,
    packing,
    personal_data,
    piece_encoding,
    whitening,
)
from placeharvest.llm.documents import text_or_empty
from placeharvest.llm.piece_model import load_piece_model
from placeharvest.llm.token_counts import count_tokens
from placeharvest.llm.word_encoder import WordEncoder
from placeharvest.sources import filesystem

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 1
LEADING_COMPONENTS = 4


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    path = filesystem.join(os.fspath(data_dir), f"{name}.parquet")
    return spark.read.parquet(filesystem.literal_glob(path))


def formatted_chats(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Render, re-parse and hash each conversation, including any ``extra_turns``."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    if extra_turns is not None:
        turns = turns.select(*extra_turns.columns).union(extra_turns)
    return chat_format.audit_chats(turns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = _read_repartitioned_corpus(spark, data_dir).withColumn(
        "held_out", _is_held_out(folds=4)
    )
    identifier = language_id.train_language_identifier(docs.filter(~F.col("held_out")))
    predictions = language_id.identify_languages(docs, identifier)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        _read_repartitioned_corpus(spark, data_dir), load_piece_model(model_path)
    )
    return counts.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    docs = read_corpus_table(spark, data_dir)
    hits = decontamination.find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(docs, hits).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sampled_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with BPE-dropout and check that the token ids decode to its text."""
    docs = _read_repartitioned_corpus(spark, data_dir)
    encoded = piece_encoding.encode_pieces(docs, load_piece_model(model_path))
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by log10 probability, holding out a seventh of the corpus from training."""
    docs = _read_repartitioned_corpus(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = lm_scoring.train_language_model(docs.filter(~held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = _read_repartitioned_corpus(spark, data_dir)
    components = jaccard_join.find_jaccard_components(docs, width=4, similarity=0.85)
    return components.select("doc_id", "n_shingles", "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the seed spans, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        triples = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(triples, ",")

    docs = read_corpus_table(spark, data_dir)
    findings = personal_data.find_personal_data(docs).findings
    kinds = personal_data.SEED_KINDS
    return personal_data.personal_data_report(docs, findings).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license phrase positions and its phrase and notice labels."""
    labels = F.sort_array(F.array_union("phrase_labels", "licenses"))
    return license_scan.scan_licenses(
        _read_repartitioned_corpus(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("bigint").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        "score",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir)).drop(
        "text_hash"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize finite embeddings to steps of 1/256 and return their leading whitened coordinates.

    The model is fitted on the ``n`` distinct vectors so that duplicates don't bias it.
    ``deviation`` is a vector's squared distance from their mean, times n squared. It is null on
    64-bit overflow, in which case only ``wide_deviation`` holds the value. Vectors that don't have
    the most common dimension are dropped.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = F.transform(
        "embedding", lambda entry: F.floor(entry.cast("double") * 256)
    )
    df = embeddings.filter(whitening.is_finite("embedding")).select(
        "vec_id", quantized.alias("x")
    )
    with cluster.stepwise(spark):
        df = cluster.stash(df)
        distinct_df = cluster.stash(df.select("x").distinct())
        model = whitening.fit_whitening(distinct_df, "x")
        has_model_dim = F.size("x") == len(model.mean)
        deviation = whitening.scaled_deviation(
            distinct_df.filter(has_model_dim), "x", model.n
        )
        # Deduplicate on two hashes from here on, to keep the input vectors out of later shuffles.
        digest = F.struct(F.xxhash64("x"), F.xxhash64(F.lit(1), "x"))
        df = df.filter(has_model_dim).withColumns(
            {"wide_deviation": deviation, "digest": digest}
        )
        whitened_df = cluster.keep(
            whitening.whiten(df, model, "x", LEADING_COMPONENTS).drop("x")
        )
    error = whitening.identity_error(whitened_df.dropDuplicates(["digest"]), model)

    explained = F.lit(model.explained[:LEADING_COMPONENTS].tolist()).cast(
        "array<double>"
    )
    return whitened_df.select(
        "vec_id", "wide_deviation", F.posexplode("whitened")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("wide_deviation").try_cast("bigint").alias("deviation"),
        F.col("col").alias("whitened"),
        F.get(explained, "pos").alias("explained"),
        F.lit(error).alias("identity_error"),
        "wide_deviation",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    docs = _read_repartitioned_corpus(spark, data_dir)
    encoder = WordEncoder(tokenizer_path)
    chunks = packing.tokenize_and_split(docs, encoder, END_OF_DOCUMENT, CONTEXT_TOKENS)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(checksummed, CONTEXT_TOKENS)


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association score."""
    phrases = collocations.mine_collocations(
        _read_repartitioned_corpus(spark, data_dir)
    )
    return collocations.top_collocations(phrases)


def _read_repartitioned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster.use_all_cores(read_corpus_table(spark, data_dir))


def _is_held_out(folds: int) -> Column:
    """Flag one fold as the holdout set by CRC32 of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
