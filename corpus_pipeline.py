"""Convert a table of raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last stage only filter rows, so all columns, including extra ones, pass through unchanged. Empty
input produces empty output. Any non-null ``doc_id`` takes precedence over a null one. No stage
splits or truncates long texts, so memory usage grows with the size of the individual text.
"""

import argparse
import inspect
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placeharvest import cluster
from placeharvest.llm import decontamination, exact_dedup, jaccard_join, language_id
from placeharvest.llm.piece_encoding import encode_pieces
from placeharvest.llm.piece_model import load_piece_model
from placeharvest.llm.queries import read_corpus_table
from placeharvest.llm.stage_results import StageResults, file_fingerprint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the language labels; drop null, letterless, ambiguous and unknown-language texts."""
    return language_id.keep_identified(
        docs, language_id.train_language_identifier(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep one row with the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, width=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words from one."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    matches = decontamination.find_contamination(docs, benchmark)
    return decontamination.drop_contaminated(docs, matches)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with merge dropout and flag whether the ids decode to its text."""
    encoded = encode_pieces(docs, load_piece_model())
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet.

    Results are written to ``out_dir``, which defaults to a new shared directory. Pass the
    ``out_dir`` of an interrupted run to resume it, skipping completed stages. The directory is
    rejected if the input files or the stages have changed since that run.
    """
    results = StageResults(spark, out_dir, _origin(spark, sf_dir) if out_dir else "")
    docs = cluster.use_all_cores(read_corpus_table(spark, sf_dir))
    for name, stage in STAGES:
        docs = results.obtain(name, partial(stage, spark, docs, sf_dir))
    return docs


def _origin(spark: SparkSession, sf_dir: str) -> str:
    tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    stage_sources = (f"{name}: {inspect.getsource(stage)}" for name, stage in STAGES)
    return "\n".join([*map(file_fingerprint, tables), *stage_sources])


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="a new folder, or that of a stopped run over the same data"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run(spark, args.data_dir, args.out_dir)
    results = StageResults(spark, args.out_dir)
    for name, _ in STAGES:
        print(
            f"{name}: {results.read(name).count():,} rows in {results.location(name)}"
        )


if __name__ == "__main__":
    main()
