"""Tests for the built-in queries and the pipeline, using the sample corpus plus edge-case rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from placeharvest import cluster
from placeharvest.llm import queries, sql
from placeharvest.llm.piece_model import DEFAULT_MODEL
from tests.llm import (
    test_chat_format,
    test_decontamination,
    test_exact_dedup,
    test_jaccard_join,
    test_packing,
    test_whitening,
)
from tests.llm.corpus import EDGE_CASE_ROWS, split_on_whitespace, table
from tests.llm.test_personal_data import RULES, find_seed_spans
from tests.support.frames import assert_rows, get_query_plan, rows

# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "1 2 3",
    "<s>▁😀",
    "CC BY; cc-by 4.0, mail a@b.example",
]


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample = pq.read_table(data_root / "sf0.001/documents.parquet")
    edge_cases = [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    edge_cases = pa.Table.from_pylist(edge_cases, sample.schema)
    pq.write_table(
        pa.concat_tables([sample, edge_cases]), corpus_dir / "documents.parquet"
    )
    (corpus_dir / "benchmark.parquet").symlink_to(
        data_root / "sf0.001/benchmark.parquet"
    )
    return corpus_dir


@pytest.fixture(scope="module")
def docs(data_dir):
    return rows(
        pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    )


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture
def no_python_in_plans(monkeypatch):
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert not re.search(
            "Python|Arrow|Pandas|ExistingRDD|Cartesian", get_query_plan(writer._df)
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, sql.EXACT_DUPLICATES),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["exact_copies", "benchmark_contamination"],
)
def test_query_matches_reference_sql(
    spark, data_dir, no_python_in_plans, query, statement
):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(statement))
    actual_df = cluster.stash(query(spark, data_dir))
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, rows(expected))


def test_personal_data_spans(spark, data_dir, docs, no_python_in_plans):
    actual = rows(cluster.stash(queries.personal_data_spans(spark, data_dir)))
    for (doc_id, text), (actual_id, *counts, digest, spans) in zip(
        sorted(docs), sorted(actual)
    ):
        seeds = [":".join(map(str, span)) for span in find_seed_spans(text)]
        assert counts == [
            sum(seed.startswith(kind) for seed in seeds) for kind in RULES
        ]
        assert (actual_id, digest) == (
            doc_id,
            hashlib.sha256(",".join(seeds).encode()).hexdigest(),
        )
        assert re.findall(rf"(?:{'|'.join(RULES)}):\d+:\d+", spans) == seeds
    assert len(actual) == len(docs)


def test_detects_sample_corpus_secrets_by_context(spark, data_root):
    docs = rows(
        pq.read_table(
            data_root / "sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    secrets = {
        (doc_id, f"identifier:{match.start(1)}:{match.end(1)}")
        for doc_id, text in docs
        for match in re.finditer(r'(?i)token\s*=\s*"(\w+)', text)
    }
    span_rows = rows(
        queries.personal_data_spans(spark, data_root / "sf0.01").select(
            "doc_id", "spans"
        )
    )
    actual = {
        (doc_id, span)
        for doc_id, spans in span_rows
        for span in re.findall(r"identifier:\d+:\d+", spans)
    }
    assert actual == secrets and secrets


def test_formatted_chats(spark, data_root):
    turns = rows(pq.read_table(data_root / "sf0.01/conversations.parquet"))
    n_chars = Counter()
    for conv_id, _, role, text in turns:
        n_escapes = len(re.findall(r"<\|(?:im_start|im_end|endoftext)\|>", text or ""))
        n_chars[conv_id] += (
            len(f"<|im_start|>{role}\n{text or ''}<|im_end|>\n") + n_escapes
        )
    expected = [
        (*row, n_chars[row[0]]) for row in test_chat_format.expected_digests(turns)
    ]
    assert_rows(queries.formatted_chats(spark, data_root / "sf0.01"), expected)


def test_document_languages(spark, data_dir):
    labels = dict(
        rows(pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "lang"]))
    )
    actual = rows(queries.document_languages(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in sorted(labels)
    ]
    assert {doc_id for doc_id, _, lang, _ in actual if lang == "und"} == {
        -1,
        -2,
        -3,
        -4,
    }
    is_correct = [
        lang == labels[doc_id]
        for doc_id, held_out, lang, _ in actual
        if held_out and labels[doc_id]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) and all(
        0 <= row[3] <= 1 for row in actual
    )


def test_token_counts(spark, data_dir, docs, library):
    sizes = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in docs
    ]
    assert_rows(
        queries.token_counts(spark, data_dir), [(*row, row[2] > 4096) for row in sizes]
    )


def test_sampled_encodings(spark, data_dir, docs, library):
    actual = rows(queries.sampled_encodings(spark, data_dir).where("round_trip"))
    assert {doc_id: library.decode(ids) for doc_id, ids, *_ in actual} == {
        doc_id: text or "" for doc_id, text in docs
    }


def test_language_model_scores(spark, data_dir, docs):
    tokens = {doc_id: [*split_on_whitespace(text), None] for doc_id, text in docs}
    counts = Counter(
        token
        for doc_id in tokens
        if assign_fold(doc_id, 7) != 2
        for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + len(counts) + 1
    actual = sorted(rows(queries.language_model_scores(spark, data_dir)))
    for doc_id, row in zip(sorted(tokens), actual, strict=True):
        frequencies = [counts[token] for token in tokens[doc_id]]
        unigram_log_prob = pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in frequencies), rel=1e-9
        )
        n_known = sum(c > 0 for c in frequencies)
        assert row[:6] == (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            len(frequencies),
            n_known,
            counts.total(),
            unigram_log_prob,
        )
    assert (
        sum(row[5] for row in actual if row[1])
        < sum(row[6] for row in actual if row[1])
        < 0
    )


def test_near_duplicates(spark, data_dir, docs):
    assert_rows(
        queries.near_duplicates(spark, data_dir),
        test_jaccard_join.brute_force(docs, 4, 0.85),
    )


def test_license_labels(spark, data_dir, docs):
    actual = {
        doc_id: values
        for doc_id, *values in rows(queries.license_labels(spark, data_dir))
    }
    assert actual[-1] == [0, 0, None, None, "", "", 0]
    assert actual[-6] == [10, 2, 0, 2, "cc-by", "cc-by,cc-by-4.0", 1]
    for doc_id, text in docs:
        mentions_mit = "under the mit license" in (text or "").lower()
        assert ("mit" in actual[doc_id][5].split(",")) == mentions_mit


def test_whitened_embeddings(spark, data_root, tmp_path):
    sample = pq.read_table(data_root / "sf0.001/embeddings.parquet")
    invalid = [None, [math.nan] * 64, [None] * 64, [math.inf] * 64]
    invalid = pa.Table.from_pylist(
        [{"vec_id": -1, "embedding": v} for v in invalid], sample.schema
    )
    valid = pa.concat_tables([sample, sample[:9]]).sort_by("vec_id")
    pq.write_table(pa.concat_tables([valid, invalid]), tmp_path / "embeddings.parquet")

    quantized = np.floor(np.array(valid["embedding"].to_pylist()) * 256).astype(int)
    distinct = np.unique(quantized, axis=0)
    variances, whitened = test_whitening.brute_force(distinct, quantized)
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    expected = sorted(
        (
            vec_id,
            k + 1,
            len(distinct),
            deviation,
            vector[k],
            variances[k] / variances.sum(),
            0,
        )
        for vec_id, deviation, vector in zip(
            valid["vec_id"].to_pylist(), deviations, whitened
        )
        for k in range(4)
    )
    result_df = queries.whitened_embeddings(spark, tmp_path)
    assert result_df.where("NOT wide_deviation <=> deviation").isEmpty()
    actual = sorted(rows(result_df.drop("wide_deviation")))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert np.array(actual)[:, 4:] == pytest.approx(np.array(expected)[:, 4:], abs=1e-8)

    pq.write_table(invalid, tmp_path / "embeddings.parquet")
    assert_rows(queries.whitened_embeddings(spark, tmp_path), [])


def test_packed_documents(spark, data_dir, docs):
    actual = rows(queries.packed_documents(spark, data_dir))
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in test_packing.expected_chunks(docs, 4096)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    n_sequences = test_packing.validate_and_count_sequences(
        [(*row[5:], row[3]) for row in actual], 4096
    )
    assert n_sequences == math.ceil(sum(row[3] for row in actual) / 4096)


def test_strongest_collocations_match_reference_sql(spark, data_root):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(conn.sql(sql.STRONGEST_COLLOCATIONS))
    actual_df = queries.strongest_collocations(spark, data_root / "sf0.01")
    assert actual_df.columns == expected.column_names and len(expected) > 100
    assert_rows(actual_df, rows(expected))


def test_pipeline_encodes_exactly_the_documents_passing_all_filters(
    spark, data_dir, docs, library
):
    def filter_docs(doc_ids):
        return [doc for doc in docs if doc[0] in doc_ids]

    source_df = queries.read_corpus_table(spark, data_dir)
    retained_ids = {
        row[0]
        for row in rows(
            corpus_pipeline.keep_known_languages(spark, source_df, data_dir)
        )
    }
    assert {
        doc_id for doc_id, text in docs if len(split_on_whitespace(text)) > 20
    } <= retained_ids and -4 not in retained_ids
    retained_ids = {
        row[0]
        for row in test_exact_dedup.brute_force(filter_docs(retained_ids))
        if row[3]
    }
    retained_ids = {
        row[2]
        for row in test_jaccard_join.brute_force(filter_docs(retained_ids), 5, 0.8)
    }
    benchmark_rows = rows(pq.read_table(data_dir / "benchmark.parquet"))
    retained_ids = {
        row[0]
        for row in test_decontamination.brute_force(
            filter_docs(retained_ids), benchmark_rows
        )
        if not row[4]
    }
    encoded = rows(corpus_pipeline.run(spark, data_dir))
    assert sorted(
        (doc_id, library.decode(ids)) for doc_id, ids, *_ in encoded
    ) == sorted(filter_docs(retained_ids))


def test_stages_process_long_texts_without_truncation(spark, data_dir, docs):
    words = [word for _, text in docs for word in re.findall("[a-z]+", text or "")]
    rng = random.Random(1)
    benchmark_text = pq.read_table(data_dir / "benchmark.parquet")["text"][0]
    long_text, other_text = (" ".join(rng.choices(words, k=100_000)) for _ in range(2))
    texts = [
        long_text,
        long_text.replace(" ", "\n"),
        f"{long_text} more",
        f"{other_text} {benchmark_text}",
    ]
    labelled_rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    labelled_rows.append((4, f"{other_text[:99_999]} {'qxzj' * 99_999}", None))
    df, ids_by_stage = (
        table(spark, labelled_rows, "doc_id bigint, text string, lang string"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        df = cluster.stash(stage(spark, df, data_dir))
        ids_by_stage.append(sorted(doc_id for (doc_id,) in rows(df.select("doc_id"))))
    assert (
        ids_by_stage == [[0, 1, 2, 3], [0, 2, 3], [0, 3], [0], [0]]
        and df.first().round_trip
    )


@pytest.mark.parametrize(
    "given, n_kept", [(EDGE_CASE_ROWS, [5, 6, 9, 9, 9]), ([], [0] * 5)]
)
def test_stages_handle_edge_cases_extra_columns_and_empty_input(
    spark, data_dir, given, n_kept
):
    labelled_rows = [(*row, "en" if i % 2 else None) for i, row in enumerate(given)]
    input_df = table(spark, labelled_rows, "doc_id bigint, text string, lang string")
    results = [
        cluster.stash(stage(spark, input_df, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == n_kept
    assert all(result.columns == input_df.columns for result in results[:-1])
