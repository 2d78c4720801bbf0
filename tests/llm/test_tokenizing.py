import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from placeharvest import cluster
from placeharvest.llm import merging
from placeharvest.llm.piece_encoding import (
    decode_batch,
    decode_pieces,
    encode_batch,
    encode_pieces,
)
from placeharvest.llm.piece_model import DEFAULT_MODEL, load_piece_model
from placeharvest.llm.token_counts import count_batch, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tests.support.frames import assert_rows, rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a",
    "<s></s><unk><0x41>",
    " " * 777 + "a",
    "=" * 5000,
    "ab" * 150,
    "\x00😀漢",
]
texts = st.lists(
    st.text() | st.text(" aeinst=-.\n\té▁", max_size=400), min_size=1, max_size=8
)


@pytest.fixture(scope="module")
def pieces():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    long_texts = [
        generate_text(rng, 200_000),
        generate_text(rng, 20_000).replace(" ", ""),
    ]
    return [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *long_texts,
                *(generate_text(rng, 60) for _ in range(20)),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]


def encode(pieces, batch, dropout):
    return encode_batch(pieces, batch, np.arange(len(batch)) << 40, dropout)


@settings(deadline=None)
@given(batch=texts)
@example(batch=EDGE_CASE_TEXTS)
def test_token_counts_match_sentencepiece(pieces, library, batch):
    assert count_batch(pieces, batch).tolist() == [
        len(ids) for ids in library.encode(batch)
    ]


@settings(deadline=None)
@given(batch=texts)
@example(batch=EDGE_CASE_TEXTS)
def test_token_ids_match_sentencepiece_without_dropout(pieces, library, batch):
    batch = [text.replace("▁", " ") for text in batch]
    assert encode(pieces, batch, 0).to_pylist() == library.encode(batch)


def test_encoding_matches_sentencepiece_for_entire_vocabulary(pieces, library):
    batch = [
        library.id_to_piece(piece_id).replace("▁", " ") * 2
        for piece_id in range(pieces.size)
    ]
    assert encode(pieces, batch, 0).to_pylist() == library.encode(batch)


@settings(deadline=None)
@given(batch=texts, dropout=st.sampled_from([0, 0.1, 0.5, 1]))
def test_every_segmentation_decodes_to_original_text(pieces, library, batch, dropout):
    ids = encode(pieces, batch, dropout)
    assert decode_batch(pieces, ids).to_pylist() == batch
    assert [library.decode(row) for row in ids.to_pylist()] == batch


def test_lockstep_and_heap_merging_skip_same_merges(pieces, monkeypatch):
    batch = [generate_text(random.Random(2), 500), *EDGE_CASE_TEXTS]
    lockstep_ids = encode(pieces, batch, 0.3)
    monkeypatch.setattr(merging, "_LONGEST_IN_STEP", 0)
    assert encode(pieces, batch, 0.3) == lockstep_ids


def test_dropout_matches_reference_bpe(pieces, library):
    def is_skipped(key, position, piece_id):
        hash_value = key + position * library.get_piece_size() + piece_id
        for shift, factor in [
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ]:
            hash_value = (hash_value ^ hash_value >> shift) * factor % 2**64
        return hash_value / 2**64 < 0.1

    def encode_reference(key, text):
        symbols = list(enumerate(f" {text}".replace(" ", "▁")))
        while candidates := [
            (-library.get_score(piece_id), i)
            for i, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := library.piece_to_id(left + right))
            and not is_skipped(key, position, piece_id)
        ]:
            i = min(candidates)[1]
            symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
        return [library.piece_to_id(symbol) for _, symbol in symbols]

    rng = random.Random(5)
    batch = [
        "ab" * 150,
        *(generate_text(rng, 12, "the ing tion é . s") for _ in range(30)),
    ]
    expected = [encode_reference(i << 40, text) for i, text in enumerate(batch)]
    assert encode(pieces, batch, 0.1).to_pylist() == expected != library.encode(batch)


def test_token_count_increases_with_dropout_up_to_one_per_character(pieces):
    text = generate_text(random.Random(3), 500)
    lengths = [len(encode(pieces, [text], dropout)[0]) for dropout in (0, 0.1, 0.5, 1)]
    assert lengths == sorted(set(lengths)) and lengths[-1] == len(text) + 1


def test_counts_tokens_per_row(spark, pieces, library, docs):
    counts_df = count_tokens(table(spark, docs), pieces).select("doc_id", "n_tokens")
    assert_rows(
        counts_df, [(doc_id, len(library.encode(text or ""))) for doc_id, text in docs]
    )


def test_dataframe_encode_decode_round_trip(spark, pieces, docs):
    decoded_df = decode_pieces(
        encode_pieces(table(spark, docs), pieces).drop("text"), pieces
    )
    actual_df = decoded_df.selectExpr(
        "doc_id", "text", "round_trip AND n_tokens = size(token_ids)"
    )
    assert_rows(actual_df, [(doc_id, text or "", True) for doc_id, text in docs])


def test_segmentations_depend_on_seed_and_id_but_not_on_partitioning(spark, pieces):
    duplicates_df = table(
        spark, [(doc_id, generate_text(random.Random(4), 80)) for doc_id in range(10)]
    )

    def collect_segmentations(df, seed):
        encoded_df = encode_pieces(df, pieces, seed=seed).select("token_ids")
        return {tuple(ids) for (ids,) in rows(encoded_df)}

    baseline = collect_segmentations(duplicates_df, 1)
    assert baseline == collect_segmentations(duplicates_df.repartition(3), 1)
    assert len(baseline | collect_segmentations(duplicates_df, 2)) == 20


def test_decode_handles_null_empty_and_invalid_token_ids(spark, pieces, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    input_rows = [
        (None,),
        ([],),
        ([1, word_id, None, -5, 10**6, 2],),
        ([word_id, invalid_byte_id],),
    ]
    decoded_df = decode_pieces(
        cluster.local_table(spark, input_rows, "token_ids array<int>"), pieces
    )
    assert_rows(decoded_df.select("text"), [(None,), ("",), ("word",), ("word�",)])


def test_empty_input_returns_no_rows(spark, pieces):
    assert_rows(count_tokens(table(spark, []), pieces), [])
    assert_rows(encode_pieces(table(spark, []), pieces), [])
