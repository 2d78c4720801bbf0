"""SentencePiece encoding with seeded BPE-dropout, and decoding.

Whether a merge is skipped depends only on the seed, the document's id, the position and the piece.
Each seed therefore gives a different segmentation that is reproducible across clusters and retries.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest.llm import batches
from placeharvest.llm.merging import TOMBSTONE, Dropout, merge
from placeharvest.llm.piece_model import PieceModel


def encode_pieces(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    Each candidate merge is skipped with probability ``dropout``. With 0 the ids match
    SentencePiece, except that a literal "▁" is encoded as bytes, since it would otherwise
    decode to a space. A null or empty text has no tokens. Duplicate rows are encoded identically.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model_bc = batches.broadcast_model(docs.sparkSession, model)

    def encode_and_verify(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        ids = encode_batch(model_bc.value, texts.to_pylist(), keys.to_numpy(), dropout)
        return [
            ids,
            ids.value_lengths(),
            pc.equal(decode_batch(model_bc.value, ids), texts),
        ]

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return batches.add_computed_columns(
        docs, encode_and_verify, schema, F.xxhash64(F.lit(seed), "doc_id")
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, which is null if the list is null.

    Control tokens, nulls and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    model_bc = batches.broadcast_model(encoded.sparkSession, model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_batch(model_bc.value, ids)

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, model.size - 1)
    )
    return encoded.withColumn("text", decode(valid_ids))


def encode_batch(
    model: PieceModel, texts: list[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode each text, using its 64-bit key to seed the dropout."""
    batch = model.pre_tokenize(texts)
    lengths = np.diff(batch.text_offsets)
    positions = np.arange(len(batch.symbols)) - np.repeat(
        batch.text_offsets[:-1], lengths
    )
    symbol_keys = (np.repeat(keys, lengths) + positions * model.size).view(np.uint64)
    symbols = merge(model, batch.symbols, batch.offsets, Dropout(dropout, symbol_keys))

    widths = model.token_widths(batch) * (symbols != TOMBSTONE)
    ids = np.repeat(symbols, widths)
    unknown_chars = batch.codes[symbols == model.unknown].tobytes().decode("utf-32-le")
    ids[ids == model.unknown] = model.byte_ids[
        np.frombuffer(unknown_chars.encode(), np.uint8)
    ]
    n_tokens = batches.row_sums(widths, batch.text_offsets)
    return pa.ListArray.from_arrays(batches.sizes_to_offsets(n_tokens), ids)


def decode_batch(model: PieceModel, ids: pa.ListArray) -> pa.StringArray:
    token_bytes = pa.ListArray.from_arrays(
        ids.offsets, model.spellings.take(ids.values)
    )
    joined = pc.binary_join(token_bytes, b"").to_pylist()
    texts = [text.removeprefix(b" ").decode(errors="replace") for text in joined]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )
