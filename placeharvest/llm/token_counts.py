"""Count tokens with rank-synchronous BPE merging, without building per-text token lists."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placeharvest.llm import batches
from placeharvest.llm.merging import TOMBSTONE, merge
from placeharvest.llm.piece_model import SPACE_MARK, PieceModel, PreTokens

# Larger chunks have a higher share of duplicate pre-tokens, which are merged only once.
_CHUNK_BYTES = 1 << 20


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count excluding BOS and EOS tokens.

    Null or empty texts have zero tokens. Strings such as ``<s>`` are treated as ordinary text.
    """
    model_broadcast = batches.broadcast_model(docs.sparkSession, model)

    def compute(texts: pa.Array) -> list[np.ndarray]:
        return [count_batch(model_broadcast.value, texts.to_pylist())]

    return batches.add_computed_columns(
        docs, compute, "n_tokens bigint", chunk_bytes=_CHUNK_BYTES
    )


def count_batch(model: PieceModel, texts: list[str]) -> np.ndarray:
    # SentencePiece doesn't distinguish its whitespace marker from a literal space.
    batch = model.pre_tokenize([text.replace(SPACE_MARK, " ") for text in texts])
    symbols, offsets, inverse_indices = _distinct(batch)
    token_counts = batches.row_sums(
        merge(model, symbols, offsets) != TOMBSTONE, offsets
    )
    first_pre_tokens = np.searchsorted(batch.offsets, batch.text_offsets)
    extra_byte_tokens = batches.row_sums(
        model.token_widths(batch) - 1, batch.text_offsets
    )
    return (
        batches.row_sums(token_counts[inverse_indices], first_pre_tokens)
        + extra_byte_tokens
    )


def _distinct(batch: PreTokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate pre-tokens and return their symbols, offsets and inverse indices."""
    itemsize = batch.symbols.itemsize
    buffers = [
        None,
        pa.py_buffer(batch.offsets * itemsize),
        pa.py_buffer(batch.symbols),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(batch.offsets) - 1, buffers)
    encoded = packed.dictionary_encode()
    _, offsets, symbols = encoded.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1) // itemsize
    symbols = np.frombuffer(symbols, batch.symbols.dtype, offsets[-1])
    return symbols, offsets, encoded.indices.to_numpy()
