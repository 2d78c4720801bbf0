"""Lookup arrays and pre-tokenization for a SentencePiece BPE vocabulary."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from placeharvest.llm import batches

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_RANK = 1 << 30

_N_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class PreTokens:
    """A batch of texts as a ragged array: one symbol per character, split where no merge can cross.

    ``offsets`` and ``text_offsets`` hold the pre-token and text boundaries within ``symbols``.
    """

    codes: np.ndarray
    symbols: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray


class PieceModel:
    """Vocabulary of a BPE model with byte fallback and identity normalisation.

    ``ranks`` holds each piece's merge priority; its last entry is a sentinel for id -1 (no piece).
    """

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        vocab = _get_normal_pieces(processor)

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(self.size)]
        )
        self.ranks = np.append(np.unique(-scores, return_inverse=True)[1], NO_RANK)
        self.merges = {
            vocab[piece[:split]] * self.size + vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(list(self.merges))
        self._merged = np.array([*self.merges.values(), -1])

        self._symbols = np.full(_N_CODE_POINTS, self.unknown, np.int32)
        characters = [piece for piece in vocab if len(piece) == 1]
        self._symbols[[ord(c) for c in characters]] = [vocab[c] for c in characters]

        # Matrix of character pairs adjacent in some piece. Row 0 is for characters in no such pair.
        bigrams = np.array(
            [[vocab[a], vocab[b]] for piece in vocab for a, b in pairwise(piece)]
        )
        mergeable_ids = np.unique(bigrams)
        self._rows = np.zeros(self.size, np.intp)
        self._rows[mergeable_ids] = np.arange(1, len(mergeable_ids) + 1)
        self._may_join = np.zeros((len(mergeable_ids) + 1,) * 2, bool)
        self._may_join[*self._rows[bigrams].T] = True

        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size)]
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of symbols, or -1 if there is none."""
        return self._merged[self._pairs.get_indexer(left * self.size + right)]

    def pre_tokenize(self, texts: list[str]) -> PreTokens:
        """Split texts into pre-tokens, prefixing non-empty texts with a space like SentencePiece."""
        code_points, text_offsets = batches.to_code_points(
            [text and f" {text}" for text in texts]
        )
        symbols = self._symbols[code_points]
        rows = self._rows[symbols]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[rows[:-1], rows[1:]]
        is_boundary[text_offsets] = True
        return PreTokens(
            code_points, symbols, np.flatnonzero(is_boundary), text_offsets
        )

    def token_widths(self, batch: PreTokens) -> np.ndarray:
        """Return each symbol's token count: one, or one per UTF-8 byte if it is out of vocabulary."""
        widths = np.ones(len(batch.symbols), np.int8)
        unknown = np.flatnonzero(batch.symbols == self.unknown)
        widths[unknown] += np.digitize(batch.codes[unknown], [0x80, 0x800, 0x10000])
        return widths


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the calling process needs the file; tasks receive the model as a broadcast variable.
    """
    return _load_model(
        os.fspath(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@lru_cache(maxsize=4)
def _load_model(path: str) -> PieceModel:
    processor = SentencePieceProcessor(model_file=path)
    # BPE scores are negated ranks, whereas unigram scores are log-probabilities.
    is_bpe = all(
        processor.get_score(piece_id).is_integer()
        for piece_id in range(processor.get_piece_size())
    )
    preserves_text = processor.normalize(" A  ﬁ\n") == "  A  ﬁ\n".replace(
        " ", SPACE_MARK
    )
    if not (
        is_bpe and preserves_text and processor.is_byte(processor.piece_to_id("<0x00>"))
    ):
        raise ValueError(
            f"{path} is no BPE model with byte fallback and identity normalisation"
        )
    return PieceModel(processor)


def _get_normal_pieces(processor: SentencePieceProcessor) -> dict[str, int]:
    special_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_byte,
        processor.is_unused,
    )
    return {
        processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(processor.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
