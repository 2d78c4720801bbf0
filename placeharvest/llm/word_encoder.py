"""Encode text with a ``tokenizers`` file, caching token ids for each distinct word."""

import os
import re
import string
import struct
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,;:!?]*)")
# Covers every printable ASCII character and a few non-ASCII ones, in words and next to whitespace.
_PROBE_TEXT = "".join(
    f"a{c}b {c} The{c}\t{c}on?!\r\n" for c in f"{string.printable}É山́"
)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian uint32, readable with ``numpy.frombuffer(..., "<u4")``."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Produces the same ids as ``tokenizers``, without special tokens, truncation or padding.

    A tokenizer that ignores case and whitespace encodes words independently, so ids can be cached
    per word. A probe text checks for this; if the check fails, texts are encoded in full instead.
    ``path`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None) -> None:
        tokenizer_file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file.read_bytes())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        self.goes_by_words = self._by_words(pa.array([probe])) == [self._whole(probe)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, serialized with ``pack_ids``."""
        if self.goes_by_words:
            return self._by_words(texts)
        return [self._whole(text) for text in texts.to_pylist()]

    def _whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        get_cached = self._known.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            [get_cached(word) or self._new_word(word) for word in distinct_words],
            pa.binary(),
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _new_word(self, word: str) -> bytes:
        """Encode an uncached word. Plain words skip the costly normalization and pre-tokenization."""
        plain_match = _PLAIN_WORD.fullmatch(word)
        cache = self._known
        if not plain_match:
            ids = self._whole(word)
        elif (stem := plain_match[1].lower()) == word:
            ids = pack_ids([token.id for token in self._model.tokenize(word)])
        else:
            parts = filter(None, (stem, plain_match[2]))
            return b"".join([cache.get(part) or self._new_word(part) for part in parts])
        if len(cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            cache[word] = ids
        return ids
