"""Vectorized byte-pair encoding (BPE) merges over a batch of pre-tokens.

Each pre-token has a priority queue of the adjacent pairs that form a piece, ordered by rank and
then by position. All queues share one flat array, and each step pops the best candidate from every
queue, so a batch needs only about as many steps as its longest pre-token has symbols.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from placeharvest.llm import batches
from placeharvest.llm.piece_model import NO_RANK, PieceModel

TOMBSTONE = -1

_NO_ENTRY = NO_RANK << 32
_POSITION_MASK = (1 << 32) - 1
_STEP_SYMBOLS = 1 << 17
# Vectorized merging is quadratic in pre-token length, so longer ones use an equivalent heap merge.
_LONGEST_IN_STEP = 200


@dataclass(frozen=True)
class Dropout:
    """Skips merges with probability ``rate``, by hashing the piece id and its first symbol's key."""

    rate: float
    keys: np.ndarray

    def skips(self, keys, pieces):
        return batches.mix64(keys + pieces) >> 11 < int(self.rate * (1 << 53))

    def __getitem__(self, positions) -> "Dropout":
        return Dropout(self.rate, self.keys[positions])


def merge(
    model: PieceModel,
    symbols: np.ndarray,
    offsets: np.ndarray,
    dropout: Dropout | None = None,
) -> np.ndarray:
    """Apply BPE merges to each pre-token until no candidates remain.

    In the result, each piece is at the position of its first symbol, and its other positions hold
    ``TOMBSTONE``. A merge skipped by ``dropout`` is removed from the queue without being applied.
    """
    merged = np.empty_like(symbols)
    lengths = np.diff(offsets)
    for chunk in batches.slice_by_size(lengths, _STEP_SYMBOLS):
        span = slice(offsets[chunk.start], offsets[chunk.stop])
        chunk_offsets = offsets[chunk.start : chunk.stop + 1] - span.start
        merged[span] = _merge_vectorized(
            model, symbols[span], chunk_offsets, dropout and dropout[span]
        )
    for i in np.flatnonzero(lengths > _LONGEST_IN_STEP):
        span = slice(offsets[i], offsets[i + 1])
        merged[span] = _merge_by_heap(
            model, symbols[span].tolist(), dropout and dropout[span]
        )
    return merged


def _merge_vectorized(
    model: PieceModel, symbols: np.ndarray, offsets: np.ndarray, dropout: Dropout | None
) -> np.ndarray:
    # Link both ends of every pre-token to a sentinel symbol that never merges.
    sentinel = len(symbols)
    symbols = np.append(symbols, model.unknown).astype(np.int64)
    prev_idx = np.arange(-1, sentinel)
    next_idx = np.arange(1, sentinel + 2)
    prev_idx[offsets], next_idx[offsets - 1] = sentinel, sentinel
    candidates = np.empty_like(symbols)
    queue = np.empty_like(symbols)

    def enqueue(left: np.ndarray) -> None:
        candidates[left] = pieces = model.merged(symbols[left], symbols[next_idx[left]])
        queue[left] = model.ranks[pieces] << 32 | left

    enqueue(np.arange(sentinel + 1))
    spans = np.column_stack([offsets[:-1], offsets[1:]])[
        np.diff(offsets) <= _LONGEST_IN_STEP
    ]
    while len(spans):
        best_entries = np.minimum.reduceat(queue, spans.ravel())[::2]
        active = np.flatnonzero(best_entries < _NO_ENTRY)
        spans, left = spans.take(active, axis=0), best_entries[active] & _POSITION_MASK
        if dropout:
            queue[left] = _NO_ENTRY
            left = left[
                ~dropout.skips(dropout.keys[left], candidates[left].view(np.uint64))
            ]
        right = next_idx[left]
        symbols[left], symbols[right], queue[right] = (
            candidates[left],
            TOMBSTONE,
            _NO_ENTRY,
        )
        next_idx[left] = successors = next_idx[right]
        prev_idx[successors] = left
        enqueue(np.concatenate([left, prev_idx[left]]))
    return symbols[:sentinel]


def _merge_by_heap(
    model: PieceModel, symbols: list[int], dropout: Dropout | None
) -> list[int]:
    sentinel = len(symbols)
    symbols = [*symbols, model.unknown]
    prev_idx = [sentinel, *range(sentinel)]
    next_idx = [*range(1, sentinel + 1), sentinel]
    queue = []

    def get_candidate(left: int) -> int | None:
        return model.merges.get(symbols[left] * model.size + symbols[next_idx[left]])

    def enqueue(left: int) -> None:
        if (piece := get_candidate(left)) is not None:
            heapq.heappush(queue, (model.ranks.item(piece), left, piece))

    for position in range(sentinel):
        enqueue(position)
    while queue:
        _, left, piece = heapq.heappop(queue)
        if get_candidate(left) != piece or (
            dropout and dropout.skips(dropout.keys.item(left), piece)
        ):
            continue
        right = next_idx[left]
        symbols[left], symbols[right] = piece, TOMBSTONE
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        enqueue(left)
        enqueue(prev_idx[left])
    return symbols[:sentinel]
