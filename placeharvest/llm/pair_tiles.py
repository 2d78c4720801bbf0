"""Count pairs of frequency-ranked ids inside a task, without hashing.

The co-occurrence matrix is split into square tiles. Since small ids are the most frequent, most
pairs fall into a few dense tiles near the origin, which are counted by direct indexing. The
remaining pairs are sorted into a sparse coordinate (COO) list.
"""

from collections.abc import Iterator

import numpy as np

TILE_SIDE = 512

# A dense tile has at most this many cells per pair, and lies within this many tiles of the origin.
_MAX_CELLS_PER_PAIR = 8
_NEAR_TILES = 64

PairCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_pairs(
    left: np.ndarray, right: np.ndarray, tile_side: int = TILE_SIDE
) -> Iterator[PairCounts]:
    """Yield distinct (left, right) pairs with counts: one batch per dense tile, then the rest."""
    tile_rows = left // tile_side
    tile_cols = right // tile_side
    overflow_tile = _NEAR_TILES**2
    tiles = np.where(
        np.maximum(tile_rows, tile_cols) < _NEAR_TILES,
        tile_rows * _NEAR_TILES + tile_cols,
        overflow_tile,
    )
    is_dense = (
        np.bincount(tiles, minlength=overflow_tile + 1) * _MAX_CELLS_PER_PAIR
        >= tile_side * tile_side
    )
    is_dense[overflow_tile] = False
    for tile in np.flatnonzero(is_dense):
        pair_indices = np.flatnonzero(tiles == tile)
        row_offset, col_offset = (
            tile_side * coord for coord in divmod(tile, _NEAR_TILES)
        )
        counts = np.bincount(
            (left[pair_indices] - row_offset) * tile_side
            + right[pair_indices]
            - col_offset
        )
        cells = np.flatnonzero(counts)
        yield row_offset + cells // tile_side, col_offset + cells % tile_side, counts[
            cells
        ]
    is_sparse = ~is_dense[tiles]
    yield _count_sparse_pairs(left[is_sparse], right[is_sparse])


def _count_sparse_pairs(left: np.ndarray, right: np.ndarray) -> PairCounts:
    # Dictionary-encode the ids so that each pair fits in one integer, however large the ids are.
    (left_ids, rows), (right_ids, columns) = np.unique_inverse(left), np.unique_inverse(
        right
    )
    cells, counts = np.unique(rows * len(right_ids) + columns, return_counts=True)
    return left_ids[cells // len(right_ids)], right_ids[cells % len(right_ids)], counts
