"""Partition a sparse matrix into dense tiles so that multiplication skips most of its zeros."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FULL_SLICE = slice(None)

# Rows per tile. Tiles get more rows when there are too few users to justify a separate matmul.
_TILE_ROWS = 8
_MIN_TILE_CELLS = 8000

# Gathering a tile's users is only worthwhile if they are less than this fraction of all users.
_SPARSITY_THRESHOLD = 0.5


class Tile(NamedTuple):
    """A group of ``rows`` and all ``users`` with a nonzero entry in any of them."""

    rows: np.ndarray | slice
    users: np.ndarray | slice


class Band(NamedTuple):
    """Dense ``values`` for a group of ``rows``, restricted to their nonzero ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def bands(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> list[Band]:
    """Build dense bands from COO entries, summing duplicates and grouping rows by entry count."""
    shape = rows.max(initial=-1) + 1, columns.max(initial=-1) + 1
    matrix = np.zeros(shape, np.float32)
    np.add.at(matrix.ravel(), rows * shape[1] + columns, values.astype(np.float32))
    is_nonzero = matrix != 0
    counts = np.bincount(rows)
    result = []
    sorted_rows = np.argsort(-counts)[: np.count_nonzero(counts)]
    for start in range(0, len(sorted_rows), _TILE_ROWS):
        band_rows = sorted_rows[start : start + _TILE_ROWS]
        (band_columns,) = is_nonzero[band_rows].any(axis=0).nonzero()
        result.append(
            Band(band_rows, band_columns, matrix[band_rows].take(band_columns, axis=1))
        )
    return result


def partition_into_tiles(mask: np.ndarray) -> list[Tile]:
    """Partition a mask with one column per user into tiles that cover each nonzero entry once.

    The first tile spans all users.
    """
    n_users = mask.shape[1]
    counts = mask.sum(axis=1, dtype=np.int32)
    sorted_rows = np.argsort(-counts)[: np.count_nonzero(counts)]
    height = max(_TILE_ROWS, _MIN_TILE_CELLS // n_users)
    dense_rows, sparse_tiles = [sorted_rows[:0]], []
    for start in range(0, len(sorted_rows), height):
        rows = sorted_rows[start : start + height]
        (users,) = mask[rows].any(axis=0).nonzero()
        if len(users) < _SPARSITY_THRESHOLD * n_users:
            sparse_tiles.append(Tile(rows, users))
        else:
            dense_rows.append(rows)
    return [Tile(np.concatenate(dense_rows), FULL_SLICE), *sparse_tiles]
