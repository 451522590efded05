"""Per-user sums over each node's cells, optimized for duplicate and single-cell sets."""

from __future__ import annotations

import numpy as np


def deduplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and the inverse indices that reconstruct it."""
    if not matrix.size:
        return matrix[:1], np.zeros(len(matrix), np.intp)
    row_keys = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    _, first_indices, inverse = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse


class CellSets:
    """The distinct cell sets in a mask with one row per node and one column per cell.

    With multiple score bins, cells that belong to exactly the same sets are grouped first.

    Attributes:
        set_of: Set index of each node.
        wide: Masks of the non-singleton sets, whose sums can't simply be copied from one cell.
            These sets are ordered last.
    """

    def __init__(self, cell_masks: np.ndarray, n_bins: int) -> None:
        sets, set_indices = deduplicate_rows(cell_masks)
        if n_bins > 1:
            cell_groups, self._pool_of = deduplicate_rows(sets.T)
            sets = cell_groups.T
        is_wide = sets.sum(axis=1) != 1
        self.set_of = np.argsort(np.argsort(is_wide, kind="stable"))[set_indices]
        self._lone = sets[~is_wide].nonzero()[1]
        self.wide = sets[is_wide].astype(float)

    def sums(
        self, derivatives: np.ndarray, pair_cells: np.ndarray | None
    ) -> np.ndarray:
        """Sum both derivatives by set and user. Multiple score bins require ``pair_cells``."""
        (n_wide, n_groups), n_users = self.wide.shape, derivatives.shape[2]
        if pair_cells is not None:
            flat_indices = (
                (n_users * self._pool_of).take(pair_cells) + np.arange(n_users)
            ).ravel()
            group_sums = [
                np.bincount(flat_indices, values.ravel(), n_groups * n_users)
                for values in derivatives
            ]
            derivatives = np.stack(group_sums).reshape(2, n_groups, n_users)
        sums = np.empty((2, len(self._lone) + n_wide, n_users))
        sums[:, : len(self._lone)] = derivatives.take(self._lone, axis=1)
        np.matmul(self.wide, derivatives, out=sums[:, len(self._lone) :])
        return sums
