"""Sparse sums over user groups (spans). Cost scales with total membership, not group count."""

from __future__ import annotations

import numpy as np

# Number of rows gathered per batch, sized to fit in the CPU cache.
_GATHER_BATCH_ROWS = 1024


def select_sum_dtype(user_values: np.ndarray) -> type:
    """Return int32 if no partial sum over users (the last axis) can overflow it, otherwise int64."""
    return (
        np.int32
        if np.abs(user_values).sum(axis=-1).max(initial=0) < 2**31
        else np.int64
    )


class SpanIndex:
    """Index of the users in each span, built from a mask of shape ``(n_spans, n_users)``.

    Attributes:
        lists: One matrix of user indices per batch of similarly sized spans, with a column per
            span. Shorter columns are padded with the sentinel index ``n_users``.
    """

    def __init__(self, mask: np.ndarray) -> None:
        (n_spans, n_users), flat_indices = mask.shape, np.flatnonzero(mask)
        span_offsets = np.searchsorted(flat_indices, n_users * np.arange(n_spans))
        counts = np.diff(span_offsets, append=len(flat_indices))
        order = np.argsort(-counts)
        self._ranks = np.argsort(order)
        lengths = counts[order][: np.count_nonzero(counts)].tolist()

        batches = []
        starts = np.zeros(n_spans, np.intp)
        strides = np.zeros(n_spans, np.intp)
        rank = size = 0
        while rank < len(lengths):
            width = min(
                max(_GATHER_BATCH_ROWS // lengths[rank], 1), len(lengths) - rank
            )
            spans = order[rank : rank + width]
            starts[spans], strides[spans] = np.arange(size, size + width), width
            batches.append((size, lengths[rank] * width, width))
            rank, size = rank + width, size + lengths[rank] * width

        user_indices = np.full(size, n_users)
        positions = np.arange(len(flat_indices)) * strides.repeat(counts)
        positions += (starts - span_offsets * strides).repeat(counts)
        user_indices[positions] = flat_indices - (n_users * np.arange(n_spans)).repeat(
            counts
        )
        self.lists = [
            user_indices[start : start + n].reshape(-1, width)
            for start, n, width in batches
        ]

    def sums(self, user_values: np.ndarray) -> np.ndarray:
        """For each span, sum each row of ``user_values`` over its users, preserving the dtype."""
        padded = np.empty(
            (user_values.shape[1] + 1, len(user_values)), user_values.dtype
        )
        padded[:-1], padded[-1] = user_values.T, 0
        sums = np.zeros((len(self._ranks), len(user_values)), user_values.dtype)
        rank = 0
        for user_indices in self.lists:
            batch_sums = sums[rank : rank + user_indices.shape[1]]
            np.add.reduce(
                padded.take(user_indices, axis=0, mode="clip"),
                dtype=batch_sums.dtype,
                out=batch_sums,
            )
            rank += len(batch_sums)
        return sums.take(self._ranks, axis=0)
