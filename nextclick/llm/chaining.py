"""Collinear chaining of the seed matches between two texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np

# A run of consecutive matches: (start in the text, start in the source, length).
Run = tuple[int, int, int]

_NO_RUN = (float("-inf"), -1)


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries."""

    def __init__(self, size: int) -> None:
        self._tree = [_NO_RUN] * (size + 1)

    def raise_to(self, index: int, value: tuple[float, int]) -> None:
        """Set ``index`` to the maximum of its current value and ``value``."""
        index += 1
        while index < len(self._tree) and self._tree[index] < value:
            self._tree[index] = value
            index += index & -index

    def before(self, index: int) -> tuple[float, int]:
        """Return the maximum value in the range ``[0, index)``."""
        best = _NO_RUN
        while index:
            best = max(best, self._tree[index])
            index -= index & -index
        return best


def find_best_chains(runs: Iterable[Run], reward: int) -> Iterator[list[Run]]:
    """Partition runs into chains that increase in both positions, highest score first.

    A chain scores ``reward`` per match, with a gap penalty of 1 per position skipped in either
    text. The penalty separates into one term per run, so the best predecessor is a prefix maximum
    over the runs that have already ended.
    """
    runs = sorted(runs)
    source_ends = sorted({source_start + n for _, source_start, n in runs})
    ended_runs = MaxFenwickTree(len(source_ends))
    active_runs = []
    scores, predecessors = [], []
    for run_idx, (text_start, source_start, n) in enumerate(runs):
        while active_runs and active_runs[0][0] <= text_start:
            text_end, source_end, ended_idx = heappop(active_runs)
            adjusted_score = scores[ended_idx] + text_end + source_end
            ended_runs.raise_to(
                bisect_left(source_ends, source_end), (adjusted_score, ended_idx)
            )
        adjusted_score, predecessor = ended_runs.before(
            bisect_right(source_ends, source_start)
        )
        prefix_score = adjusted_score - text_start - source_start
        scores.append(reward * n + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score >= 0 else -1)
        heappush(active_runs, (text_start + n, source_start + n, run_idx))

    visited = {-1}
    for run_idx in sorted(range(len(runs)), key=scores.__getitem__, reverse=True):
        chain = []
        while run_idx not in visited:
            visited.add(run_idx)
            chain.append(runs[run_idx])
            run_idx = predecessors[run_idx]
        if chain:
            yield chain[::-1]


def find_gap_bounded_chains(
    runs: list[Run], seed_words: int, max_gap: int
) -> Iterator[list[Run]]:
    """Yield the best chains of word runs, split at gaps longer than ``max_gap`` in either text.

    Runs are chained by their seed positions, so adjacent runs may overlap by a few words.
    """
    if len(runs) == 1:
        yield runs
        return
    seeds = [
        (text_pos, source_pos, n - seed_words + 1) for text_pos, source_pos, n in runs
    ]
    for seed_chain in find_best_chains(seeds, reward=2 * max_gap):
        chain = [
            (text_pos, source_pos, n + seed_words - 1)
            for text_pos, source_pos, n in seed_chain
        ]
        start = 0
        for end, (prev, run) in enumerate(pairwise(chain), 1):
            if max(run[0] - prev[0], run[1] - prev[1]) - prev[2] > max_gap:
                yield chain[start:end]
                start = end
        yield chain[start:]


def group_nearby_runs(
    runs: np.ndarray, text_ids: np.ndarray, max_gap: int, min_words: int
) -> Iterator[tuple[int, list[Run]]]:
    """Partition the runs of many texts into independently chainable groups, each with its text id.

    Runs that overlap on a diagonal are merged. Groups with fewer than ``min_words`` are dropped.
    """
    text_pos, source_pos, n_words = runs.T
    order, ends, is_first = _find_interval_islands(
        text_pos - source_pos, text_pos, text_pos + n_words
    )
    text_pos, source_pos, text_ids = (
        values[order[is_first]] for values in (text_pos, source_pos, text_ids)
    )
    n_words = ends[np.roll(is_first, -1)] - text_pos
    groups = text_ids.copy()
    for starts in (source_pos, text_pos):
        order, _, is_first = _find_interval_islands(
            groups, starts, starts + n_words + max_gap
        )
        groups[order] = np.cumsum(is_first)
    order = order[np.bincount(groups, n_words)[groups[order]] >= min_words]
    rows = np.column_stack([groups, text_ids, text_pos, source_pos, n_words])[
        order
    ].tolist()
    for (_, text_id), group_rows in groupby(rows, itemgetter(0, 1)):
        yield text_id, [tuple(row[2:]) for row in group_rows]


def _find_interval_islands(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the intervals' (key, start) sort order, sorted ends and a mask of island starts."""
    order = np.lexsort((starts, keys))
    ends = ends[np.lexsort((ends, keys))]
    keys = keys[order]
    starts = starts[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > ends[:-1])
    return order, ends, is_first
