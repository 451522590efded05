"""Reduce side of a training pass: merge each node's histograms and find its best split."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextclick.arrow_steps import Columns, map_batches_low_overhead, transpose
from nextclick.models.settings import BoostingSettings
from nextclick.models.tallies import GRADIENT_SCALE, Histogram

_SPLIT_RESULT_FIELDS = {
    "model": "int",
    "node": "int",
    "first": "bigint",
    "second": "bigint",
    "wins": "double",
    "gain": "double",
    "cut": "int",
}
_SPLIT_RESULT_SCHEMA = ", ".join(map(" ".join, _SPLIT_RESULT_FIELDS.items()))


class SplitResult(NamedTuple):
    """A node's two histogram totals, and the gain and cut index of its best split.

    For AUC, ``wins`` counts concordant (clicked, unclicked) pairs, with ties counted as half.
    """

    first: int
    second: int
    best: tuple[float, int] | None
    wins: float | None


def find_splits(
    tallies: DataFrame, settings: Sequence[BoostingSettings], n_tasks: int
) -> dict[int, dict[int, SplitResult]]:
    """Reduce per-partition histograms to one result per model and node in a single shuffle.

    Ties in gain are broken in favour of the highest cut index.
    """
    partitioned_df = tallies.repartition(n_tasks, "model", "node")
    rows = map_batches_low_overhead(
        partitioned_df, partial(_compute_split_results, settings), _SPLIT_RESULT_SCHEMA
    ).collect()
    results: dict[int, dict[int, SplitResult]] = defaultdict(dict)
    for model, node, first, second, n_concordant, gain, cut in rows:
        results[model][node] = SplitResult(
            first, second, (gain / GRADIENT_SCALE, cut) if gain else None, n_concordant
        )
    return results


def _compute_split_results(
    settings: Sequence[BoostingSettings], batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge partial histograms and compute each node's split result.

    A task keeps one running histogram per node, regardless of the number of upstream partitions.
    """
    histograms: dict[int, dict[int, Histogram]] = defaultdict(dict)
    for batch in batches:
        for model, node, *scalar_fields, sums in zip(*batch.to_pydict().values()):
            hist = Histogram(
                *scalar_fields, np.frombuffer(sums, np.int64).reshape(-1, 2)
            )
            histograms[model][node] = hist.plus(histograms[model].get(node))
    rows = []
    for model, nodes in histograms.items():
        frontier = {
            node: hist for node, hist in nodes.items() if node >= 0 and len(hist.sums)
        }
        best_splits = (
            dict(
                zip(
                    frontier,
                    _find_best_splits(list(frontier.values()), settings[model]),
                )
            )
            if frontier
            else {}
        )
        for node, hist in nodes.items():
            n_concordant = _count_concordant_pairs(hist) if node < 0 else None
            rows.append(
                (
                    model,
                    node,
                    *hist[:2],
                    n_concordant,
                    *best_splits.get(node, (None, None)),
                )
            )
    yield transpose(rows, *_SPLIT_RESULT_FIELDS)


def _find_best_splits(
    tallies: Sequence[Histogram], settings: BoostingSettings
) -> Iterator[tuple[float | None, int]]:
    """Yield each node's best (gain, cut). The gain is None unless it exceeds ``min_split_gain``."""

    def leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return twice the optimal leaf's second-order loss reduction, with L1 and L2 penalties."""
        thresholded = np.maximum(
            np.abs(gradient) - float(settings.lambda_l1 * GRADIENT_SCALE), 0
        )
        return (
            thresholded
            * thresholded
            / np.maximum(hessian + float(settings.lambda_l2 * GRADIENT_SCALE), 1)
        )

    parent = np.array([hist[:2] for hist in tallies]).T[:, :, None]
    right = np.stack([hist.sums for hist in tallies]).transpose(2, 0, 1).copy()
    left = parent - right
    gains = (leaf_gain(*right) + leaf_gain(*left) - leaf_gain(*parent)) / 2
    gains[
        np.minimum(right[1], left[1]) < settings.min_leaf_curvature * GRADIENT_SCALE
    ] = -np.inf
    cuts = gains.shape[1] - 1 - gains[:, ::-1].argmax(axis=1)
    for gain, cut in zip(gains.max(axis=1).tolist(), cuts.tolist()):
        yield (gain if gain > settings.min_split_gain * GRADIENT_SCALE else None), cut


def _count_concordant_pairs(hist: Histogram) -> float:
    clicked, unclicked = hist.sums.T
    return float((clicked * (unclicked.cumsum() - unclicked / 2)).sum())
