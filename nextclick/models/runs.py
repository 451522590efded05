"""Training state of one boosted model: builds histogram requests and applies their results."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import count, islice
from typing import Any

import numpy as np

from nextclick.models.splits import SplitResult
from nextclick.models.tallies import (
    LOG_ODDS_SCALE,
    GRADIENT_SCALE,
    WATCHED,
    Leaves,
    HistogramRequest,
    TrainingSpec,
    build_path_matrix,
)
from nextclick.models.trees import Tree

# Maximum number of trees started or finalized per model in one pass.
_MAX_GROWTH_RATE = 8


class BoostingRun:
    """A model's completed and in-progress trees and its learning curves. Uses only aggregates.

    Attributes:
        role: The training spec, which determines the users the model trains on.
        prior: A tree without learned splits, whose leaves hold the initial log odds.
        trees: The completed trees, one per round.
        curves: The AUC or multiclass loss after each round, for each tracked curve. The validation
            curve (``WATCHED``), if tracked, drives early stopping.
        max_rounds: Maximum number of rounds; 0 if training or validation data is insufficient.
    """

    def __init__(
        self,
        spec: TrainingSpec,
        log_odds: Sequence[float],
        product_splits: Sequence[int],
        curves: Sequence[int],
        max_rounds: int,
    ) -> None:
        self.role = spec
        self.max_rounds = max_rounds
        self._candidate_cuts = product_splits
        self._branch_cuts = branch_splits = product_splits if spec.multiclass else []
        self._width = spec.settings.max_depth + len(branch_splits).bit_length()
        self.prior = Tree.planted(0, branch_splits)
        self.prior.values = [
            round(log_odds[branch] * LOG_ODDS_SCALE) for _, branch, _ in self.prior.buds
        ]
        self.trees: list[Tree] = []
        self.curves: dict[int, list[float]] = {curve_id: [] for curve_id in curves}
        self._growing: list[Tree] = []
        self._finishing: list[Tree] = []
        self._recent = [self._leaves(self.prior)]

    @property
    def best_round(self) -> int | None:
        """The earliest round with the best validation metric so far."""
        if not (curve := self.curves.get(WATCHED)):
            return None
        return 1 + curve.index(min(curve) if self.role.multiclass else max(curve))

    @property
    def safe_round(self) -> int:
        """The latest round tied for the best metric, since a refit model may converge more slowly."""
        if (best_round := self.best_round) is None:
            return 1
        curve = self.curves[WATCHED]
        return len(curve) - curve[::-1].index(curve[best_round - 1])

    def request(
        self, model_index: int, target_rounds: float = math.inf
    ) -> HistogramRequest | None:
        """Build the histogram request for the next pass, or return None if no work is pending."""
        settings = self.role.settings
        n_rounds = len(self.trees)
        pending_curves = tuple(
            curve_id for curve_id, curve in self.curves.items() if len(curve) < n_rounds
        )
        n_remaining = max(min(self.max_rounds, target_rounds) - n_rounds, 0)
        if not pending_curves and (not n_remaining or self._has_stalled()):
            return None

        growth_rate = self._pace()
        n_started = n_rounds + len(self._growing)
        end_index = min(
            n_started + growth_rate, n_rounds + settings.trees_at_once, self.max_rounds
        )
        self._growing += [
            Tree.planted(i, self._branch_cuts) for i in range(n_started, end_index)
        ]
        paths, sampling_ids = [], []
        for tree in self._growing:
            tree_paths = tree.paths() if tree.buds else []
            paths += [tree_paths[node] for node, _, _ in tree.buds]
            sampling_ids += [
                tree.number * len(tree.sizes) + branch for _, branch, _ in tree.buds
            ]
        active_nodes = build_path_matrix(paths, self._width), np.array(sampling_ids)
        self._finishing = [tree for tree in self._growing if tree.is_grown][
            : min(growth_rate, n_remaining)
        ]
        leaf_paths = build_path_matrix(
            sum(map(Tree.leaf_paths, self._finishing), []), self._width
        )
        return HistogramRequest(
            model_index,
            self.role,
            self.recent(),
            n_rounds,
            *active_nodes,
            leaf_paths,
            pending_curves,
        )

    def advance(self, split_results: Mapping[int, SplitResult]) -> None:
        """Update the curves and trees with the results of the last :meth:`request`.

        Trees are finalized until one changes the log odds, which invalidates later gradient sums.
        """
        for curve_id in self.curves.keys() & split_results.keys():
            first_sum, second_sum, _, n_concordant = split_results[curve_id]
            metric = (
                first_sum / GRADIENT_SCALE / second_sum
                if self.role.multiclass
                else n_concordant / (first_sum * second_sum)
            )
            self.curves[curve_id].append(metric)
        node_results = map(split_results.get, count())
        for tree in self._growing:
            best_splits = [
                result.best for result in islice(node_results, len(tree.buds))
            ]
            is_unsplit_root = best_splits == [None] and not tree.parents
            tree.grow(
                [self._probe(tree)] if is_unsplit_root else best_splits,
                self.role.settings,
            )
        for tree in self._finishing:
            if self._has_stalled():
                return
            tree.values = self._values(
                tree, list(islice(node_results, len(tree.parents) + 1))
            )
            self._growing.remove(tree)
            self.trees.append(tree)
            if any(tree.values) or len(self.trees) == 1:
                self._recent.append(self._leaves(tree))
                return
            for curve in self.curves.values():
                curve.append(curve[-1])

    def recent(self) -> Leaves:
        """Return the leaves not yet applied to the stored log odds."""
        return Leaves(*map(np.concatenate, zip(self._leaves(Tree(0)), *self._recent)))

    def mark_stored(self) -> None:
        """Clear the pending leaves once the stored log odds include all completed trees."""
        self._recent = []

    def progress(self) -> dict[str, Any]:
        """Return the JSON-serializable state required by :meth:`resume`."""
        trees = [vars(tree) for tree in self.trees + self._growing]
        return {"trees": trees, "curves": list(self.curves.items())}

    def resume(self, progress: Mapping[str, Any]) -> None:
        """Restore the training state that was saved together with the log odds."""
        trees = [Tree(**fields) for fields in progress["trees"]]
        self.trees = [tree for tree in trees if tree.values]
        self._growing = [tree for tree in trees if not tree.values]
        self.curves = dict(progress["curves"])
        self.mark_stored()

    def _probe(self, tree: Tree) -> tuple[float, int] | None:
        """Pick a fallback product split, round-robin, for a root where no split has enough gain.

        Opposing user preferences for a product cancel out, and only show up below a product split.
        """
        splits = self._candidate_cuts
        return (0.0, splits[tree.number % len(splits)]) if splits else None

    def _has_stalled(self) -> bool:
        settings = self.role.settings
        threshold = -math.inf
        rounds_since_improvement = 0
        for metric in self.curves.get(WATCHED, ()):
            score = -metric if self.role.multiclass else metric
            rounds_since_improvement += 1
            if score > threshold:
                threshold = score + settings.min_improvement
                rounds_since_improvement = 0
        return rounds_since_improvement >= settings.patience

    def _pace(self) -> int:
        """Estimate how many trees a pass will finalize from the number of recent all-zero trees."""
        n_zero_trees = sum(
            not any(tree.values) for tree in self.trees[-_MAX_GROWTH_RATE:]
        )
        return max(_MAX_GROWTH_RATE // (_MAX_GROWTH_RATE - n_zero_trees + 1), 1)

    def _values(self, tree: Tree, leaf_stats: Sequence[SplitResult]) -> list[int]:
        """Compute leaf values as Newton steps on the regularized loss, times the learning rate.

        A branch is zeroed if its gain on all examples does not exceed ``min_tree_gain``.
        """
        settings = self.role.settings
        branches = tree.leaf_branches()
        gradients, hessians = (
            np.array([leaf[:2] for leaf in leaf_stats]).T / GRADIENT_SCALE
        )
        shrunk_residuals = (
            gradients.clip(-settings.lambda_l1, settings.lambda_l1) - gradients
        )
        steps = shrunk_residuals / (
            np.maximum(hessians, settings.min_leaf_curvature) + settings.lambda_l2
        )
        exceeds_min_gain = (
            np.bincount(branches, shrunk_residuals * steps / 2)[branches]
            > settings.min_tree_gain
        )
        return (
            np.rint(settings.learning_rate * LOG_ODDS_SCALE * steps * exceeds_min_gain)
            .astype(int)
            .tolist()
        )

    def _leaves(self, tree: Tree) -> Leaves:
        paths = [path for path, value in zip(tree.leaf_paths(), tree.values) if value]
        values = [value for value in tree.values if value]
        return Leaves(build_path_matrix(paths, self._width), np.array(values, np.int32))
