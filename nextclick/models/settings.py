"""Hyperparameters for gradient-boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

from nextclick.config import SEED


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with log loss. All are independent of the data size.

    Attributes:
        trees: Maximum number of boosting rounds. Early stopping determines how many are used.
        patience: Number of rounds without validation improvement before training stops.
        min_improvement: Margin by which the metric must beat the last improvement to count as one.
        stopping_percent: Percentage of a fold model's training users held out for early stopping.
            An auxiliary model trains without them, and the main model trains up to that model's
            last best round. 0 disables the auxiliary model, so all ``trees`` are trained.
        max_depth: Maximum tree depth.
        max_leaves: Maximum number of leaves per tree.
        learning_rate: Shrinkage factor applied to each tree.
        lambda_l1: L1 regularization. A leaf value w adds ``lambda_l1 * |w|`` to the total loss.
        lambda_l2: L2 regularization. A leaf value w adds ``lambda_l2 * w * w / 2``.
        row_share: Fraction of examples sampled per round for split finding. Leaf values use all
            examples, because sampling noise would otherwise weaken the L1 penalty.
        feature_share: Fraction of features sampled per tree.
        min_split_gain: A split must reduce the regularized loss by more than this. A root with no
            qualifying split falls back to splitting on the candidate product.
        min_tree_gain: A completed tree is zeroed unless it reduces that loss by more than this.
        min_leaf_curvature: Minimum sum of Hessians in a leaf. A pair with click probability p
            contributes ``p * (1 - p)``.
        max_bins: Number of quantiles used as split thresholds per feature, in addition to 0.
        negative_percent: Percentage of each user's unclicked products to train on, rounded down.
        balance_classes: Upweight positive pairs to match the negatives. As with negative
            downsampling, scores still rank products but overestimate the probabilities.
        splits_per_pass: Number of leaves split per tree in each pass, in best-first order.
        trees_at_once: Number of trees per model grown concurrently, staggered by one pass. Splits
            are chosen while earlier trees are in progress, but leaf values wait for those to
            complete. 1 gives standard boosting, at about a dozen passes per tree instead of one.
        passes_per_snapshot: Number of passes between snapshots of the training state.
        seed: Seed for all random sampling.
    """

    trees: int = 2000
    patience: int = 20
    min_improvement: float = 0.002
    stopping_percent: int = 20
    max_depth: int = 13
    max_leaves: int = 31
    learning_rate: float = 0.1993
    lambda_l1: float = 6.164
    lambda_l2: float = 9.583
    row_share: float = 0.8365
    feature_share: float = 0.7668
    min_split_gain: float = 0.5
    min_tree_gain: float = 1.0
    min_leaf_curvature: float = 1.0
    max_bins: int = 24
    negative_percent: int = 100
    balance_classes: bool = False
    splits_per_pass: int = 3
    trees_at_once: int = 16
    passes_per_snapshot: int = 25
    seed: int = SEED

    def __post_init__(self) -> None:
        count_fields = ["trees", "patience", "max_depth", "max_leaves", "max_bins"]
        for name in [
            *count_fields,
            "splits_per_pass",
            "trees_at_once",
            "passes_per_snapshot",
        ]:
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.min_leaf_curvature <= 0:
            raise ValueError("min_leaf_curvature must be positive")
        if not (0 <= self.negative_percent <= 100 and 0 <= self.stopping_percent < 100):
            raise ValueError(
                "negative_percent and stopping_percent must be percentages"
            )


DEFAULT_BOOSTING = BoostingSettings()

# Exhaustive preset. Takes several times as many passes to gain a few thousandths of AUC.
FULL_BOOSTING = BoostingSettings(patience=150, min_improvement=0.0)

# Multiclass preset. Each round grows one tree per product class, so the trees can be small.
MULTICLASS_BOOSTING = BoostingSettings(
    trees=5000,
    patience=300,
    min_improvement=0.0,
    max_leaves=4,
    min_split_gain=0.01,
    max_depth=14,
    learning_rate=0.0629,
    lambda_l1=9.333,
    lambda_l2=6.921,
    row_share=0.9544,
    feature_share=0.7032,
    trees_at_once=32,
)
