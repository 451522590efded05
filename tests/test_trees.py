"""Compare trees that Spark grows without materializing pairs to a brute-force reference."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from nextclick.models.cuts import find_split_candidates
from nextclick.models.fitting import FitSpec, JointTrainer
from nextclick.models.layout import FIRST_STAGE_SCORES, FeatureLayout
from nextclick.models.settings import BoostingSettings
from nextclick.models.tallies import LOG_ODDS_SCALE

N_USERS = 90
N_FEATURES = 5
N_FOLDS = 3
PRODUCTS = "abcdef"
SETTINGS = BoostingSettings(
    trees=2,
    stopping_percent=0,
    max_leaves=9,
    max_depth=4,
    lambda_l1=0.5,
    lambda_l2=2.0,
    row_share=1,
    feature_share=1,
    min_split_gain=0.01,
    min_tree_gain=0,
    max_bins=500,
    splits_per_pass=1,
    trees_at_once=1,
)

RNG = np.random.default_rng(0)
FEATURES = RNG.poisson(0.8, (N_USERS, N_FEATURES))
SCORES = RNG.integers(1, 9, (N_USERS, len(PRODUCTS))) / 10
LABELS = (
    RNG.uniform(0, 2, SCORES.shape) < SCORES + 0.3 * FEATURES[:, [0, 0, 1, 1, 2, 2]]
)
LABELS[~LABELS.any(axis=1), 0] = True
FOLDS = np.arange(N_USERS, dtype=np.int32) % N_FOLDS


def create_encoded_users_df(spark, stacked=False):
    columns = {
        "userid": [f"u{user:02}" for user in range(N_USERS)],
        "label": [
            [PRODUCTS[product_idx] for product_idx in np.flatnonzero(row)]
            for row in LABELS
        ],
        "fold": FOLDS,
        "feature_indices": [np.flatnonzero(row).astype(np.int32) for row in FEATURES],
        "feature_values": [row[row > 0] for row in FEATURES],
    }
    first_stage_scores = {FIRST_STAGE_SCORES: list(SCORES)} if stacked else {}
    return spark.createDataFrame(pa.table(columns | first_stage_scores))


def collect_log_odds(trainer):
    """Return the log-odds as an array indexed by fit, user and product."""
    rows = trainer.scores().sort("fit", "userid").collect()
    return np.array([row.log_odds for row in rows]).reshape(-1, *LABELS.shape)


def reference_tree_predictions(split_masks, gradients, hessians, settings=SETTINGS):
    """Grow a best-first tree and return its log-odds update for each example.

    Each mask in `split_masks` marks the examples above one candidate split threshold.
    """

    def leaf_weight(mask):
        gradient_sum = gradients[mask].sum()
        soft_thresholded = np.sign(gradient_sum) * max(
            abs(gradient_sum) - settings.lambda_l1, 0
        )
        return -soft_thresholded / (hessians[mask].sum() + settings.lambda_l2)

    def loss(mask):
        w = leaf_weight(mask)
        penalty = settings.lambda_l1 * abs(w) + settings.lambda_l2 * w * w / 2
        return gradients[mask].sum() * w + hessians[mask].sum() * w * w / 2 + penalty

    leaves = [(np.ones(len(gradients), bool), 0)]
    while len(leaves) < settings.max_leaves:
        splits = [
            (
                round(loss(mask) - loss(mask & ~is_above) - loss(mask & is_above), 9),
                -leaf_idx,
                split_idx,
            )
            for leaf_idx, (mask, depth) in enumerate(leaves)
            if depth < settings.max_depth
            for split_idx, is_above in enumerate(split_masks)
            if min(hessians[mask & is_above].sum(), hessians[mask & ~is_above].sum())
            >= 1
        ]
        gain, leaf_idx, split_idx = max(splits, default=(0, 0, 0))
        if gain <= settings.min_split_gain:
            break
        mask, depth = leaves.pop(-leaf_idx)
        leaves += [
            (mask & ~split_masks[split_idx], depth + 1),
            (mask & split_masks[split_idx], depth + 1),
        ]
    leaf_values = [
        round(settings.learning_rate * leaf_weight(mask) * LOG_ODDS_SCALE)
        / LOG_ODDS_SCALE
        for mask, _ in leaves
    ]
    return sum(leaf_value * mask for leaf_value, (mask, _) in zip(leaf_values, leaves))


def test_multiclass_round_matches_reference_tree_for_each_class(spark):
    settings = replace(SETTINGS, max_leaves=3, trees=3)
    train_mask = FOLDS != 0
    fit = FitSpec(settings, fold=0, stop_on_fold=True, multiclass=True)
    trainer = JointTrainer(
        create_encoded_users_df(spark), FeatureLayout(N_FEATURES, PRODUCTS, True), [fit]
    ).run()

    def softmax(log_odds):
        return np.exp(log_odds) / np.exp(log_odds).sum(axis=1, keepdims=True)

    split_masks = [
        column > threshold for column in FEATURES.T for threshold in np.unique(column)
    ]
    class_counts = LABELS[train_mask].sum(axis=0) + 0.5
    n_examples = train_mask * LABELS.sum(axis=1)
    log_priors = (
        np.rint(np.log(class_counts / class_counts.sum()) * LOG_ODDS_SCALE)
        / LOG_ODDS_SCALE
    )
    expected = np.tile(log_priors, (N_USERS, 1))
    losses = []
    for _ in range(settings.trees):
        for product_idx, probs in enumerate(softmax(expected).T):
            predicted_counts = n_examples * probs
            grad_hess = predicted_counts - train_mask * LABELS[
                :, product_idx
            ], predicted_counts * (1 - probs)
            expected[:, product_idx] += reference_tree_predictions(
                split_masks, *grad_hess, settings
            )
        losses.append(
            -np.log(softmax(expected)[~train_mask][LABELS[~train_mask]]).mean()
        )
    assert collect_log_odds(trainer)[0] == pytest.approx(expected)
    assert trainer.models().first().valid_curve == pytest.approx(losses)


def test_first_stage_scores_are_split_at_score_weighted_quantiles(spark):
    scores = np.random.default_rng(1).uniform(size=(4000, len(PRODUCTS)))
    rows = [
        (f"u{n}", [0], [n % 100 + 1], user_scores)
        for n, user_scores in enumerate(scores.tolist())
    ]
    columns = ["userid", "feature_indices", "feature_values", FIRST_STAGE_SCORES]
    users_df = spark.createDataFrame(rows, columns)
    layout = FeatureLayout(1, PRODUCTS)
    feature_indices, thresholds = map(
        np.array, find_split_candidates(users_df, layout, max_bins=4, seed=1)
    )
    assert thresholds[feature_indices == 0].tolist() == [0, 13, 38, 63, 88]
    weighted_quantiles = np.sqrt([0, 1 / 8, 3 / 8, 5 / 8, 7 / 8])
    assert thresholds[feature_indices == layout.first_score_input] == pytest.approx(
        weighted_quantiles, abs=0.02
    )
