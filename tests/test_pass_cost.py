"""Check that a training pass does no unnecessary computation or data transfer."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from nextclick.models.cell_sets import CellSets
from nextclick.models.cuts import SplitCandidates
from nextclick.models.layout import FIRST_STAGE_SCORES, FeatureLayout
from nextclick.models.settings import DEFAULT_BOOSTING
from nextclick.models.spans import SpanIndex, select_sum_dtype
from nextclick.models.tallies import (
    LOG_ODDS_SCALE,
    GRADIENT_SCALE,
    WATCHED,
    Grid,
    Leaves,
    HistogramRequest,
    TrainingSpec,
    levels_column,
    build_path_matrix,
)
from nextclick.models.tiles import partition_into_tiles

N_USERS, N_INPUTS, N_PRODUCTS = 6000, 60, 7
LAYOUT = FeatureLayout(N_INPUTS, "abcdefg")
SETTINGS = replace(DEFAULT_BOOSTING, row_share=1, feature_share=1)

RNG = np.random.default_rng(3)
FEATURES = RNG.poisson(np.geomspace(2, 0.001, N_INPUTS), (N_USERS, N_INPUTS))
SCORES = RNG.uniform(size=(N_USERS, N_PRODUCTS)) ** 12
SAMPLING_RANKS = RNG.permuted(np.tile(np.arange(N_PRODUCTS), (N_USERS, 1)), axis=1)
STORED_LEVELS = RNG.integers(
    -20 * LOG_ODDS_SCALE, 20 * LOG_ODDS_SCALE, SCORES.shape, np.int32
)
FOLDS, LOTS = np.divmod(np.arange(N_USERS) // 20, 100)


def make_user_batches(grid):
    users = {
        "userid": np.arange(N_USERS).astype(str),
        "label": [[]] * N_USERS,
        "fold": FOLDS,
        "lot": LOTS,
        "key": np.arange(N_USERS),
        "feature_indices": [np.flatnonzero(row) for row in FEATURES],
        "feature_values": [row[row > 0] for row in FEATURES],
        "draw_numbers": list(SAMPLING_RANKS),
        FIRST_STAGE_SCORES: list(SCORES),
    }
    packed = pa.concat_tables(map(pa.table, grid.pack([pa.record_batch(users)])))
    log_odds = pa.array([row.tobytes() for row in STORED_LEVELS])
    return (
        packed.append_column(levels_column(0), log_odds).combine_chunks().to_batches()
    )


@pytest.mark.parametrize(
    "edges", [[], [0.1, 0.2, 0.4, 0.6, 0.8]], ids=["plain", "stacked"]
)
def test_partition_emits_one_exact_histogram_per_node_and_curve(edges):
    splits = [
        (feature, threshold)
        for feature in range(N_INPUTS)
        for threshold in (-1.0, 0.0, 1.0)
    ]
    splits += [(N_INPUTS + product_idx, 0.0) for product_idx in range(N_PRODUCTS)]
    splits += [(LAYOUT.first_score_input, edge) for edge in edges]
    candidates = np.tile(np.eye(N_PRODUCTS), (N_USERS, 1))
    pairs = np.column_stack(
        [FEATURES.repeat(N_PRODUCTS, axis=0), candidates, SCORES.ravel()]
    )
    is_above = np.array(
        [pairs[:, feature] > threshold for feature, threshold in splits]
    )
    paths = [
        (),
        (3,),
        (3, 2 * len(splits) - 2),
        (2 * len(splits) - 2, 3),
        (8, 361, 27),
        (362, 364),
    ]
    node_masks = [
        np.all([is_above[step // 2] == step % 2 for step in (1, *path)], 0)
        for path in paths
    ]

    grid = Grid(SplitCandidates(*map(list, zip(*splits))), LAYOUT)
    nodes = build_path_matrix(paths, 4)
    leaf_values = np.array([5, -70, 300, 11, -900, 64], np.int32)
    spec = TrainingSpec(SETTINGS, 0, 20)
    recent_leaves = Leaves(nodes, leaf_values)
    node_ids = np.arange(len(paths))
    request = HistogramRequest(
        0, spec, recent_leaves, 1, nodes, node_ids, nodes, (WATCHED,)
    )
    rows = pa.concat_tables(
        map(pa.table, grid.tally([request], make_user_batches(grid)))
    ).to_pylist()
    assert [row["node"] for row in rows] == [*range(2 * len(paths)), WATCHED]

    scaled_log_odds = STORED_LEVELS.ravel() + leaf_values @ node_masks
    is_positive = SAMPLING_RANKS.ravel() == 0
    probs = 1 / (1 + np.exp(-scaled_log_odds / LOG_ODDS_SCALE))
    grad_hess = np.rint(
        GRADIENT_SCALE * np.column_stack([probs - is_positive, probs * (1 - probs)])
    )
    train_mask, valid_mask = (
        ((FOLDS != 0) & mask).repeat(N_PRODUCTS) for mask in (LOTS >= 20, LOTS < 20)
    )
    for histogram_row, leaf_row, mask in zip(
        rows, rows[len(paths) :], node_masks & train_mask
    ):
        for row in (histogram_row, leaf_row):
            assert [row["first_total"], row["second_total"]] == grad_hess[mask].sum(
                axis=0
            ).tolist()
        assert (
            np.frombuffer(histogram_row["sums"], np.int64)
            == (is_above[:, mask] @ grad_hess[mask]).ravel()
        ).all()
    counts = np.frombuffer(rows[-1]["sums"], np.int64)
    bin_indices = (
        2 * (scaled_log_odds[valid_mask] - rows[-1]["start"]) + ~is_positive[valid_mask]
    )
    assert (counts == np.bincount(bin_indices, minlength=len(counts))).all()


def test_tiles_cover_each_flag_once_and_skip_most_zeros():
    flags = FEATURES.T > 1
    coverage = np.zeros((N_INPUTS, N_USERS), int)
    area = 0
    for rows, users in partition_into_tiles(flags):
        cells = np.ix_(rows, np.arange(N_USERS)[users])
        coverage[cells] += flags[cells]
        area += flags[cells].size
    assert (coverage == flags).all() and area < flags.size / 3


@pytest.mark.parametrize(
    ("greatest", "kind"), [(GRADIENT_SCALE, np.int32), (2**40, np.int64)]
)
def test_dense_feature_costs_one_addition_per_user_regardless_of_split_count(
    greatest, kind
):
    rng = np.random.default_rng(4)
    flags = (rng.integers(0, 24, (50, 1, 1000)) == np.arange(25)[:, None]).reshape(
        -1, 1000
    )
    user_values = rng.integers(-greatest, greatest, (6, 1000))
    span_index = SpanIndex(flags)
    assert select_sum_dtype(user_values) is kind
    assert (span_index.sums(user_values.astype(kind)) == flags @ user_values.T).all()
    assert sum(users.size for users in span_index.lists) < 1.1 * flags.sum()


def test_nodes_with_same_products_share_one_sum_per_user():
    ranges = [(0, 7), (2, 3), (0, 7), (3, 7), (2, 3), (3, 7), (0, 1)]
    cells = np.array(
        [[start <= n < end for n in range(N_PRODUCTS)] for start, end in ranges]
    )
    cell_sets = CellSets(cells, n_bins=1)
    grad_hess = np.stack([STORED_LEVELS.T, SAMPLING_RANKS.T]).astype(float)
    assert (
        cell_sets.sums(grad_hess, None)[:, cell_sets.set_of] == cells @ grad_hess
    ).all()
    assert len(cell_sets.wide) == 2


@pytest.mark.parametrize("length", [1, 20], ids=["classes", "ranges"])
def test_leaf_updates_are_smaller_than_dense_product_rows(length):
    n_products, leaf_ids = 120, np.arange(90)
    splits = [(feature, 0.0) for feature in range(N_INPUTS)]
    splits += [(N_INPUTS, float(product_idx)) for product_idx in range(n_products - 1)]
    grid = Grid(
        SplitCandidates(*map(list, zip(*splits))),
        FeatureLayout(N_INPUTS, range(n_products), True),
    )
    paths = [(n, 2 * (N_INPUTS + n) + 1, 2 * (N_INPUTS + n + length)) for n in leaf_ids]
    recent_leaves = Leaves(
        build_path_matrix(paths, 3), (3 * leaf_ids - 100).astype(np.int32)
    )
    assert (
        sum(band.values.size for band in grid.steps(recent_leaves).bands)
        < len(paths) * n_products / 5
    )

    is_above = FEATURES[:50] > 0
    users = {
        "fold": FOLDS[:50],
        "lot": LOTS[:50],
        "above": [np.packbits(row).tobytes() for row in is_above],
        levels_column(0): [np.full(n_products, 50 * LOG_ODDS_SCALE, np.int32).tobytes()]
        * 50,
    }
    (updated_batch,) = grid.advance([recent_leaves], [pa.record_batch(users)])
    actual = [
        np.frombuffer(row, np.int32)
        for row in updated_batch[levels_column(0)].to_pylist()
    ]
    offsets = np.arange(n_products) - leaf_ids[:, None]
    leaf_updates = recent_leaves.values[:, None] * ((0 < offsets) & (offsets <= length))
    assert (
        actual
        == 50 * LOG_ODDS_SCALE
        + (is_above[:, leaf_ids // 2] == leaf_ids % 2) @ leaf_updates
    ).all()


def test_log_odds_are_stored_as_int16_unless_they_need_int32():
    grid = Grid(SplitCandidates([0], [0.0]), LAYOUT)
    column = levels_column(0)

    def shift_log_odds(offset):
        leaves = Leaves(build_path_matrix([()], 1), np.array([offset], np.int32))
        return pa.concat_tables(
            map(pa.table, grid.advance([leaves], make_user_batches(grid)))
        )

    small_shift = shift_log_odds(7)
    large_shift = shift_log_odds(30 * LOG_ODDS_SCALE)
    assert {len(row) for row in small_shift[column].to_pylist()} == {2 * N_PRODUCTS}
    (mixed_batch,) = (
        pa.concat_tables([small_shift, large_shift]).combine_chunks().to_batches()
    )
    assert (
        grid.levels(mixed_batch, 0)
        == np.concatenate([STORED_LEVELS + 7, STORED_LEVELS + 30 * LOG_ODDS_SCALE])
    ).all()
