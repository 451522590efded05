"""Map side of a training pass: compute partial histograms for one partition of users.

Each feature describes the user, the product or the pair's first-stage score. A node therefore
covers a Cartesian product of users, products and score bins, and its sums can be computed by
multiplying small matrices. User-product pairs are never materialized as rows, and a task holds the
pairs of only one bounded block of users at a time.

All summed values are integers, so the sums are exact and a model doesn't depend on how the users
are partitioned or on the order in which tasks finish.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextclick.arrow_steps import Columns, transpose
from nextclick.models.cell_sets import CellSets, deduplicate_rows
from nextclick.models.cuts import SplitCandidates
from nextclick.models.layout import FIRST_STAGE_SCORES, FeatureLayout
from nextclick.models.settings import BoostingSettings
from nextclick.models.spans import SpanIndex, select_sum_dtype
from nextclick.models.tiles import FULL_SLICE, Band, Tile, bands, partition_into_tiles
from nextclick.models.trees import Path
from nextclick.operators.class_vectors import MIN_PROBABILITY

# Fixed-point scales. Log odds are quantized to integer levels in units of 1 / LOG_ODDS_SCALE, and
# losses and their derivatives to units of 1 / GRADIENT_SCALE.
LOG_ODDS_SCALE = 2**10
GRADIENT_SCALE = 2**20

# A histogram holds two totals and the same two sums per bin. For a node, these are the gradient
# and Hessian, and a bin covers the examples above a cut. For AUC, they are the clicked and
# unclicked pair counts, and a bin is a log-odds level. For multiclass loss, they are the loss and
# the example count.
HISTOGRAM_SCHEMA = "model int, node int, first_total bigint, second_total bigint, start int, sums binary"

# User columns that a training pass reads in addition to the log odds. The binary columns pack one
# bit per cut (set if the user is above it), and each pair's sampling rank and first-stage score bin.
PASS_FIELDS = {
    "fold": "int",
    "lot": "int",
    "key": "bigint",
    "above": "binary",
    "draws": "binary",
    "bins": "binary",
}

# Sentinel node IDs for the validation and training learning-curve histograms, respectively.
WATCHED, LEARNED = -1, -2

# A block's matrices should fit in the CPU cache.
_USERS_PER_BLOCK = 1024
_CELLS_PER_BLOCK = 4_000_000
_LEAF_BATCH_SIZE = 500

# Beyond this log-odds level, the quantized derivatives of an unclicked pair no longer change.
_SATURATION_LEVEL = 16 * LOG_ODDS_SCALE

_BIT_MASKS = np.packbits(np.eye(8, dtype=bool), axis=1)


class TrainingSpec(NamedTuple):
    """A model's train/validation split and training settings.

    Training excludes ``fold`` and a holdout of ``aside_percent`` of the remaining users. The model
    is validated on that holdout, or on the fold if ``aside_percent`` is 0.
    """

    settings: BoostingSettings
    fold: int
    aside_percent: int = 0
    multiclass: bool = False
    click_weight: float = 1.0


class Leaves(NamedTuple):
    """Leaves from any number of trees, with one row of ``paths`` and one value per leaf."""

    paths: np.ndarray
    values: np.ndarray


class HistogramRequest(NamedTuple):
    """The aggregates that a training pass computes for one model.

    Attributes:
        model: The model index.
        role: The model's train/validation split and training settings.
        recent: Leaves of the trees completed since the log odds were last stored.
        rounds: The number of completed trees.
        buds: Paths of the frontier nodes, which need histograms over this round's row sample.
        tickets: The feature subsampling salt for each frontier node.
        leaves: Paths of the nodes that need only totals, computed over all examples.
        curves: The learning curves to evaluate in this pass.
    """

    model: int
    role: TrainingSpec
    recent: Leaves
    rounds: int
    buds: np.ndarray
    tickets: np.ndarray
    leaves: np.ndarray
    curves: tuple[int, ...]


class Histogram(NamedTuple):
    """Two totals, plus one row of two ``sums`` per bin, beginning at bin ``start``."""

    first_total: int
    second_total: int
    start: int = 0
    sums: np.ndarray = np.zeros((0, 2), np.int64)

    def plus(self, other: Histogram | None) -> Histogram:
        """Return the sum of both histograms, aligning their bins."""
        if other is None:
            return self
        start = min(self.start, other.start)
        if self.start == other.start and len(self.sums) == len(other.sums):
            sums = self.sums + other.sums
        else:
            end = max(hist.start + len(hist.sums) for hist in (self, other))
            sums = np.zeros((end - start, 2), np.int64)
            for hist in (self, other):
                sums[hist.start - start :][: len(hist.sums)] += hist.sums
        totals = (
            self.first_total + other.first_total,
            self.second_total + other.second_total,
        )
        return Histogram(*totals, start, sums)


def levels_column(model: int) -> str:
    """Return the name of the column that stores a model's log odds, packed in catalog order."""
    return f"levels_{model}"


def build_path_matrix(paths: Sequence[Path], width: int) -> np.ndarray:
    """Build a matrix with one row per path, padded with -1, a condition that always matches."""
    rows = [path + (-1,) * (width - len(path)) for path in paths]
    return np.array(rows, np.int32).reshape(len(paths), width)


class Grid:
    """The split candidates (cuts) and feature layout that tasks need to decode stored users.

    Cuts on user features come first. The rest split cells, i.e. (product, score bin) combinations.
    """

    def __init__(self, cuts: SplitCandidates, layout: FeatureLayout) -> None:
        self.cuts = cuts
        self.layout = layout
        self.n_products = len(layout.products)
        self.n_user_cuts = sum(
            feature < layout.n_user_inputs for feature in cuts.inputs
        )
        self.n_bins = cuts.inputs.count(layout.first_score_input) + 1
        self.n_cells = self.n_products * self.n_bins
        self._edges = cuts.thresholds[len(cuts.inputs) - self.n_bins + 1 :]
        n_columns = len(cuts.inputs) + layout.n_user_inputs + self.n_cells
        self._block_users = min(
            _CELLS_PER_BLOCK // (n_columns + 1) + 1, _USERS_PER_BLOCK
        )

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Pack encoded users with ``draw_numbers`` as ``userid``, ``label`` and ``PASS_FIELDS``."""
        for users in self._slices(batches):
            sampling_ranks = _flatten_to_numpy(users["draw_numbers"]).astype(
                np.min_scalar_type(self.n_products)
            )
            packed = self._pack_inputs(users) | {
                "draws": _packed(sampling_ranks, len(users))
            }
            yield {
                name: packed[name] if name in packed else users[name]
                for name in ("userid", "label", *PASS_FIELDS)
            }

    def tally(
        self, requests: Sequence[HistogramRequest], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Aggregate a partition into one ``HISTOGRAM_SCHEMA`` row per node and learning curve."""
        accumulators: list[_HistogramAccumulator] = []
        for users in self._slices(
            batches, {request.role.aside_percent for request in requests}
        ):
            accumulators = accumulators or [
                _HistogramAccumulator(self, request) for request in requests
            ]
            block = _UserBlock(users, self)
            for accumulator in accumulators:
                accumulator.add(block)
        yield from map(_HistogramAccumulator.rows, accumulators)

    def advance(
        self, new_leaves: Sequence[Leaves], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Yield the users with each model's ``new_leaves`` added to its stored log odds."""
        updates = {
            model: self.steps(leaves)
            for model, leaves in enumerate(new_leaves)
            if len(leaves.values)
        }
        for users in self._slices(batches):
            block = _UserBlock(users, self)
            columns = dict(zip(users.column_names, users.columns))
            for model, model_updates in updates.items():
                columns[levels_column(model)] = _pack_log_odds(
                    block.levels(model, model_updates).T
                )
            yield columns

    def unpack(
        self, folds: Sequence[int | None], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Yield ``levels`` per user and model (``fit``), filtered to the model's fold, if any."""
        for batch in batches:
            for model, fold in enumerate(folds):
                users = (
                    batch
                    if fold is None
                    else batch.filter(batch["fold"].to_numpy() == fold)
                )
                if len(users):
                    log_odds = self.levels(users, model).astype(np.int32).ravel()
                    yield {
                        name: users[name] for name in ("userid", "label", "fold")
                    } | {
                        "fit": np.full(len(users), model),
                        "levels": _to_list_array(log_odds, len(users)),
                    }

    def count(
        self, folds: Sequence[int], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Count a partition's ``pairs`` by ``fit``, ``score``, ``buy`` and holdout flag ``out``."""
        histograms: dict[tuple[int, bool], Histogram] = {}
        for users in self._slices(batches, [0]):
            block = _UserBlock(users, self)
            for model, fold in enumerate(folds if self.n_products else ()):
                key = model, block.fold == fold
                histograms[key] = block.by_level(self.levels(users, model).T).plus(
                    histograms.get(key)
                )
        for (model, is_holdout), hist in histograms.items():
            bins, unclicked = hist.sums.nonzero()
            yield {
                "fit": np.full(len(bins), model),
                "out": np.full(len(bins), is_holdout),
                "score": (hist.start + bins) / LOG_ODDS_SCALE,
                "buy": 1 - unclicked,
                "pairs": hist.sums[bins, unclicked],
            }

    def score(
        self,
        models: Sequence[Leaves],
        output_col: str,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[Columns]:
        """Score encoded users, adding their log odds by model and product as ``output_col``."""
        update_batches = [
            (
                model,
                self.steps(
                    Leaves(*(column[start:][:_LEAF_BATCH_SIZE] for column in leaves))
                ),
            )
            for model, leaves in enumerate(models)
            for start in range(0, len(leaves.values), _LEAF_BATCH_SIZE)
        ]
        for users in self._slices(batches):
            block = _UserBlock(pa.record_batch(self._pack_inputs(users)), self)
            quantized = np.zeros((len(models), self.n_products, len(users)), np.int32)
            for model, updates in update_batches:
                quantized[model] += block.added(updates)
            log_odds = _to_list_array(
                quantized.transpose(2, 0, 1).ravel() / LOG_ODDS_SCALE,
                len(users) * len(models),
            )
            columns = dict(zip(users.column_names, users.columns))
            yield columns | {output_col: _to_list_array(log_odds, len(users))}

    def levels(self, users: pa.RecordBatch, model: int) -> np.ndarray:
        """Decode a model's log odds into one row per user. Each row is stored as int16 or int32."""
        column = users[levels_column(model)]
        is_int16 = pc.binary_length(column).to_numpy() == 2 * self.n_products
        if is_int16.all():
            return _unpack_column(column, np.int16)
        log_odds = np.empty((len(users), self.n_products), np.int32)
        for mask, dtype in ((is_int16, np.int16), (~is_int16, np.int32)):
            if mask.any():
                log_odds[mask] = _unpack_column(column.filter(mask), dtype)
        return log_odds

    def nodes(self, paths: np.ndarray) -> _Nodes:
        """Split paths into user-feature conditions, which many nodes share, and cell masks."""
        cell_conditions = paths - 2 * self.n_user_cuts
        cell_masks = _match_paths(
            self._cell_sides, np.maximum(cell_conditions, -1), self.n_cells
        )
        return _Nodes(
            *_deduplicate_paths(np.where(cell_conditions < 0, paths, -1)), cell_masks
        )

    def steps(self, leaves: Leaves) -> _LogOddsUpdates:
        """Encode leaves as sparse updates per user path, however many products they cover.

        A leaf that covers most products adds its value to all products and subtracts it from the
        excluded ones. Contiguous product ranges are delta-encoded: the value is added at the first
        product and subtracted after the last.
        """
        paths = leaves.paths
        n_score_conditions = 2 * (self.n_bins - 1)
        user_conditions = np.where(paths < 2 * self.n_user_cuts, paths, -1)
        score_conditions = np.maximum(
            paths - 2 * len(self.cuts.inputs) + n_score_conditions, -1
        )
        product_conditions = np.where(
            score_conditions < 0, np.maximum(paths - 2 * self.n_user_cuts, -1), -1
        )
        product_masks = _match_paths(
            self._product_sides, product_conditions, self.n_products
        ).view(np.int8)
        is_dense = 2 * product_masks.sum(axis=1, keepdims=True) > self.n_products
        signs = product_masks - is_dense
        deltas = np.diff(product_masks, prepend=is_dense)
        use_deltas = self.n_bins == 1 and np.count_nonzero(deltas) < np.count_nonzero(
            signs
        )
        signs = deltas if use_deltas else signs

        leaf, product = np.divmod(np.flatnonzero(signs != 0), max(self.n_products, 1))
        product_score_conditions = (
            score_conditions[leaf]
            + (2 * self.n_user_cuts + n_score_conditions * product)[:, None]
        )
        entry_paths = np.where(
            score_conditions[leaf] < 0,
            user_conditions[leaf],
            product_score_conditions.astype(paths.dtype),
        )
        dense_leaves = np.flatnonzero(is_dense)
        user_paths, path_indices = _deduplicate_paths(
            np.concatenate([entry_paths, user_conditions[dense_leaves]])
        )
        dense_indices, score_bin = _match_paths(
            self._bin_sides, score_conditions[dense_leaves], self.n_bins
        ).nonzero()
        rows = np.concatenate([product, self.n_products + score_bin])
        columns = np.concatenate(
            [path_indices[: len(leaf)], path_indices[len(leaf) + dense_indices]]
        )
        values = np.append(
            signs[leaf, product] * leaves.values[leaf],
            leaves.values[dense_leaves[dense_indices]],
        )
        return _LogOddsUpdates(user_paths, bands(rows, columns, values), use_deltas)

    @cached_property
    def input_ends(self) -> np.ndarray:
        """For each cut on a user feature, the index of the next feature's first cut."""
        features = self.cuts.inputs[: self.n_user_cuts]
        return np.searchsorted(features, features, "right")

    @cached_property
    def cells_above(self) -> np.ndarray:
        """Mask of the cells above each product or first-stage score cut."""
        features, thresholds = (
            np.array(column)[self.n_user_cuts :, None] for column in self.cuts
        )
        product_values, bins = np.divmod(np.arange(self.n_cells), self.n_bins)
        if not self.layout.candidate_as_number:
            product_values = features - self.layout.n_user_inputs == product_values
        scores = np.append(self._edges, np.inf)[bins]
        return (
            np.where(features == self.layout.first_score_input, scores, product_values)
            > thresholds
        )

    @cached_property
    def _cell_sides(self) -> np.ndarray:
        return _sides(self.cells_above)

    @cached_property
    def _product_sides(self) -> np.ndarray:
        return _sides(
            self.cells_above[: len(self.cells_above) - self.n_bins + 1, :: self.n_bins]
        )

    @cached_property
    def _bin_sides(self) -> np.ndarray:
        return _sides(np.arange(self.n_bins) > np.arange(self.n_bins - 1)[:, None])

    def _pack_inputs(self, users: pa.RecordBatch) -> dict[str, pa.Array]:
        features, thresholds = (column[: self.n_user_cuts] for column in self.cuts)
        values = np.zeros((len(users), self.layout.n_user_inputs))
        row_indices = np.repeat(
            np.arange(len(users)), users["feature_indices"].value_lengths()
        )
        values[row_indices, _flatten_to_numpy(users["feature_indices"])] = (
            _flatten_to_numpy(users["feature_values"])
        )
        above = np.packbits(values[:, features] > np.array(thresholds), axis=1)
        bins = np.searchsorted(
            self._edges,
            _flatten_to_numpy(users[FIRST_STAGE_SCORES]) if self._edges else [],
        )
        bins = bins.astype(np.min_scalar_type(self.n_bins))
        return {"above": _packed(above, len(users)), "bins": _packed(bins, len(users))}

    def _slices(
        self, batches: Iterable[pa.RecordBatch], holdout_percents: Iterable[int] = ()
    ) -> Iterator[pa.RecordBatch]:
        """Slice batches into bounded blocks of users.

        For each of ``holdout_percents``, all users in a block share a fold and holdout status.
        Blocks stay large as long as the users are sorted by ``fold`` and ``lot``.
        """
        for batch in batches:
            bounds = {0, len(batch)}
            for percent in holdout_percents:
                folds = batch["fold"].to_numpy()
                buckets = batch["lot"].to_numpy()
                bounds.update(
                    1 + np.flatnonzero(np.diff(2 * folds + (buckets >= percent)))
                )
            for start, end in pairwise(sorted(bounds)):
                size = math.ceil(
                    (end - start) / math.ceil((end - start) / self._block_users)
                )
                for offset in range(start, end, size):
                    yield batch.slice(offset, min(size, end - offset))


class _Nodes(NamedTuple):
    """Node ``n`` covers the users matching ``routes[route_of[n]]``, within mask ``cells[n]``."""

    routes: np.ndarray
    route_of: np.ndarray
    cells: np.ndarray


class _LogOddsUpdates(NamedTuple):
    """Log-odds increments per user path, with one row per product followed by one per score bin.

    If ``running`` is set, the product rows are delta-encoded and need a cumulative sum. In
    ``routes``, first-stage score conditions are numbered consecutively across products.
    """

    routes: np.ndarray
    bands: list[Band]
    running: bool


class _HistogramAccumulator:
    """Aggregates a partition's blocks for one request, deduplicating identical frontier nodes."""

    def __init__(self, grid: Grid, request: HistogramRequest) -> None:
        self._grid, self._request = grid, request
        paths, self._bud_of = _deduplicate_paths(request.buds)
        self._buds = grid.nodes(paths)
        self._leaves = grid.nodes(request.leaves)
        self._bud_sets = CellSets(self._buds.cells, grid.n_bins)
        self._leaf_sets = CellSets(self._leaves.cells, grid.n_bins)
        # Only frontier nodes that cover multiple cells can be split by cell and need per-cell sums.
        self._is_wide = self._buds.cells.sum(axis=1) > 1
        self._wide_routes = np.unique(self._buds.route_of[self._is_wide])
        self._recent = grid.steps(request.recent)
        self._by_span = np.zeros((grid.n_user_cuts + 1, 2 * len(paths)), np.int64)
        self._by_cell = np.zeros((2, grid.n_cells, len(self._wide_routes)))
        self._bud_totals = np.zeros((2, len(paths)), np.int64)
        self._leaf_totals = np.zeros((2, len(request.leaves)))
        self._curves: dict[int, Histogram] = {}

    def add(self, block: _UserBlock) -> None:
        """Accumulate a block if it belongs to the model's training or validation set."""
        request, spec = self._request, self._request.role
        if block.fold == spec.fold:
            subset = None if spec.aside_percent else WATCHED
        else:
            subset = LEARNED if block.lot >= spec.aside_percent else WATCHED
        if subset != LEARNED and subset not in request.curves:
            return
        log_odds = block.levels(request.model, self._recent)
        if subset in request.curves:
            self._curves[subset] = block.curve_point(spec, log_odds).plus(
                self._curves.get(subset)
            )
        if subset == LEARNED:
            sampled_grad_hess, all_grad_hess = block.slopes(
                spec, request.rounds, log_odds
            )
            if len(request.leaves):
                self._add_to_leaves(block, all_grad_hess)
            if len(request.buds):
                self._add_to_buds(block, sampled_grad_hess)

    def rows(self) -> Columns:
        """Return the histograms of the frontier nodes, leaves and learning curves.

        Sums are zeroed for cuts excluded by feature subsampling.
        """
        request = self._request
        settings = self._request.role.settings
        frontier = self._buds
        by_cell = (
            self._bud_totals[:, None].astype(float).repeat(self._grid.n_cells, axis=1)
        )
        multi_cell_indices = np.searchsorted(
            self._wide_routes, frontier.route_of[self._is_wide]
        )
        by_cell[:, :, self._is_wide] = self._by_cell[:, :, multi_cell_indices]
        by_cell *= frontier.cells.T
        suffix_sums = self._by_span[::-1].cumsum(axis=0)[::-1]
        user_cut_sums = suffix_sums[:-1] - suffix_sums[self._grid.input_ends]
        user_cut_sums = user_cut_sums.reshape(
            len(user_cut_sums), 2, len(frontier.cells)
        ).swapaxes(0, 1)
        above = np.concatenate(
            [user_cut_sums, self._grid.cells_above.astype(float) @ by_cell], axis=1
        )
        above = above.T.astype(np.int64, order="C")[self._bud_of]
        feature_keys = _hash_keys(np.array(self._grid.cuts.inputs, np.uint64))
        above[
            ~_sample_keys(
                feature_keys, request.tickets, settings.seed, settings.feature_share
            )
        ] = 0

        frontier_totals = self._bud_totals.T[self._bud_of].tolist()
        histograms = [
            Histogram(*totals, 0, sums) for totals, sums in zip(frontier_totals, above)
        ]
        histograms += [
            Histogram(*totals)
            for totals in self._leaf_totals.T.astype(np.int64).tolist()
        ]
        rows = (
            (request.model, node, *hist[:-1], hist.sums.tobytes())
            for node, hist in [*enumerate(histograms), *self._curves.items()]
        )
        return transpose(rows, "model", "node", *Histogram._fields)

    def _add_to_leaves(self, block: _UserBlock, grad_hess: np.ndarray) -> None:
        membership = block.members(self._leaves.routes).take(
            self._leaves.route_of, axis=0
        )
        by_user = self._leaf_sets.sums(grad_hess, block.cells).take(
            self._leaf_sets.set_of, axis=1
        )
        self._leaf_totals += np.vecdot(by_user, membership.astype(float))

    def _add_to_buds(self, block: _UserBlock, grad_hess: np.ndarray) -> None:
        membership = block.members(self._buds.routes)
        by_set = self._bud_sets.sums(grad_hess, block.cells)
        if len(self._wide_routes):
            self._by_cell += block.by_cell(
                grad_hess, membership.take(self._wide_routes, axis=0)
            )
        by_user = by_set.astype(select_sum_dtype(by_set)).take(
            self._bud_sets.set_of, axis=1
        )
        by_user *= membership.take(self._buds.route_of, axis=0).astype(by_user.dtype)
        self._bud_totals += by_user.sum(axis=2, dtype=by_user.dtype)
        self._by_span[:-1] += block.spans.sums(by_user.reshape(-1, by_user.shape[2]))


class _UserBlock:
    """A block of stored users. Per-pair matrices have shape (n_products, n_users)."""

    def __init__(self, users: pa.RecordBatch, grid: Grid) -> None:
        self._users, self._grid = users, grid
        bits = _unpack_column(users["above"], np.uint8).T.copy()[:, None] & _BIT_MASKS
        self._above = bits.reshape(-1, len(users))[: grid.n_user_cuts] != 0
        self._last_draw: tuple[tuple, np.ndarray | None] = (), None

    @cached_property
    def fold(self) -> int:
        """The fold of the first user."""
        return self._users["fold"][0].as_py()

    @cached_property
    def lot(self) -> int:
        """The holdout bucket of the first user."""
        return self._users["lot"][0].as_py()

    def members(self, user_paths: np.ndarray) -> np.ndarray:
        """Return a (path, user) matrix with 1 where the user matches the path and 0 elsewhere."""
        return _match_paths(self._sides, user_paths, len(self._users)).view(np.uint8)

    def added(self, updates: _LogOddsUpdates) -> np.ndarray:
        """Compute the log-odds increment of every pair from the given leaf updates."""
        membership = self.members(updates.routes)
        n_products = self._grid.n_products
        sums = np.zeros((n_products + self._grid.n_bins, len(self._users)), np.int32)
        for rows, path_indices, values in updates.bands:
            sums[rows] = values @ membership.take(path_indices, axis=0).astype(
                np.float32
            )
        increments = sums[:n_products]
        by_bin = sums[n_products:]
        if updates.running:
            for previous_row, row in pairwise(increments):
                row += previous_row
        increments += by_bin if self.cells is None else by_bin.take(self._bin_spots)
        return increments

    def levels(self, model: int, updates: _LogOddsUpdates) -> np.ndarray:
        """Return a model's current log odds for every pair, including pending ``updates``."""
        log_odds = self.added(updates)
        log_odds += self._grid.levels(self._users, model).T
        return log_odds

    def slopes(
        self, spec: TrainingSpec, round_index: int, log_odds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute quantized gradients and Hessians for a round's sample and for all examples."""
        settings, is_clicked = spec.settings, self._buy
        sample_mask = self._drawn_pairs(round_index, settings)
        if spec.multiclass:
            probs = _softmax(log_odds)

            def compute_grad_hess(labels: np.ndarray) -> np.ndarray:
                expected = labels.sum(axis=0) * probs
                return np.rint(
                    GRADIENT_SCALE
                    * np.stack([expected - labels, expected * (1 - probs)])
                )

            return compute_grad_hess(is_clicked * sample_mask), compute_grad_hess(
                is_clicked
            )
        table_indices = np.add(log_odds, _SATURATION_LEVEL, dtype=np.intp)
        grad_hess = _get_negative_gradient_table().take(
            table_indices, axis=1, mode="clip"
        )
        if settings.negative_percent < 100:
            grad_hess *= (
                self._draws
                <= (~is_clicked).sum(axis=0) * settings.negative_percent // 100
            )
        clicked_grad_hess = _compute_click_gradients(
            log_odds.take(self._clicked), 1, spec.click_weight
        )
        for derivative, values in zip(grad_hess, clicked_grad_hess):
            derivative.put(self._clicked, values)
        return grad_hess * sample_mask, grad_hess

    def by_cell(self, grad_hess: np.ndarray, membership: np.ndarray) -> np.ndarray:
        """Sum gradients and Hessians by cell and user path. A pair counts only in its score bin."""
        if self.cells is None:
            sums = grad_hess.reshape(-1, len(self._users)) @ membership.astype(float).T
            return sums.reshape(2, -1, len(membership))
        by_user, (tiles, shapes, flat_indices) = (
            membership.T.astype(float, order="C"),
            self._cell_tiles,
        )
        offsets = [0, *accumulate(map(math.prod, shapes))]
        scattered = np.zeros((2, offsets[-1]))
        sums = np.zeros((2, self._grid.n_cells, len(membership)))
        scattered[0][flat_indices], scattered[1][flat_indices] = grad_hess
        for (cells, users), shape, (start, end) in zip(
            tiles, shapes, pairwise(offsets)
        ):
            tile_membership = (
                by_user if users is FULL_SLICE else by_user.take(users, axis=0)
            )
            sums[:, cells] = (
                scattered[:, start:end].reshape(2, *shape) @ tile_membership
            )
        return sums

    def curve_point(self, spec: TrainingSpec, log_odds: np.ndarray) -> Histogram:
        """Compute this block's contribution to a model's AUC or multiclass loss."""
        if spec.multiclass:
            losses = -np.log(np.maximum(_softmax(log_odds)[self._buy], MIN_PROBABILITY))
            return Histogram(int(np.rint(losses * GRADIENT_SCALE).sum()), len(losses))
        return self.by_level(log_odds)

    def by_level(self, log_odds: np.ndarray) -> Histogram:
        """Count the clicked and unclicked pairs at each log-odds level."""
        min_level = int(log_odds.min())
        n_clicked = len(self._clicked)
        bins = np.subtract(log_odds, min_level, dtype=np.intp).ravel()
        counts = np.bincount(bins)
        clicked = np.bincount(bins[self._clicked], minlength=len(counts))
        sums = np.column_stack([clicked, counts - clicked])
        return Histogram(n_clicked, len(bins) - n_clicked, min_level, sums)

    @cached_property
    def spans(self) -> SpanIndex:
        """Index of the users between each cut and the next cut on the same feature."""
        mask = self._above.copy()
        feature_ends = self._grid.input_ends
        (inner_cuts,) = np.nonzero(feature_ends > 1 + np.arange(len(feature_ends)))
        mask[inner_cuts] &= ~mask[inner_cuts + 1]
        return SpanIndex(mask)

    @cached_property
    def cells(self) -> np.ndarray | None:
        """The cell index of each pair, or None if there is only one cell per product."""
        grid = self._grid
        if grid.n_bins == 1:
            return None
        return grid.n_bins * np.arange(grid.n_products)[:, None] + self._bins

    def _drawn_pairs(self, round_index: int, settings: BoostingSettings) -> np.ndarray:
        """Return a round's 0/1 sample mask, cached because consecutive models often share it."""
        sample_args = [round_index], settings.seed, settings.row_share
        if self._last_draw[0] != sample_args:
            self._last_draw = sample_args, _sample_keys(self._keys, *sample_args)[
                0
            ].view(np.uint8).astype(float)
        return self._last_draw[1]

    @cached_property
    def _sides(self) -> np.ndarray:
        if self.cells is None:
            return _sides(self._above)
        edges = np.arange(self._grid.n_bins - 1, dtype=self._bins.dtype)[:, None]
        return _sides(np.concatenate([self._above, *(self._bins[:, None] > edges)]))

    @cached_property
    def _bin_spots(self) -> np.ndarray:
        return self._bins.astype(np.intp) * len(self._users) + np.arange(
            len(self._users)
        )

    @cached_property
    def _cell_tiles(self) -> tuple[list[Tile], list[tuple[int, int]], np.ndarray]:
        """Tiles of the non-empty cells, their shapes, and each pair's flat index across tiles."""
        grid = self._grid
        user_indices = np.arange(len(self._users))
        mask = np.zeros((grid.n_cells, len(user_indices)), bool)
        mask[self.cells, user_indices] = True
        tiles = partition_into_tiles(mask)
        shapes = []
        flat_indices = np.empty(self.cells.shape, np.intp)
        offset = 0
        for cells, users in tiles:
            tile_mask = mask[cells][:, users]
            local_indices = np.flatnonzero(tile_mask)
            cell, user = np.divmod(local_indices, tile_mask.shape[1])
            flat_indices[(cells // grid.n_bins)[cell], user_indices[users][user]] = (
                offset + local_indices
            )
            shapes.append(tile_mask.shape)
            offset += tile_mask.size
        return tiles, shapes, flat_indices

    @cached_property
    def _bins(self) -> np.ndarray:
        return _unpack_column(
            self._users["bins"], np.min_scalar_type(self._grid.n_bins)
        ).T.copy()

    @cached_property
    def _draws(self) -> np.ndarray:
        return _unpack_column(
            self._users["draws"], np.min_scalar_type(self._grid.n_products)
        ).T.copy()

    @cached_property
    def _buy(self) -> np.ndarray:
        return self._draws == 0

    @cached_property
    def _clicked(self) -> np.ndarray:
        return np.flatnonzero(self._buy)

    @cached_property
    def _keys(self) -> np.ndarray:
        keys = self._users["key"].to_numpy() + np.arange(self._grid.n_products)[:, None]
        return _hash_keys(keys.view(np.uint64))


def _deduplicate_paths(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct paths, ignoring condition order, and each input's index into them."""
    max_depth = (paths >= 0).sum(axis=1).max(initial=1)
    return deduplicate_rows(np.sort(paths, axis=1)[:, -max_depth:])


def _sides(above: np.ndarray) -> np.ndarray:
    """Build a bitset for each path condition, marking the members that satisfy it."""
    bits = np.packbits(above, axis=1)
    bitsets = np.full((2 * len(bits) + 1, bits.shape[1]), 255, np.uint8)
    bitsets[:-1:2], bitsets[1::2] = ~bits, bits
    return bitsets


def _match_paths(bitsets: np.ndarray, paths: np.ndarray, n_members: int) -> np.ndarray:
    """Return a (path, member) mask of the members that satisfy every condition on each path."""
    bits = np.bitwise_and.reduce(bitsets.take(paths.T, axis=0), axis=0)
    return np.unpackbits(bits, axis=1, count=n_members).view(bool)


def _compute_click_gradients(
    log_odds: np.ndarray, label: int, weight: float
) -> np.ndarray:
    probs = 1 / (1 + np.exp(np.minimum(log_odds / -LOG_ODDS_SCALE, 500)))
    return np.rint(
        GRADIENT_SCALE * weight * np.stack([probs - label, probs * (1 - probs)])
    )


@cache
def _get_negative_gradient_table() -> np.ndarray:
    return _compute_click_gradients(
        np.arange(-_SATURATION_LEVEL, _SATURATION_LEVEL + 1), 0, 1.0
    )


def _softmax(log_odds: np.ndarray) -> np.ndarray:
    """Compute each user's softmax, summing contiguously so block size doesn't affect rounding."""
    odds = np.exp((log_odds - log_odds.max(axis=0)) / LOG_ODDS_SCALE)
    return odds / odds.T.copy().sum(axis=1)


def _hash_keys(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit keys with one step of SplitMix64."""
    keys = values + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _sample_keys(
    keys: np.ndarray, salts: Sequence[int], seed: int, fraction: float
) -> np.ndarray:
    """Return one mask per salt that deterministically samples about ``fraction`` of the keys."""
    multipliers = _hash_keys(
        _hash_keys(np.array(salts, np.uint64)) ^ np.uint64(seed % 2**64)
    )
    threshold = np.uint64(min(int(fraction * 2**64), 2**64 - 1))
    return np.multiply.outer(multipliers | np.uint64(1), keys) <= threshold


def _packed(values: np.ndarray, n_users: int) -> pa.Array:
    """Pack the values into one equal-length binary value per user."""
    offsets = values.nbytes // n_users * np.arange(n_users + 1, dtype=np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), n_users, buffers)


def _pack_log_odds(log_odds: np.ndarray) -> pa.Array:
    """Pack log odds, downcasting to int16 when lossless because every pass reads all of them."""
    downcast = log_odds.astype(np.int16)
    return _packed(
        downcast if np.array_equal(downcast, log_odds) else log_odds, len(log_odds)
    )


def _unpack_column(column: pa.Array, dtype: type | np.dtype) -> np.ndarray:
    """Decode a column written by :func:`_packed` into a matrix with one row per user."""
    packed = column if pa.types.is_binary(column.type) else column.cast(pa.binary())
    _, offset_buffer, data = packed.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(packed) + 1, 4 * packed.offset)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values.reshape(len(packed), -1)


def _to_list_array(values: np.ndarray | pa.Array, n_lists: int) -> pa.ListArray:
    offsets = len(values) // n_lists * np.arange(n_lists + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _flatten_to_numpy(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()
