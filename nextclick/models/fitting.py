"""Distributed gradient boosting that trains multiple models in shared passes over the users.

Spark ML's gradient-boosted trees lack leaf regularization, multiclass support and early stopping on
AUC, so this module implements its own training loop. Each pass is one Spark job:

1. Each partition of users builds histograms for the active nodes of all models (``tallies``).
2. Histograms are shuffled by model and node, summed, and searched for the best split (``splits``).
3. The driver collects one row per node and grows the trees (``runs``).

Folds and trials share these passes, and the users are stored once regardless of the model count.
Shuffle volume grows with the number of partitions, but the collected result does not.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    col,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from nextclick.arrow_steps import create_local_df, map_batches, map_batches_low_overhead
from nextclick.functions.arrays import array_literal
from nextclick.models.cuts import SplitCandidates, find_split_candidates
from nextclick.models.folds import run_folds_in_parallel
from nextclick.models.layout import (
    FIRST_STAGE_SCORES,
    FeatureLayout,
    collect_in_catalog_order,
)
from nextclick.models.runs import BoostingRun
from nextclick.models.settings import BoostingSettings
from nextclick.models.snapshots import SnapshotStore
from nextclick.models.splits import find_splits
from nextclick.models.tallies import (
    LEARNED,
    LOG_ODDS_SCALE,
    PASS_FIELDS,
    HISTOGRAM_SCHEMA,
    WATCHED,
    Grid,
    HistogramRequest,
    TrainingSpec,
    levels_column,
)
from nextclick.operators.joins import choose_partition_count
from nextclick.operators.labels import explode_labels
from nextclick.operators.pairs import draw_negatives
from nextclick.scratch import materialize, new_scratch_path
from nextclick.session import default_settings
from nextclick.sources.output import digest

logger = logging.getLogger(__name__)

MODEL = (
    "fit int, fold int, best_round int, fit_users bigint, "
    "train_curve array<double>, valid_curve array<double>"
)
NODE = (
    "fit int, fold int, round int, node int, "
    "input int, threshold double, gain double, lower int, upper int, value double"
)

# One configuration's fold models plus their early-stopping models. Task sizing counts each pair
# once per group of this many models. At the pair limit, a task's log odds take 200 MB.
_USUAL_MODELS = 10
_MAX_TASK_PAIRS = 5_000_000

# Histogram entries per aggregation task. A single large node may exceed the maximum. Idle cores
# get additional tasks as long as each task still has the minimum.
_MAX_TASK_ENTRIES = 1_000_000
_MIN_TASK_ENTRIES = 250_000

# A pass is a short job that does not benefit from AQE and never reuses its shuffle files.
PASS_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


class FitSpec(NamedTuple):
    """Specification of a model trained on all folds except ``fold``.

    With ``stop_on_fold``, that fold drives early stopping and both learning curves are recorded. A
    ``multiclass`` model uses the products as classes and requires an index-encoded candidate.
    """

    settings: BoostingSettings
    fold: int
    stop_on_fold: bool = False
    multiclass: bool = False


class _UserGroup(NamedTuple):
    """Count and fingerprint of the users sharing a fold, hash bucket (``lot``) and label count."""

    fold: int
    lot: int
    labels: int
    users: int
    fingerprint: int


class JointTrainer:
    """Trains multiple models jointly on encoded users with ``label`` and ``fold`` columns.

    Snapshots are written to ``state_dir``, by default in the cluster's shared scratch directory. A
    rerun with the same directory, users and fits resumes from the latest snapshot and produces
    identical trees.
    """

    def __init__(
        self,
        users: DataFrame,
        layout: FeatureLayout,
        fits: Sequence[FitSpec],
        state_dir: str | None = None,
    ) -> None:
        if len({(fit.settings.seed, fit.settings.max_bins) for fit in fits}) != 1:
            raise ValueError(
                "fits that share their passes must have one seed and one max_bins"
            )
        if any(fit.multiclass for fit in fits) and not layout.candidate_as_number:
            raise ValueError(
                "a multiclass fit needs a layout with the candidate as a number"
            )
        self._spark = users.sparkSession
        self._layout = layout
        self._fits = fits
        self._settings = settings = fits[0].settings
        feature_cols = [
            "feature_indices",
            "feature_values",
            *{FIRST_STAGE_SCORES}.intersection(users.columns),
        ]
        user_hash = xxhash64("userid", lit(settings.seed))
        bucket = pmod(user_hash, lit(100)).cast("int").alias("lot")
        self._users = users.select(
            "userid", "label", "fold", *feature_cols, user_hash.alias("key"), bucket
        )
        grouped = self._users.groupBy("fold", "lot", size("label"))
        group_stats = grouped.agg(
            F.count("*"), bit_xor(xxhash64("userid", "label", *feature_cols))
        )
        self._groups = sorted(map(_UserGroup._make, group_stats.collect()))

        snapshot_dir = state_dir or new_scratch_path(self._spark, "training")
        fingerprint = digest((self._groups, layout, fits, PASS_FIELDS))
        self._snapshots = SnapshotStore(self._spark, f"{snapshot_dir}/{fingerprint}")
        saved_state = self._snapshots.resume()
        if saved_state:
            self._grid = Grid(SplitCandidates(*saved_state["cuts"]), layout)
        else:
            self._grid = Grid(
                find_split_candidates(users, layout, settings.max_bins, settings.seed),
                layout,
            )

        # One run per fit, followed by the early-stopping runs that choose their round counts.
        self._runs = [self._new_run(fit) for fit in fits]
        self._twins = {
            fit_index: self._new_run(fit, fit.settings.stopping_percent)
            for fit_index, fit in enumerate(fits)
            if fit.settings.stopping_percent and not fit.stop_on_fold
        }
        self._runs += self._twins.values()
        self.passes = saved_state["passes"] if saved_state else 0
        for run, progress in zip(
            self._runs, saved_state["runs"] if saved_state else ()
        ):
            run.resume(progress)

    def run(self) -> JointTrainer:
        """Run training passes until every model has stopped."""
        try:
            if self._snapshots.users is None:
                self._store(self._first_state())
            with default_settings(self._spark, PASS_SETTINGS):
                last_snapshot_pass = self.passes
                while requests := self._requests():
                    self._make_pass(requests)
                    if self.passes % self._settings.passes_per_snapshot == 0:
                        last_snapshot_pass = self._store(self._snapshots.users)
                if last_snapshot_pass < self.passes:
                    self._store(self._snapshots.users)
        finally:
            self._snapshots.release()
        return self

    @staticmethod
    def run_together(trainers: Sequence[JointTrainer]) -> None:
        """Concurrently run trainers that can't share passes, to use the idle time between passes."""
        spark = trainers[0]._spark
        indices = range(len(trainers))
        with default_settings(spark, PASS_SETTINGS):
            run_folds_in_parallel(spark, lambda index: trainers[index].run(), indices)

    def models(self) -> DataFrame:
        """Return one ``MODEL`` row per fit. ``best_round`` is selected from ``valid_curve``."""
        rows = []
        for fit_index, (fit, run) in enumerate(zip(self._fits, self._runs)):
            curves = self._twins.get(fit_index, run).curves
            best_round = run.best_round if fit.stop_on_fold else len(run.trees)
            n_users = sum(
                group.users for group in self._groups if group.fold != fit.fold
            )
            train_valid_curves = curves.get(LEARNED, []), curves.get(WATCHED, [])
            rows.append((fit_index, fit.fold, best_round, n_users, *train_valid_curves))
        return create_local_df(self._spark, rows, MODEL)

    def nodes(self) -> DataFrame:
        """Return a materialized table with one ``NODE`` row per tree node. Round 0 is the prior.

        A pair goes to the ``upper`` child if its ``input`` exceeds the ``threshold``, otherwise to
        the ``lower`` child. Its log odds are the sum of ``value`` over the leaves it reaches.
        """
        return materialize(
            create_local_df(self._spark, self._node_rows(), NODE), "nodes"
        )

    def scores(self, held_out: bool = False) -> DataFrame:
        """Return the final ``log_odds`` of all products for each training user and ``fit``.

        Scores are read from the latest snapshot, so no trees are evaluated. With ``held_out``, each
        fit includes only the users in its held-out fold.
        """
        schema = (
            "userid string, label array<string>, fold int, fit int, levels array<int>"
        )
        folds = [fit.fold if held_out else None for fit in self._fits]
        users = self._read(["userid", "label", "fold"], range(len(folds)))
        unpacked = map_batches(users, partial(self._grid.unpack, folds), schema)
        log_odds = transform("levels", lambda quantized: quantized / LOG_ODDS_SCALE)
        return unpacked.withColumn("log_odds", log_odds).drop("levels")

    def score_counts(self) -> DataFrame:
        """Count ``pairs`` by ``fit``, target (``buy``) and log odds (``score``).

        Held-out pairs are counted separately and flagged by ``out``. This is enough to compute AUC.
        """
        schema = "fit int, out boolean, score double, buy int, pairs bigint"
        folds = [fit.fold for fit in self._fits]
        users = self._read(PASS_FIELDS, range(len(folds)))
        return map_batches(users, partial(self._grid.count, folds), schema)

    def _requests(self) -> list[HistogramRequest]:
        target_rounds = {
            fit_index: run.safe_round for fit_index, run in self._twins.items()
        }
        requests = (
            run.request(i, target_rounds.get(i, math.inf))
            for i, run in enumerate(self._runs)
        )
        return [request for request in requests if request]

    def _make_pass(self, requests: list[HistogramRequest]) -> None:
        def build_histograms(batch: list[HistogramRequest]) -> DataFrame:
            users = self._read(PASS_FIELDS, [request.model for request in batch])
            return map_batches_low_overhead(
                users, partial(self._grid.tally, batch), HISTOGRAM_SCHEMA
            )

        n_scans = min(self._n_scans(), len(requests))
        histograms = reduce(
            DataFrame.union,
            [build_histograms(requests[i::n_scans]) for i in range(n_scans)],
        )
        n_nodes = sum(len(request.buds) + 1 for request in requests)
        n_entries = self._n_tasks() * n_nodes * len(self._grid.cuts.inputs)
        n_tasks = min(self._n_summing_tasks(n_entries), n_nodes)
        split_results = find_splits(
            histograms, [run.role.settings for run in self._runs], n_tasks
        )
        for request in requests:
            self._runs[request.model].advance(split_results[request.model])
        self.passes += 1

    def _read(self, columns: Iterable[str], models: Sequence[int]) -> DataFrame:
        """Select ``columns`` and the log odds of ``models`` from the latest snapshot."""
        return self._snapshots.users.selectExpr(*columns, *map(levels_column, models))

    def _store(self, users: DataFrame) -> int:
        """Apply pending trees to the users' log odds, write a snapshot and return the pass count."""
        update_log_odds = partial(
            self._grid.advance, [run.recent() for run in self._runs]
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in users.dtypes)
        run_states = [run.progress() for run in self._runs]
        progress = {"passes": self.passes, "cuts": self._grid.cuts, "runs": run_states}
        self._snapshots.store(
            self.passes, map_batches(users, update_log_odds, schema), progress
        )
        for run in self._runs:
            run.mark_stored()
        n_rounds = max(len(run.trees) for run in self._runs)
        logger.info(
            "stored the training after %d passes and %d rounds", self.passes, n_rounds
        )
        return self.passes

    def _first_state(self) -> DataFrame:
        """Partition and pack the users, with zero log odds and a sampling rank for each pair.

        Positive pairs get rank 0, and negatives are ranked from 1 in a seeded random order.
        If no fit downsamples negatives, the ordering is skipped and all negatives get rank 1.
        """
        users = self._users.repartition(self._n_tasks(), "userid")
        if all(fit.settings.negative_percent == 100 for fit in self._fits):
            products = array_literal(self._layout.products, "string")
            is_negative = transform(
                products, lambda product: ~array_contains("label", product)
            )
            users = users.withColumn("draw_numbers", is_negative.cast("array<int>"))
        else:
            pairs = self._layout.candidates(users.select("userid", "label"))
            pairs_by_user = draw_negatives(pairs, 100, self._settings.seed).groupBy(
                "userid"
            )
            ranks = collect_in_catalog_order(col("draw_no") * (1 - col("buy")))
            users = users.join(
                pairs_by_user.agg(ranks.alias("draw_numbers")).hint("merge"), "userid"
            )
        zeros = f"unhex(repeat('0000', {len(self._layout.products)}))"
        log_odds_exprs = [
            f"{zeros} AS {levels_column(model)}" for model in range(len(self._runs))
        ]
        sorted_users = users.sortWithinPartitions("fold", "lot")
        fields = [*users.select("userid", "label").dtypes, *PASS_FIELDS.items()]
        packed = map_batches(
            sorted_users, self._grid.pack, ", ".join(map(" ".join, fields))
        )
        return packed.selectExpr("*", *log_odds_exprs)

    def _n_scans(self) -> int:
        """Return the number of parallel scans per pass.

        With many trials, extra scans keep cores busy. Unlike extra partitions, they add no histograms.
        """
        n_cores = self._spark.sparkContext.defaultParallelism
        return min(math.ceil(len(self._runs) / _USUAL_MODELS), math.ceil(n_cores / 2))

    def _n_tasks(self) -> int:
        n_pairs = sum(group.users for group in self._groups) * len(
            self._layout.products
        )
        n_model_groups = math.ceil(len(self._runs) / _USUAL_MODELS)
        n_tasks = choose_partition_count(
            self._spark, n_model_groups * n_pairs, _MAX_TASK_PAIRS
        )
        # A pass waits for its last task, so round up to full waves when tasks outnumber cores.
        n_cores = self._spark.sparkContext.defaultParallelism
        if n_tasks > n_cores:
            n_tasks = n_cores * math.ceil(n_tasks / n_cores)
        return max(math.ceil(n_tasks / self._n_scans()), 2)

    def _n_summing_tasks(self, n_entries: int) -> int:
        n_cores = self._spark.sparkContext.defaultParallelism
        n_usable_cores = min(n_cores, n_entries // _MIN_TASK_ENTRIES)
        return max(2, n_usable_cores, math.ceil(n_entries / _MAX_TASK_ENTRIES))

    def _new_run(self, fit: FitSpec, holdout_percent: int = 0) -> BoostingRun:
        settings = fit.settings
        eligible_groups = [group for group in self._groups if group.fold != fit.fold]
        train_groups = [
            group for group in eligible_groups if group.lot >= holdout_percent
        ]
        n_positive, n_negative = self._class_sizes(
            train_groups, settings.negative_percent
        )
        class_counts = [(n_positive, n_negative)]
        curves = []
        if holdout_percent or fit.stop_on_fold:
            valid_groups = set(
                eligible_groups if holdout_percent else self._groups
            ).difference(train_groups)
            class_counts.append(self._class_sizes(list(valid_groups), 100))
            curves = [WATCHED] if holdout_percent else [WATCHED, LEARNED]
        can_train = all(
            n_pos and (n_neg or fit.multiclass) for n_pos, n_neg in class_counts
        )

        positive_weight = (
            n_negative / max(n_positive, 1) if settings.balance_classes else 1.0
        )
        spec = TrainingSpec(
            settings, fit.fold, holdout_percent, fit.multiclass, positive_weight
        )
        log_odds = [math.log((n_positive * positive_weight + 0.5) / (n_negative + 0.5))]
        if fit.multiclass and self._layout.products:
            log_odds = self._class_priors(spec)
        product_features = range(
            self._layout.n_user_inputs, self._layout.first_score_input
        )
        product_splits = [
            i
            for i, feature in enumerate(self._grid.cuts.inputs)
            if feature in product_features
        ]
        return BoostingRun(
            spec, log_odds, product_splits, curves, settings.trees if can_train else 0
        )

    def _class_sizes(
        self, groups: Sequence[_UserGroup], percent: int
    ) -> tuple[int, int]:
        """Count positive and negative pairs, keeping ``percent`` of each user's negatives."""
        n_products = len(self._layout.products)
        n_negative = sum(
            group.users * ((n_products - group.labels) * percent // 100)
            for group in groups
        )
        return sum(group.users * group.labels for group in groups), n_negative

    def _class_priors(self, spec: TrainingSpec) -> list[float]:
        train_users = self._users.filter(
            f"fold != {spec.fold} AND lot >= {spec.aside_percent}"
        )
        class_counts = dict(
            explode_labels(train_users).groupBy("product_id").count().collect()
        )
        smoothed = [
            class_counts.get(product, 0) + 0.5 for product in self._layout.products
        ]
        total = sum(smoothed)
        return [math.log(count / total) for count in smoothed]

    def _node_rows(self) -> Iterator[tuple]:
        features, thresholds = self._grid.cuts
        for fit_index, (fit, run) in enumerate(zip(self._fits, self._runs)):
            for round_no, tree in enumerate([run.prior, *run.trees]):
                key = fit_index, fit.fold, round_no
                for i, (node, split, gain) in enumerate(
                    zip(tree.parents, tree.cuts, tree.gains)
                ):
                    yield *key, node, features[split], thresholds[
                        split
                    ], gain, 2 * i + 1, 2 * i + 2, None
                for leaf, value in zip(tree.leaves(), tree.values):
                    yield *key, leaf, None, None, None, None, None, value / LOG_ODDS_SCALE
