"""Tests for distributing training across tasks, sharing passes between fits, and resuming."""

import gc
from dataclasses import replace
from itertools import count, product

import pytest
from pyspark.sql.functions import spark_partition_id, transform, translate

from nextclick.models import fitting
from nextclick.models.fitting import FitSpec, JointTrainer
from nextclick.models.layout import FeatureLayout
from nextclick.models.settings import BoostingSettings
from nextclick.session import forced_settings
from tests.test_trees import (
    N_FEATURES,
    N_FOLDS,
    N_USERS,
    PRODUCTS,
    create_encoded_users_df,
)

LAYOUT = FeatureLayout(N_FEATURES, PRODUCTS)
SETTINGS = BoostingSettings(trees=6, max_leaves=5, lambda_l1=0.5, passes_per_snapshot=4)
FITS = [FitSpec(SETTINGS, fold) for fold in range(N_FOLDS)]


def outcome(trainer):
    dfs = trainer.models(), trainer.nodes()
    return [sorted(df.filter(f"fit < {N_FOLDS}").collect()) for df in dfs]


@pytest.fixture(scope="module")
def undisturbed(spark):
    return JointTrainer(create_encoded_users_df(spark), LAYOUT, FITS).run()


@pytest.fixture
def before_each_pass(monkeypatch):
    find_splits = fitting.find_splits

    def install_hook(hook):
        pass_counter = count()

        def find_splits_with_hook(histograms_df, *args):
            hook(next(pass_counter), histograms_df)
            return find_splits(histograms_df, *args)

        monkeypatch.setattr(fitting, "find_splits", find_splits_with_hook)

    return install_hook


def test_each_fit_uses_all_partitions_without_duplicating_users(
    spark, undisturbed, before_each_pass, monkeypatch, tmp_path
):
    root_rows = []

    def record_roots(pass_idx, histograms_df):
        if pass_idx == 0:
            root_rows.extend(
                histograms_df.select(
                    "model", spark_partition_id(), "second_total"
                ).collect()
            )

    before_each_pass(record_roots)
    monkeypatch.setattr(fitting, "_MAX_TASK_PAIRS", N_USERS * len(PRODUCTS) // 5)
    trainer = JointTrainer(
        create_encoded_users_df(spark), LAYOUT, FITS, str(tmp_path)
    ).run()
    assert sorted(row[:2] for row in root_rows) == list(
        product(range(2 * N_FOLDS), range(5))
    )
    for model in range(2 * N_FOLDS):
        hessian_sums = [row.second_total for row in root_rows if row.model == model]
        assert 0 < min(hessian_sums) and max(hessian_sums) < sum(hessian_sums) / 2
    (snapshot_path,) = tmp_path.glob("*/pass-*/users")
    assert spark.read.parquet(str(snapshot_path)).count() == N_USERS
    assert outcome(trainer) == outcome(undisturbed)


def test_trials_share_passes_without_affecting_each_other(spark, undisturbed):
    variants = [
        replace(SETTINGS, lambda_l2=n, negative_percent=100 - 10 * n) for n in range(3)
    ]
    fits = FITS + [
        FitSpec(settings, fold) for settings in variants for fold in range(N_FOLDS)
    ]
    trainer = JointTrainer(create_encoded_users_df(spark), LAYOUT, fits).run()
    assert outcome(trainer) == outcome(undisturbed)
    assert trainer.passes <= undisturbed.passes + SETTINGS.trees


def test_interrupted_training_resumes_from_latest_snapshot(
    spark, undisturbed, before_each_pass, tmp_path
):
    def interrupt(pass_idx, _):
        if pass_idx == 6:
            raise InterruptedError("stopped by the test")

    users_df = create_encoded_users_df(spark)
    resumed_passes = []
    before_each_pass(interrupt)
    with pytest.raises(InterruptedError):
        JointTrainer(users_df, LAYOUT, FITS, str(tmp_path)).run()
    before_each_pass(lambda pass_idx, _: resumed_passes.append(pass_idx))
    for _ in range(2):
        assert outcome(
            JointTrainer(users_df, LAYOUT, FITS, str(tmp_path)).run()
        ) == outcome(undisturbed)
        assert len(resumed_passes) == undisturbed.passes - 4

    swapped_labels = transform("label", lambda label: translate(label, "ab", "ba"))
    relabelled_df = users_df.withColumn("label", swapped_labels)
    assert JointTrainer(relabelled_df, LAYOUT, FITS, str(tmp_path)).passes == 0
    assert JointTrainer(users_df, LAYOUT, FITS[:1], str(tmp_path)).passes == 0


def test_concurrently_grown_trees_take_about_one_pass_each(undisturbed):
    assert (
        undisturbed.nodes().filter("round = 1 AND input IS NULL").count() > 3 * N_FOLDS
    )
    assert undisturbed.passes <= 2 * SETTINGS.trees + 2


def test_multiple_zero_value_trees_finish_in_one_pass(spark):
    settings = replace(
        SETTINGS, trees=120, patience=120, lambda_l1=3, passes_per_snapshot=25
    )
    trainer = JointTrainer(
        create_encoded_users_df(spark),
        LAYOUT,
        [FitSpec(settings, 0, stop_on_fold=True)],
    ).run()
    curve = trainer.models().first().train_curve
    nonzero_rounds = {
        row["round"] for row in trainer.nodes().filter("value != 0").collect()
    }
    changed_rounds = {n + 1 for n in range(1, len(curve)) if curve[n] != curve[n - 1]}
    assert (
        len(curve) == 120
        and set() < changed_rounds <= nonzero_rounds
        and trainer.passes < 70
    )


def test_rejects_incompatible_fits(spark):
    with pytest.raises(ValueError, match="one seed"):
        JointTrainer(
            create_encoded_users_df(spark),
            LAYOUT,
            [*FITS, FitSpec(replace(SETTINGS, seed=1), 0)],
        )
    with pytest.raises(ValueError, match="as a number"):
        JointTrainer(
            create_encoded_users_df(spark),
            LAYOUT,
            [FitSpec(SETTINGS, 0, multiclass=True)],
        )


def test_pairs_are_ranked_only_when_a_fit_samples_negatives(
    spark, undisturbed, monkeypatch
):
    sampling_fit = FitSpec(replace(SETTINGS, negative_percent=50), 0)
    trainer = JointTrainer(
        create_encoded_users_df(spark), LAYOUT, [*FITS, sampling_fit]
    ).run()
    assert outcome(trainer) == outcome(undisturbed)
    monkeypatch.delattr(fitting, "draw_negatives")
    assert (
        JointTrainer(create_encoded_users_df(spark), LAYOUT, FITS)
        ._first_state()
        .count()
        == N_USERS
    )


def test_training_tasks_exclude_loaded_modules_from_gc(spark, monkeypatch):
    class GcCheckingGrid(fitting.Grid):
        def tally(self, requests, batches):
            if not gc.get_freeze_count():
                raise RuntimeError("every task would end with a full collection")
            return super().tally(requests, batches)

    monkeypatch.setattr(fitting, "Grid", GcCheckingGrid)
    assert (
        JointTrainer(
            create_encoded_users_df(spark),
            LAYOUT,
            [FitSpec(replace(SETTINGS, trees=1), 0)],
        )
        .run()
        .passes
    )


def test_task_count_is_multiple_of_parallelism_regardless_of_file_splits(
    spark, before_each_pass, monkeypatch
):
    task_counts = set()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    before_each_pass(
        lambda _, histograms_df: task_counts.add(histograms_df.rdd.getNumPartitions())
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    monkeypatch.setattr(fitting, "_MAX_TASK_PAIRS", N_USERS * len(PRODUCTS) // 4)
    with forced_settings(spark, {split_size_key: "1000"}):
        JointTrainer(
            create_encoded_users_df(spark),
            LAYOUT,
            [FitSpec(replace(SETTINGS, trees=1), 0)],
        ).run()
        assert spark.conf.get(split_size_key) == "1000"
    assert task_counts == {6}


def test_histogram_aggregation_uses_idle_cores(spark, undisturbed, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    sizes = [1000, 1_200_000, 2_400_000, 30_000_000]
    assert [undisturbed._n_summing_tasks(n_entries) for n_entries in sizes] == [
        2,
        4,
        8,
        30,
    ]
