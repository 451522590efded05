"""Tests for training and scoring, evaluated on held-out users of a log with a known pattern."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Word2Vec
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from nextclick.config import DEFAULT_RULES
from nextclick.models.folds import FoldModels
from nextclick.models.settings import BoostingSettings
from nextclick.models.validation import TrialScores
from nextclick.plans import modelling, training_sets, users
from nextclick.plans.common import read_training_data
from nextclick.plans.training_sets_sql import BUILD_TRAINING_SET, TRAINING_PAIRS
from tests.compare import assert_equals_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import A, B, C, D, click, make_edge_case_tables, view, write_tables

FAST_SETTINGS = BoostingSettings(trees=2, max_depth=6, feature_share=1)
EARLY_STOPPING_SETTINGS = BoostingSettings(patience=10, min_improvement=0)


@pytest.fixture(scope="module")
def sample_data(spark, sample_dir):
    return read_training_data(spark, sample_dir, DEFAULT_RULES)


def hit_rate(pairs, score_col):
    """Compute the mean per-user top-3 hit rate of scored pairs."""
    labels_by_user = defaultdict(list)
    for row in sorted(pairs, key=lambda row: (-row[score_col], row.product_id)):
        labels_by_user[row.userid].append(row.buy)
    return mean(
        sum(labels[:3]) / min(sum(labels), 3) for labels in labels_by_user.values()
    )


def compute_spark_ml_auc(scored):
    options = {"rawPredictionCol": "score", "labelCol": "buy", "numBins": 0}
    return BinaryClassificationEvaluator(**options).evaluate(scored)


def get_last_round_per_fold(recommender):
    return dict(recommender.fitted.nodes.groupBy("fold").max("round").collect())


def test_model_inputs_match_training_set(spark, messy_dir):
    data = read_training_data(spark, messy_dir, DEFAULT_RULES)
    pairs = []
    for row in data.space.layout.pairs(data.users).collect():
        nonzero = {
            i: value for i, value in enumerate(row.features.toArray().tolist()) if value
        }
        pairs.append(
            (row.userid, row.product_id, row.buy, list(nonzero), list(nonzero.values()))
        )
    assert_same_rows(pairs, fetch_sql_rows(messy_dir, BUILD_TRAINING_SET))

    expected_folds = training_sets.group_folds(spark, messy_dir).select(
        "userid", "fold"
    )
    assert_same_rows(
        data.users.select("userid", "fold").collect(), expected_folds.collect()
    )


def test_validation_fold_is_excluded_from_training(spark):
    rows = [(fold, Vectors.dense(fold), int(fold == 2)) for fold in range(5)] * 20
    examples = spark.createDataFrame(rows, ["fold", "features", "buy"])
    scored = FoldModels.fit(
        DecisionTreeClassifier(labelCol="buy"), examples
    ).out_of_fold(examples)
    assert [row.probs[1] for row in scored.filter("buy = 1").collect()] == [0.0] * 20


def test_cross_validation_report_matches_out_of_fold_scores(
    spark, planted_dir, tmp_path
):
    weak_settings = BoostingSettings(trees=1, max_depth=3, row_share=1, feature_share=1)
    scored = modelling.out_of_fold_scores(spark, planted_dir, learner=weak_settings)
    assert_equals_sql(scored.drop("fold", "score"), planted_dir, TRAINING_PAIRS)
    pairs = scored.collect()
    report = modelling.cross_validate_recommender(
        spark, planted_dir, str(tmp_path), settings=weak_settings
    )
    assert sorted(row[:4] for row in report.collect()) == [
        (n, 60, 720, 180) for n in range(5)
    ]
    for row in report.collect():
        expected_auc = compute_spark_ml_auc(scored.filter(col("fold") == row.fold))
        expected_hit_rate = hit_rate(
            [pair for pair in pairs if pair.fold == row.fold], "score"
        )
        assert (row.valid_auc, row.hit_rate) == pytest.approx(
            (expected_auc, expected_hit_rate)
        )
    overall_hit_rate = json.loads((tmp_path / "report.json").read_text())[
        "out_of_fold_hit_rate"
    ]
    assert overall_hit_rate == pytest.approx(hit_rate(pairs, "score"))


def test_test_set_scores_are_averaged_across_fold_models(spark, planted_dir):
    rows = modelling.fold_average_scores(
        spark, planted_dir, learner=FAST_SETTINGS
    ).collect()
    assert len(rows) == 40 * 12
    for row in rows:
        assert len(row.fold_scores) == 5
        assert 0 <= min(row.fold_scores) <= max(row.fold_scores) <= 1
        assert row.score == pytest.approx(mean(row.fold_scores))
    identical_user_scores = [
        sorted(row[1:] for row in rows if row.userid == user) for user in ("t1", "t13")
    ]
    assert identical_user_scores[0] == identical_user_scores[1]


def test_both_stacking_stages_learn_the_pattern(spark, planted_dir):
    rows = modelling.stacked_scores(spark, planted_dir).collect()
    train = [row for row in rows if row.dataset == "train"]
    assert len(train) == 300 * 12
    assert [row.buy for row in rows if row.dataset == "test"] == [None] * 40 * 12
    assert min(hit_rate(train, "first_score"), hit_rate(train, "stacked_score")) >= 0.9


def test_first_stage_score_ranks_high_in_feature_importance(spark, sample_dir):
    rows = (
        modelling.feature_importance(spark, sample_dir, settings=FAST_SETTINGS)
        .sort("rank")
        .collect()
    )
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.splits, row.feature))
    assert "pred_score" in [row.feature for row in rows[:5]]


def load_best_settings(output_dir, trials):
    (best_trial,) = [row for row in trials if row.is_best]
    assert best_trial == max(trials, key=lambda row: row.hit_rate)
    return best_trial, BoostingSettings(
        **json.loads((output_dir / modelling.BEST_SETTINGS).read_text())
    )


def test_regularization_reduces_overfitting(spark, sample_dir, tmp_path):
    base_settings = BoostingSettings(trees=25, stopping_percent=0)
    options = {"settings": base_settings, "trials_per_phase": 2}
    trials = modelling.tune_regularization(
        spark, sample_dir, str(tmp_path), **options
    ).collect()
    phases = ["plain", "random", "random", "guided", "guided"]
    assert [row[:2] for row in trials] == list(enumerate(phases))
    baseline_gap, *regularized_gaps = [row.train_auc - row.valid_auc for row in trials]
    assert trials[0][2:4] == (0, 0) and baseline_gap > max(regularized_gaps)
    best_trial, saved_settings = load_best_settings(tmp_path, trials)
    assert saved_settings == replace(
        base_settings, lambda_l1=best_trial.lambda_l1, lambda_l2=best_trial.lambda_l2
    )


def test_feature_sets_are_compared_on_all_users(spark, planted_dir):
    main, devices, embedded = modelling.compare_feature_sets(
        spark, planted_dir
    ).collect()
    assert (devices.n_features, embedded.n_features) == (
        main.n_features + 8,
        main.n_features + 50,
    )
    assert all(
        row.users == 300 and row.hit_rate >= 0.9 for row in (main, devices, embedded)
    )


def test_negative_ratios_are_compared_on_full_catalog(spark, planted_dir, monkeypatch):
    original_run = TrialScores.run
    used_settings = set()

    def spy_run(users, layout, variants):
        used_settings.update(
            replace(settings, negative_percent=100) for settings in variants
        )
        return original_run(users, layout, variants)

    monkeypatch.setattr(TrialScores, "run", spy_run)
    rows = modelling.compare_negative_ratios(spark, planted_dir).collect()
    assert used_settings == {BoostingSettings()}
    assert [row[:3] for row in rows] == [(10, 900, 0), (30, 900, 600), (100, 900, 2700)]
    # 10% of nine negatives rounds down to 0, so all scores tie and every user gets the lowest IDs.
    assert rows[0].hit_rate == pytest.approx(0.25)
    assert rows[2].hit_rate >= 0.9


def test_class_unseen_in_training_has_zero_probability(spark, worked_dir):
    scored = modelling.multiclass_scores(spark, worked_dir).filter("userid = 'u2'")
    probs = dict(scored.select("product_id", "prob").collect())
    assert (probs[B], probs[C], probs[A] + probs[D]) == pytest.approx((0, 0, 1))


def test_embedding_similarity_correlates_with_cooccurrence(spark, large_sample_dir):
    sequence_rows = sorted(users.product_sequences(spark, large_sample_dir).collect())
    cooccurrences = Counter(
        frozenset((row.product_id, next_row.product_id))
        for row, next_row in zip(sequence_rows, sequence_rows[1:])
        if row.userid == next_row.userid
    )
    products = modelling.product_embeddings(spark, large_sample_dir).collect()
    assert dict(row[:2] for row in products) == Counter(
        row.product_id for row in sequence_rows
    )

    frequent = [
        (*row[:2], row[2] / np.linalg.norm(row[2])) for row in products if row[1] >= 200
    ]
    similarities = [
        (u @ v, cooccurrences[frozenset((a, b))] / (n_a * n_b))
        for a, n_a, u in frequent
        for b, n_b, v in frequent
        if a < b
    ]
    assert np.corrcoef(np.array(similarities).T)[0, 1] > 0.4


def test_user_embedding_is_mean_of_known_product_vectors(spark, tmp_path):
    histories = {"u1": [A, A, B], "u2": [B]}, {"t1": [A, C, A, B], "t2": [C]}
    train, test = [
        [
            click(user, 20200401, product)
            for user, products in log.items()
            for product in products
        ]
        for log in histories
    ]
    tables = {
        "train_log": [*train, click("u1", 20200425, C)],
        "test_log": [*test, view("t3", 1)],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    rows = modelling.sequence_embeddings(spark, data_dir, f"{tmp_path}/out").collect()
    saved_rows = spark.read.parquet(f"{tmp_path}/out/product_vectors").collect()
    vectors = {row.product_id: np.array(row.embedding) for row in saved_rows}
    assert set(vectors) == {A, B}
    mean_vector = (2 * vectors[A] + vectors[B]) / 3
    assert {row.userid: (row.known_products, row.embedding) for row in rows} == {
        "u1": (3, pytest.approx(mean_vector)),
        "u2": (1, pytest.approx(vectors[B])),
        "t1": (3, pytest.approx(mean_vector)),
        "t2": (0, [0.0] * 50),
        "t3": (0, [0.0] * 50),
    }


def test_word2vec_trains_on_history_only_with_multiple_partitions(
    spark, messy_dir, tmp_path, monkeypatch
):
    original_fit, corpora = Word2Vec.fit, []

    def spy_fit(estimator, corpus):
        corpora.append(corpus.collect())
        assert estimator.getNumPartitions() == corpus.rdd.getNumPartitions() > 1
        return original_fit(estimator, corpus)

    monkeypatch.setattr(Word2Vec, "fit", spy_fit)
    history = [
        row
        for row in make_edge_case_tables()["train_log"]
        if (row["logdate"] or 0) < 20200421
    ]
    for data_dir in (messy_dir, write_tables(tmp_path, {"train_log": history[::-1]})):
        modelling.product_embeddings(spark, data_dir)
    assert corpora[0] == corpora[1] != []


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (modelling.cross_validate_recommender, 5),
        (modelling.train_click_model, 0),
        (modelling.train_fold_ensemble, 5),
        (modelling.train_multiclass_ensemble, 5),
        (modelling.score_with_learners, 0),
        (modelling.stacked_scores, 0),
        (modelling.feature_importance, 0),
        (modelling.multiclass_scores, 0),
        (modelling.sequence_embeddings, 0),
    ],
)
def test_jobs_handle_empty_logs(spark, empty_dir, job, n_rows):
    assert len(job(spark, empty_dir).collect()) == n_rows
