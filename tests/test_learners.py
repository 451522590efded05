"""Tests for k-fold training with Spark ML classifiers and for the hit rate evaluator."""

import json
import math
from statistics import mean

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from nextclick.config import DEFAULT_RULES, N_FOLDS
from nextclick.models.validation import HitRateEvaluator
from nextclick.plans import modelling
from nextclick.plans.common import read_train_and_test
from nextclick.plans.training_sets_sql import TRAINING_PAIRS
from tests.compare import assert_equals_sql, assert_same_rows
from tests.test_models import hit_rate


@pytest.fixture(scope="module")
def planted(spark, planted_dir):
    """Encode the train and test users once and patch the jobs to reuse them."""
    data, test_users = read_train_and_test(spark, planted_dir, DEFAULT_RULES)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(modelling, "read_train_and_test", lambda *_: (data, test_users))
        patch.setattr(modelling, "read_training_data", lambda *_: data)
        yield data, test_users


@pytest.mark.parametrize(
    "learner",
    [
        lambda: LogisticRegression(maxIter=5),
        lambda: GBTClassifier(maxIter=2, maxDepth=2, seed=1),
    ],
    ids=["logistic", "boosted"],
)
def test_fold_scores_match_directly_fitted_classifier(
    spark, planted_dir, planted, learner
):
    data, test_users = planted
    build_pairs = data.space.layout.pairs
    estimator = learner().setLabelCol("buy")
    reference_model = estimator.fit(
        build_pairs(data.users.filter("fold != 3")).select("features", "buy")
    )

    def get_expected_scores(users):
        scored = reference_model.transform(build_pairs(users)).collect()
        return [
            (row.userid, row.product_id, float(row.probability[1])) for row in scored
        ]

    oof_scores = modelling.out_of_fold_scores(spark, planted_dir, learner=estimator)
    assert_equals_sql(oof_scores.drop("fold", "score"), planted_dir, TRAINING_PAIRS)
    actual = oof_scores.filter("fold = 3").drop("buy", "fold").collect()
    assert_same_rows(actual, get_expected_scores(data.users.filter("fold = 3")))
    averaged = modelling.fold_average_scores(
        spark, planted_dir, learner=estimator
    ).collect()
    assert_same_rows(
        [(*row[:2], row.fold_scores[3]) for row in averaged],
        get_expected_scores(test_users),
    )
    assert all(row.score == pytest.approx(mean(row.fold_scores)) for row in averaged)


def test_hit_rate_evaluator_matches_hand_computed_values(spark, tmp_path):
    rows = [("u1", product, int(product in "ad"), 0.5) for product in "abcd"]
    rows += [
        ("u2", product, int(product != "e"), float(n))
        for n, product in enumerate("abcde")
    ]
    rows.append(("u3", "a", 0, 1.0))
    pairs = spark.createDataFrame(rows, ["userid", "product_id", "buy", "score"])
    assert HitRateEvaluator().evaluate(pairs) == pytest.approx((1 / 2 + 2 / 3) / 2)
    assert math.isnan(HitRateEvaluator().evaluate(pairs.filter("buy = 0")))
    HitRateEvaluator(k=1).save(f"{tmp_path}/evaluator")
    assert HitRateEvaluator.load(f"{tmp_path}/evaluator").evaluate(pairs) == 1 / 2


def test_spark_cross_validator_maximizes_hit_rate(planted):
    data = planted[0]
    tree = DecisionTreeClassifier(labelCol="buy", seed=1)
    cv_model = CrossValidator(
        estimator=tree,
        estimatorParamMaps=ParamGridBuilder().addGrid(tree.maxDepth, [0, 12]).build(),
        evaluator=HitRateEvaluator(scoreCol="probability"),
        numFolds=N_FOLDS,
        foldCol="fold",
        parallelism=2,
    ).fit(data.space.layout.pairs(data.users))
    assert (
        cv_model.avgMetrics[0] == pytest.approx(0.25) and cv_model.avgMetrics[1] > 0.6
    )
    assert cv_model.bestModel.getMaxDepth() == 12
