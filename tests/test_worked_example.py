"""Check job results on a small log against hand-computed values."""

import json
import math
import random

import pytest

from nextclick.config import LogRules
from nextclick.plans import (
    encoding,
    evaluation,
    popularity,
    profiling,
    training_sets,
    users,
)
from tests.compare import assert_same_rows
from tests.made_up import (
    A,
    B,
    C,
    D,
    E,
    click,
    make_edge_case_tables,
    view,
    make_worked_example_tables,
    write_tables,
)


def get_non_empty_features(row):
    return {
        name: value
        for name, value in row.asDict().items()
        if value and name != "userid"
    }


def test_user_features(spark, worked_dir):
    features_df = (
        users.user_features(spark, worked_dir)
        .filter("dataset = 'train'")
        .drop("dataset")
    )
    assert {
        row.userid: get_non_empty_features(row) for row in features_df.collect()
    } == {
        "u1": {
            "ever_buy_cnt": 2,
            "ever_buy_18_cnt": 1,
            "ever_buy_19_cnt": 1,
            "ever_buy_day_min": 2,
            "ever_buy_day_max": 20,
            "ever_buy_type_hczoi_good_best_cnt": 2,
            "ever_buy_type_hczoi_good_trip_cnt": 1,
            "accident_eb_cnt": 2,
            "travel_eb_cnt": 1,
            "title_cnt": 2,
            "ever_buy": [A, B],
            "city_sort": [1, 3],
            "title_list": ["境内旅游意外险", "综合意外险"],
            "label": [A, D],
        },
        "u2": {
            "title_cnt": 1,
            "city_sort": [2],
            "title_list": ["首页"],
            "label": [A, B, C, D],
        },
        "u3": {
            "ever_buy_cnt": 1,
            "ever_buy_20_cnt": 1,
            "ever_buy_day_min": 10,
            "ever_buy_day_max": 10,
            "ever_buy_type_hczoi_good_estate_cnt": 1,
            "pet_eb_cnt": 1,
            "title_cnt": 2,
            "ever_buy": [C],
            "city_sort": [4],
            "title_list": ["青岭萌宠险", "首页"],
        },
    }


def test_catalog_excludes_products_clicked_only_by_new_users(spark, worked_dir):
    products_df = profiling.label_window_products(spark, worked_dir).select(
        "product_id", "in_catalog"
    )
    assert dict(products_df.collect()) == {A: True, B: True, C: True, D: True, E: False}


def test_training_pairs_and_weights(spark, worked_dir):
    positives = [("u1", A), ("u1", D), ("u2", A), ("u2", B), ("u2", C), ("u2", D)]
    expected = [(*pair, 1, 1.0) for pair in positives] + [
        ("u1", B, 0, 3.0),
        ("u1", C, 0, 3.0),
    ]
    assert_same_rows(training_sets.class_weights(spark, worked_dir).collect(), expected)


def test_hit_rate_differs_from_precision_and_recall(spark, worked_dir):
    scores = popularity.popularity_hit_rate(spark, worked_dir).collect()
    assert_same_rows(scores, [("offline", 2, 4, 0.75), ("online", 0, 0, None)])


def test_backtest_matches_single_cutoff_runs(spark, worked_dir):
    rows = popularity.popularity_backtest(spark, worked_dir).collect()
    backtest = {row.cutoff: row for row in rows}
    for cutoff in (20200405, 20200421, 20200424):
        expected = popularity.popularity_hit_rate(
            spark, worked_dir, LogRules(cutoff=cutoff)
        ).first()
        assert backtest[cutoff].users == expected.users
        assert backtest[cutoff].hit_rate == pytest.approx(expected.hit_rate)


def test_prunes_features_at_or_below_user_frequency_threshold(spark, tmp_path):
    titles = ["rare"] * 2 + ["enough"] * 3 + ["common"] * 1995
    train_rows = [
        view(f"u{i}", 20200401, title=title) for i, title in enumerate(titles)
    ]
    test_rows = [
        view("t", 20200401, title=title) for title in ("rare", "enough", "new")
    ]
    data_dir = write_tables(
        tmp_path / "data", {"train_log": train_rows * 2, "test_log": test_rows}
    )
    matrix_df = encoding.pruned_feature_matrix(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        matrix_df.filter("dataset = 'test'").drop("dataset", "userid").collect(),
        [("city_sort_4", 0, 1), ("title_cnt", 1, 3), ("title_list_enough", 3, 1)],
    )
    report = json.loads((tmp_path / "out/report.json").read_text())
    assert report == {"features_found": 27, "features_dropped": 23, "features_kept": 4}


def test_label_window_does_not_leak_into_features(spark, worked_dir, tmp_path):
    label_clicks = [
        click(user, 20200429, E, title="少儿驾车", city="Bing")
        for user in ("u1", "u3", "t1")
    ]
    modified_dir = write_tables(
        tmp_path,
        {
            name: rows + label_clicks
            for name, rows in make_worked_example_tables().items()
        },
    )
    assert_same_rows(
        encoding.pruned_feature_matrix(spark, modified_dir).collect(),
        encoding.pruned_feature_matrix(spark, worked_dir).collect(),
    )


@pytest.mark.parametrize(
    "job",
    [
        training_sets.sample_negatives,
        training_sets.shuffle_pairs,
        training_sets.group_folds,
    ],
)
def test_randomized_jobs_are_independent_of_row_order_and_partitioning(
    spark, messy_dir, tmp_path, request, job
):
    rows = make_edge_case_tables()["train_log"]
    random.Random(1).shuffle(rows)
    expected = job(spark, messy_dir).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        job(spark, write_tables(tmp_path, {"train_log": rows})).collect(), expected
    )


def test_associations(spark, worked_dir):
    # Of the two labelled users, only u1 has historical clicks. Both have labels A and D.
    expected_product_rows = [
        (source, label, 1, 1, 2, 1.0, 1.0) for source in (A, B) for label in (A, D)
    ]
    assert_same_rows(
        profiling.product_association(spark, worked_dir).collect(),
        expected_product_rows,
    )
    rule_association_df = profiling.rule_association(spark, worked_dir)
    expected_rule_rows = [
        (rule, label, 1.0) for rule in ("accident", "travel") for label in (A, D)
    ]
    assert_same_rows(
        rule_association_df.select("rule_name", "product_id", "lift").collect(),
        expected_rule_rows,
    )


def test_label_distribution_includes_historical_popularity(spark, worked_dir):
    # The second historical event for B is a banner event, so it does not count as a click.
    assert_same_rows(
        profiling.label_distribution(spark, worked_dir).collect(),
        [
            (A, 2, 1, 2 / 6, 2 / 6, 2, 1),
            (D, 2, 2, 2 / 6, 4 / 6, 0, 4),
            (B, 1, 3, 1 / 6, 5 / 6, 1, 2),
            (C, 1, 4, 1 / 6, 6 / 6, 1, 3),
        ],
    )


def test_representative_devices(spark, worked_dir):
    columns = [
        "userid",
        "uaos_mode",
        "nettype_mode",
        "uaos_frequent",
        "nettype_frequent",
    ]
    assert_same_rows(
        users.representative_category(spark, worked_dir).select(columns).collect(),
        [
            ("u1", "iOS", "wifi", "Android", "wifi"),
            ("u2", "Win", "4G", "Win", "4G"),
            ("u3", "Android", "\\N", "Android", "\\N"),
        ],
    )
    one_hot_rows = (
        encoding.one_hot_devices(spark, worked_dir)
        .filter("userid IN ('u1', 't1')")
        .collect()
    )
    assert len(one_hot_rows) == 2 * 6
    assert {(row.userid, row.feature) for row in one_hot_rows if row.flag} == {
        ("u1", "uaos_mode_iOS"),
        ("u1", "nettype_mode_wifi"),
        ("t1", "nettype_mode_\\N"),
    }


def test_encodes_test_users_with_train_vocabulary(spark, worked_dir):
    # City tiers 1 to 4 are indexed first, then product A. All test titles are out of vocabulary.
    encoded_rows = encoding.multi_hot_apply(spark, worked_dir).collect()
    assert_same_rows(encoded_rows, [("t1", [0, 4], 1), ("t2 ", [3], 1)])


# The labels are A and D for u1, and A to D for u2. The class order is C, A, a retired product, B.
INPUT_SCORE_TABLES = {
    "pair_scores": [
        *[
            ("u1", product, 0, score)
            for product, score in zip((A, B, C, D), (4, 3, 2, 1))
        ],
        ("u1", A, 1, None),
    ],
    "class_scores": [("u1", 0, [0.1, 0.7, 0.0, 0.2]), ("u1", 1, [0.1, 0.3, 0.4, 0.2])],
}
EXPECTED_METRICS = {
    evaluation.precision_at_3: [(1, 1, 1 / 3)],
    evaluation.multiclass_log_loss: [(1, 1, math.log(2))],
    evaluation.hit_rate_by_segment: [(1, True, 1, 0.5, 0.5), (2, False, 1, 0.0, 1.0)],
    evaluation.fold_positives: [
        (0, "u1", A, True),
        (0, "u1", D, True),
        (1, "u1", A, False),
        (1, "u1", D, False),
    ],
    evaluation.product_hit_report: [
        (A, 1, 2, 1, 1.0, 0.5),
        (B, 1, 1, 0, 0.0, 0.0),
        (C, 1, 1, 0, 0.0, 0.0),
        (D, 0, 2, 0, None, 0.0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_METRICS)
def test_evaluation_metrics_for_precomputed_scores(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, make_worked_example_tables() | INPUT_SCORE_TABLES)
    assert_same_rows(job(spark, data_dir).collect(), EXPECTED_METRICS[job])
