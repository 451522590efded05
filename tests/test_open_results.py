"""Test invariants of jobs that use randomness, approximation or arbitrary tie-breaking."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor

from nextclick.operators import sketches
from nextclick.plans import (
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    preparation,
    profiling,
    profiling_sql,
    training_sets,
)
from nextclick.plans.training_sets_sql import TRAINING_PAIRS
from tests.compare import assert_equals_sql, assert_same_rows, fetch_sql_rows

PREVIEW_QUERY = (
    "SELECT eventtime, userid, eventname, title, logdate FROM {} ORDER BY 1 NULLS LAST"
)


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request):
    if request.param == "messy":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


def test_sort_by_time(spark, data_dir):
    actual = sorted(preparation.sort_by_time(spark, data_dir).collect())
    expected = fetch_sql_rows(data_dir, PREVIEW_QUERY.format("train_log"))
    assert [row[:2] for row in actual] == [
        (pos, row[0]) for pos, row in enumerate(expected)
    ]
    assert Counter(row[1:] for row in actual) == Counter(expected)


def test_first_events(spark, data_dir):
    previews = sorted(profiling.first_events(spark, data_dir).collect())
    for dataset in ("train", "test"):
        log = fetch_sql_rows(data_dir, PREVIEW_QUERY.format(f"{dataset}_log"))
        rows = [row[1:] for row in previews if row.dataset == dataset]
        assert [row[:2] for row in rows] == [
            (pos, row[0]) for pos, row in enumerate(log[:5])
        ]
        assert Counter(row[1:] for row in rows) <= Counter(log)


def test_sample_negatives(spark, data_dir):
    negatives = defaultdict(set)
    sampled = defaultdict(list)
    for user, product, buy in fetch_sql_rows(data_dir, TRAINING_PAIRS):
        if not buy:
            negatives[user].add(product)
    for row in sorted(training_sets.sample_negatives(spark, data_dir).collect()):
        sampled[row.userid].append(row)
    assert set(sampled) <= set(negatives)
    for user, products in negatives.items():
        quota = 3 * len(products) // 10
        assert [row[1:3] for row in sampled[user]] == [
            (n + 1, quota) for n in range(quota)
        ]
        assert len({row.product_id for row in sampled[user]} & products) == quota


def test_negative_sampling_is_approximately_uniform(spark, large_sample_dir):
    negative_counts = Counter(
        p for _, p, buy in fetch_sql_rows(large_sample_dir, TRAINING_PAIRS) if not buy
    )
    sampled_counts = (
        training_sets.sample_negatives(spark, large_sample_dir)
        .groupBy("product_id")
        .count()
    )
    sampling_rates = [
        count / negative_counts[product] for product, count in sampled_counts.collect()
    ]
    assert len(sampling_rates) == len(negative_counts)
    assert 0.26 < min(sampling_rates) <= max(sampling_rates) < 0.33


def test_shuffle_pairs(spark, data_dir):
    shuffled = training_sets.shuffle_pairs(spark, data_dir)
    assert_equals_sql(shuffled.drop("pos"), data_dir, TRAINING_PAIRS)
    positions = sorted(row.pos for row in shuffled.collect())
    assert positions == list(range(len(positions)))


def test_shuffle_distributes_positives_evenly(spark, large_sample_dir):
    shuffled = training_sets.shuffle_pairs(spark, large_sample_dir)
    decile = floor(col("pos") * 10 / shuffled.count())
    counts = [
        row[1] for row in shuffled.filter("buy = 1").groupBy(decile).count().collect()
    ]
    assert all(0.08 < count / sum(counts) < 0.12 for count in counts)


def test_group_folds(spark, data_dir):
    folds = training_sets.group_folds(spark, data_dir)
    per_user_sql = (
        f"SELECT userid, sum(buy), count(*) FROM ({TRAINING_PAIRS}) GROUP BY userid"
    )
    assert_same_rows(
        folds.drop("fold").collect(), fetch_sql_rows(data_dir, per_user_sql)
    )
    sizes = Counter(row.fold for row in folds.collect())
    assert set(sizes) <= set(range(5))
    assert (
        max(sizes[fold] for fold in range(5)) - min(sizes[fold] for fold in range(5))
        <= 1
    )


def test_sanitize_feature_names(spark, data_dir):
    names = encoding.sanitize_feature_names(spark, data_dir)
    assert_equals_sql(
        names.drop("unique_name"), data_dir, encoding_sql.SAFE_FEATURE_NAMES
    )
    rows = names.collect()
    assert len({row.unique_name for row in rows}) == len(rows)
    for row in rows:
        suffix = "" if row.shared_by == 1 else "_+[0-9]+"
        assert re.fullmatch(re.escape(row.safe_name) + suffix, row.unique_name)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (profiling.approx_profile_logs, profiling_sql.EXACT_DAILY_PROFILE),
        (profiling.approx_product_reach, profiling_sql.EXACT_PRODUCT_REACH),
    ],
    ids=["profile", "reach"],
)
def test_approx_counts_are_within_tolerance(spark, data_dir, job, statement):
    estimated = sorted(job(spark, data_dir).collect())
    exact = sorted(fetch_sql_rows(data_dir, statement))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    def estimate(df):
        return sketches.estimate_distinct(df, [], {"values": "id"}).first()["values"]

    values = spark.range(300_000)
    assert estimate(values) == pytest.approx(300_000, rel=0.03)
    assert estimate(values.union(values).repartition(3)) == estimate(values)


def test_approx_frequent_titles(spark, large_sample_dir):
    estimated = dict(
        profiling.approx_frequent_titles(spark, large_sample_dir).collect()
    )
    exact = fetch_sql_rows(large_sample_dir, profiling_sql.EXACT_TITLE_SUPPORT)
    assert {
        title for title, users, threshold in exact if users > 1.1 * threshold + 1
    } <= set(estimated)
    assert set(estimated) <= {
        title for title, users, threshold in exact if users >= 0.9 * threshold - 1
    }
    support = {title: users for title, users, _ in exact if title in estimated}
    assert estimated == pytest.approx(support, rel=0.1, abs=2)


def test_approx_auc(spark, data_dir):
    estimated = sorted(evaluation.approx_auc(spark, data_dir).collect())
    exact = sorted(fetch_sql_rows(data_dir, evaluation_sql.EXACT_PRODUCT_AUC))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.005
    )
