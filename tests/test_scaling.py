"""Scalability tests for large, skewed data: query plans and hot key distribution."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    input_file_name,
    repeat,
    spark_partition_id,
    when,
)

from nextclick.models.inputs import FeatureSpace
from nextclick.operators.events import parse_events
from nextclick.operators.facts import SCALAR_KINDS, build_user_facts
from nextclick.operators.joins import join_lookup, measure, choose_partition_count
from nextclick.operators.labels import build_catalog, history_users
from nextclick.operators.ordering import with_row_number, with_group_row_number
from nextclick.operators.pairs import build_candidate_pairs
from nextclick.operators.ranking import build_top_k_lists
from nextclick.plans import encoding, preparation, users
from nextclick.scratch import materialize, scratch_scope, get_scratch_dir
from nextclick.sources import files
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import read_logs
from tests.made_up import A, B

N_ROWS = 48_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the keys are 0, a sixth are null and the rest are unique."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 3 != 0, col("id"))
    return spark.range(0, N_ROWS, 1, 16).select("id", key.alias("key"))


@pytest.fixture
def many_tasks(spark):
    """Use enough shuffle partitions for each to hold well under 10% of the rows."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def get_max_partition_share(df, partition_col):
    sizes = [
        row[1] for row in df.groupBy(partition_col.alias("part")).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
def test_row_number_spreads_duplicate_rows_across_partitions(skewed):
    numbered_df = with_row_number(skewed.select("key"), [asc_nulls_last("key")], "pos")
    keys = sorted(
        (row.key for row in skewed.collect()), key=lambda key: (key is None, key)
    )
    assert sorted(numbered_df.select("pos", "key").collect()) == list(enumerate(keys))
    assert get_max_partition_share(numbered_df, input_file_name()) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_group_row_number_spreads_hot_key_across_partitions(skewed):
    numbered_df = with_group_row_number(skewed.dropna(), "key", ["id"], "pos")
    expected = when(col("key") == 0, col("id") / 2).otherwise(0)
    assert numbered_df.filter(col("pos") == expected).count() == N_ROWS * 5 // 6
    assert get_max_partition_share(numbered_df, spark_partition_id()) < 0.2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_splits_hot_keys_in_single_join(
    spark, skewed, how, plan_of, many_tasks
):
    lookup_df = spark.range(N_ROWS // 2).select(
        col("id").alias("key"), (-col("id")).alias("code")
    )
    joined_df = join_lookup(skewed, lookup_df, "key", how)
    assert (
        joined_df.sort("id").collect()
        == skewed.join(lookup_df, "key", how).sort("id").collect()
    )
    assert get_max_partition_share(joined_df, spark_partition_id()) < 0.1
    assert plan_of(joined_df).count(f"Range (0, {N_ROWS},") == 1


def test_long_format_outputs_do_not_collect_title_lists(
    spark, worked_dir, plan_of, monkeypatch
):
    written_tables = {}
    monkeypatch.setattr(
        OutputDirectory,
        "write_table",
        lambda _, name, df, **__: written_tables.setdefault(name, df),
    )
    plan = plan_of(
        users.user_features(spark, worked_dir, with_title_list=False), "formatted"
    )
    assert set(re.findall(r"collect_list\(.{0,40}? = (\w+)\)", plan)) == {
        "ever_buy",
        "city_sort",
    }
    assert len(re.findall(r"Location: .*/facts-", plan)) == 1
    assert written_tables["titles"].columns == ["dataset", "userid", "title"]
    indicators_df = encoding.multi_hot_apply(spark, worked_dir, as_lists=False)
    assert "collect_list" not in plan_of(indicators_df)


def test_broadcast_size_check_accounts_for_row_width(spark):
    assert measure(spark.range(40)) == (40, True)
    assert measure(spark.range(40).select(repeat(col("id"), 1_000_000))) == (40, False)


@pytest.mark.usefixtures("as_if_large")
def test_single_user_facts_are_spread_across_partitions(spark, plan_of):
    log_df = spark.range(N_ROWS).selectExpr(
        "'train' AS dataset",
        "'guest' AS userid",
        "CAST(id AS string) AS title",
        "'view' AS eventname",
        "'' AS eventbody",
        "20200401 AS logdate",
    )
    facts_df = build_user_facts(parse_events(log_df), SCALAR_KINDS)
    assert plan_of(facts_df).count("Exchange") == 1
    assert get_max_partition_share(facts_df, spark_partition_id()) < 0.2


def test_ranking_does_not_shuffle_candidate_pairs(spark, plan_of):
    labelled_df = spark.createDataFrame(
        [("u", [A, B])], "userid string, label array<string>"
    )
    users_df = spark.range(100_000).select(col("id").alias("userid"))
    pairs_df = build_candidate_pairs(users_df, build_catalog(labelled_df))
    plan = plan_of(
        build_top_k_lists(pairs_df.withColumn("score", F.hash("userid", "product_id")))
    )
    after_explode, before_explode = plan.split("Generate explode")
    assert "Exchange" not in after_explode
    assert re.search(
        r"(?s)Sort \[userid.*Exchange hashpartitioning\(userid", before_explode
    )
    assert not re.search("Cartesian|NestedLoop", plan)


def test_pair_encoding_avoids_join_and_shuffle(spark, plan_of):
    labelled_df = spark.createDataFrame(
        [("u", [A, B])], "userid string, label array<string>"
    )
    dictionary_df = spark.sql("SELECT 'title_cnt' AS feature, 0 AS feature_index")
    user_df = spark.sql(
        "SELECT 'u' userid, array(0) feature_indices, array(7L) feature_values"
    )
    pairs_df = FeatureSpace(dictionary_df, build_catalog(labelled_df)).sparse_pairs(
        user_df
    )
    plan = plan_of(pairs_df)
    assert "Join" not in plan and "Exchange" not in plan.split("Generate posexplode")[0]
    rows = pairs_df.select("product_id", "feature_indices", "feature_values").collect()
    assert sorted(rows) == [(min(A, B), [0, 1], [7, 1]), (max(A, B), [0, 2], [7, 1])]


def test_partition_count_scales_with_row_count(spark):
    assert choose_partition_count(spark, 0) == 2
    assert choose_partition_count(spark, 10**9, max_task_rows=10**5) == 10**4


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(
        history_users(parse_events(read_logs(spark, sample_dir, "train"))), "formatted"
    )
    assert "LessThan(logdate,20200421)" in plan
    assert "ReadSchema: struct<userid:string,logdate:int>" in plan
    clicks_plan = plan_of(preparation.qualifying_clicks(spark, sample_dir), "formatted")
    assert "EqualNullSafe(eventname,h320057)" in clicks_plan


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        scoped_files = materialize(outer_df, "numbers").inputFiles()
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
