"""Jobs that build per-user features from event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.operators import categories, facts
from nextclick.operators.features import compute_user_scalars, collect_fact_values
from nextclick.operators.labels import attach_labels, history_users, collect_label_sets
from nextclick.operators.sequences import ordered_products
from nextclick.operators.titles import build_interest_tags
from nextclick.plans.common import TRAIN, TRAIN_AND_TEST, read_events, with_cities
from nextclick.scratch import materialize, new_scratch_path
from nextclick.sources import shards
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import read_table
from nextclick.streaming.feature_store import FeatureStore


def user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
    with_title_list: bool = True,
) -> DataFrame:
    """Write the user table, partitioned by dataset: scalar features, value sets and train labels.

    The ``titles`` table is written first, with one row per user and title. ``title_list`` is
    optional because it grows with the log for very active users. The models never build it.
    """
    events = read_events(spark, data_dir, TRAIN_AND_TEST, rules)
    user_facts = materialize(
        facts.build_user_facts(with_cities(events, data_dir)), "facts"
    )
    output = OutputDirectory.at(spark, output_dir, "user_features")
    titles = user_facts.filter(facts.is_kind(facts.TITLE)).withColumnRenamed(
        "value", "title"
    )
    output.write_table("titles", titles.select(*facts.USER_KEY, "title"))

    set_aggs = [
        collect_fact_values(facts.PRODUCT),
        collect_fact_values(facts.TIER, "bigint"),
    ]
    set_aggs += [collect_fact_values(facts.TITLE)] if with_title_list else []
    users = compute_user_scalars(
        user_facts, read_table(spark, data_dir, "title_rules"), rules, set_aggs
    )
    labels = collect_label_sets(events.filter(col("dataset") == "train"))
    table = attach_labels(
        users, labels.withColumn("dataset", lit("train")), list(facts.USER_KEY)
    )
    return output.write_table("users", table, partition_by="dataset")


def user_labels(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """List each history user's labels: from the train log for train, the holdout log for test."""
    train, test, holdout = [
        read_events(spark, data_dir, (name,), rules)
        for name in ("train", "test", "holdout")
    ]

    def build_labels(
        dataset: str, history: DataFrame, label_events: DataFrame
    ) -> DataFrame:
        users = attach_labels(history_users(history), collect_label_sets(label_events))
        return users.select(lit(dataset).alias("dataset"), "userid", "label")

    labels = build_labels("train", train, train).unionByName(
        build_labels("test", test, holdout)
    )
    return labels.withColumn("label_cnt", size("label").cast("bigint"))


def user_interest_tags(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Tag users with interests by matching clicked titles against an arbitrary rules table."""
    events = read_events(spark, data_dir, TRAIN_AND_TEST, rules)
    return build_interest_tags(events, read_table(spark, data_dir, "title_rules"))


def category_sets(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Collect each train user's distinct provinces, networks and operating systems."""
    events = read_events(spark, data_dir, TRAIN, rules)
    counts = categories.count_categories(events, ["province", "nettype", "uaos"])
    return categories.collect_categories(counts)


def category_frequencies(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Count each train user's events per network and per operating system."""
    events = read_events(spark, data_dir, TRAIN, rules)
    return categories.count_categories(events, ["nettype", "uaos"])


def representative_category(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Select each train user's lexicographically greatest and most frequent OS and network."""
    counts = category_frequencies(spark, data_dir, rules)
    return categories.select_representative_categories(counts, ["uaos", "nettype"])


def product_sequences(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Order each train user's viewed and clicked products by event time."""
    return ordered_products(read_events(spark, data_dir, TRAIN, rules))


def refresh_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
    shard_folder: str | None = None,
) -> DataFrame:
    """Incrementally merge new shard files into the feature store for train users.

    The train log is read only on the first run for ``output_dir``, and each shard only once.
    If ``shard_folder`` is omitted, shards are generated from the train rows of ``log_lines``.
    """
    if shard_folder is None:
        lines = read_table(spark, data_dir, "log_lines").filter(
            col("dataset") == "train"
        )
        staging_dir = new_scratch_path(spark, "delivery")
        shards.write_shards(lines, staging_dir)
        shard_folder = shards.get_dataset_dir(spark, staging_dir, "train")
    output = OutputDirectory.resuming(spark, output_dir, "refresh_user_features", rules)
    store = FeatureStore(output, read_table(spark, data_dir, "title_rules"), rules)
    store.start_from(read_table(spark, data_dir, "train_log"))
    store.merge_new_shards(shard_folder)
    return store.read()
