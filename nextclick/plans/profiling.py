"""Log profiling jobs: volume, data quality and label associations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.functions.cleaning import clean_category
from nextclick.operators import profiling, sketches
from nextclick.operators.association import compute_associations
from nextclick.operators.encoding import MIN_SUPPORT
from nextclick.operators.events import (
    filter_product_clicks,
    filter_user_history,
    with_payload_status,
)
from nextclick.operators.labels import build_labelled_users
from nextclick.operators.titles import explode_rules
from nextclick.plans.common import (
    TRAIN,
    TRAIN_AND_TEST,
    read_events,
    materialize_labelled,
    with_cities,
)
from nextclick.sources import shards
from nextclick.sources.tables import read_logs, read_table


def shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and invalid line counts, distinct users and the date range per shard."""
    lines = shards.parse_lines(read_table(spark, data_dir, "log_lines"))
    reason = col("reason")
    masked_columns = {
        name: when(reason.isNull(), col(name)) for name in ("userid", "logdate")
    }
    return (
        lines.withColumns(masked_columns)
        .groupBy("dataset", "shard")
        .agg(
            count("*").alias("n_lines"),
            count_if(reason.isNull()).alias("valid_lines"),
            count_if(reason == shards.BAD_FIELDS).alias("bad_fields"),
            count_if(reason == shards.BAD_NUMBERS).alias("bad_numbers"),
            count_distinct("userid").alias("users"),
            *profiling.date_range_aggregates(),
        )
    )


def payload_audit(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Count payloads by dataset, event code, and module and product parse status."""
    eventname = clean_category("eventname").alias("eventname")
    return (
        with_payload_status(read_logs(spark, data_dir, *TRAIN_AND_TEST), rules)
        .groupBy("dataset", eventname, "module_status", "product_status")
        .agg(count("*").alias("n_rows"))
    )


def city_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw city name's resolution and traffic to expose gaps in the lookup tables."""
    city_counts = (
        read_logs(spark, data_dir, *TRAIN_AND_TEST)
        .filter(col("city").isNotNull())
        .groupBy("city")
        .agg(count("*").alias("n_rows"), count_distinct("userid").alias("users"))
    )
    resolved = with_cities(city_counts.withColumn("raw_city", col("city")), data_dir)
    return resolved.select("raw_city", "city", "resolved_by", "tier", "n_rows", "users")


def profile_logs(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Report row, user and product counts and the date range, per log and overall."""
    return profiling.profile(
        read_events(spark, data_dir, TRAIN_AND_TEST, rules), TRAIN_AND_TEST
    )


def first_events(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the earliest events of each log."""
    previews = [
        profiling.get_earliest_rows(read_logs(spark, data_dir, name), n)
        for name in TRAIN_AND_TEST
    ]
    return reduce(DataFrame.unionByName, previews).select(
        "dataset", "pos", "eventtime", "userid", "eventname", "title", "logdate"
    )


def user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users present in both the train and test logs, a source of data leakage."""
    users = profiling.count_rows_per_dataset(
        read_logs(spark, data_dir, *TRAIN_AND_TEST), "userid"
    )
    return users.filter((col("train_rows") > 0) & (col("test_rows") > 0))


def valid_products(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """List every well-formed product ID with its row count in each log."""
    events = read_events(spark, data_dir, TRAIN_AND_TEST, rules)
    return profiling.count_rows_per_dataset(events, "product_id")


def label_window_products(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """List the products clicked in the label window and flag those in the candidate catalog."""
    return profiling.summarize_label_window_clicks(
        read_events(spark, data_dir, TRAIN, rules)
    )


def label_distribution(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the label distribution over products and compare it with historical clicks."""
    events = read_events(spark, data_dir, TRAIN, rules)
    return profiling.compute_label_shares(events, build_labelled_users(events))


def product_association(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute confidence and lift between previously clicked products and label products."""
    clicks = filter_product_clicks(
        filter_user_history(read_events(spark, data_dir, TRAIN, rules))
    )
    antecedents = clicks.withColumn("trait", col("product_id"))
    return compute_associations(
        antecedents, materialize_labelled(spark, data_dir, rules)
    ).withColumnsRenamed(
        {
            "trait": "history_product",
            "product_id": "label_product",
            "trait_users": "history_users",
        }
    )


def rule_association(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute confidence and lift between interest rules matched by clicked titles and labels."""
    clicks = filter_user_history(read_events(spark, data_dir, TRAIN, rules)).filter(
        "is_click"
    )
    matched = explode_rules(clicks, read_table(spark, data_dir, "title_rules"))
    antecedents = matched.withColumnRenamed("rule_name", "trait")
    return compute_associations(
        antecedents, materialize_labelled(spark, data_dir, rules)
    ).withColumnsRenamed({"trait": "rule_name", "trait_users": "rule_users"})


def approx_profile_logs(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Profile each log by day with approximate distinct counts of users, products and titles."""
    events = read_events(spark, data_dir, TRAIN_AND_TEST, rules).filter(
        col("logdate").isNotNull()
    )
    distinct_columns = {"users": "userid", "products": "product_id", "titles": "title"}
    return sketches.estimate_distinct(events, ["dataset", "logdate"], distinct_columns)


def approx_product_reach(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the cumulative number of distinct users who clicked each product, by day."""
    return sketches.estimate_product_reach(read_events(spark, data_dir, TRAIN, rules))


def approx_frequent_titles(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate which titles meet the minimum user support used for feature pruning."""
    history = filter_user_history(read_events(spark, data_dir, TRAIN, rules))
    cleaned_history = history.withColumn("title", clean_category("title"))
    return sketches.find_frequent_values(cleaned_history, "title", MIN_SUPPORT)
