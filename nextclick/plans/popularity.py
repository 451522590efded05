"""Jobs for the popularity baseline that every model must beat: the three most clicked products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.operators.events import parse_json_events
from nextclick.operators.labels import history_users, build_labelled_users
from nextclick.operators.popularity import (
    backtest,
    evaluate_fixed_list,
    popular_products,
)
from nextclick.operators.ranking import expand_prediction_columns
from nextclick.plans.common import HOLDOUT, TEST, TRAIN, read_events
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import read_table


def recommend_popular(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
) -> DataFrame:
    """Recommend the train history's most clicked products to every test user, and write the CSV."""
    products = popular_products(read_events(spark, data_dir, TRAIN, rules))
    users = history_users(read_events(spark, data_dir, TEST, rules))
    output = OutputDirectory.at(spark, output_dir, "recommend_popular")
    return output.write_recommendations(
        expand_prediction_columns(users.withColumn("pred", products))
    )


def popularity_hit_rate(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the baseline ``offline`` on train users and ``online`` on the test holdout."""
    train, test, holdout = [
        read_events(spark, data_dir, x, rules) for x in (TRAIN, TEST, HOLDOUT)
    ]
    products = popular_products(train)

    def evaluate_stage(stage: str, labelled: DataFrame) -> DataFrame:
        return evaluate_fixed_list(labelled, products).select(
            lit(stage).alias("stage"), "*"
        )

    offline = evaluate_stage("offline", build_labelled_users(train))
    return offline.unionByName(
        evaluate_stage("online", build_labelled_users(test, holdout))
    )


def events_popularity_hit_rate(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-21 00:00:00"
) -> DataFrame:
    """Evaluate the baseline on the ``events`` table, a log with timestamps and JSON properties."""
    events = parse_json_events(read_table(spark, data_dir, "events"), cutoff)
    return evaluate_fixed_list(build_labelled_users(events), popular_products(events))


def popularity_backtest(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Backtest the baseline with each day as the cutoff to measure its stability."""
    results = expand_prediction_columns(
        backtest(read_events(spark, data_dir, TRAIN, rules))
    )
    return results.select("cutoff", "pred1", "pred2", "pred3", "users", "hit_rate")
