"""Exact profiling statistics for validating a log before use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
)

from nextclick.operators.labels import history_users, filter_label_clicks, count_labels
from nextclick.operators.popularity import count_clicks

ALL_DATASETS = "all"


def date_range_aggregates(
    start_col: str = "logdate", end_col: str = "logdate"
) -> list[Column]:
    """Return the ``first_logdate`` and ``last_logdate`` aggregate expressions."""
    return [
        F.min(start_col).alias("first_logdate"),
        F.max(end_col).alias("last_logdate"),
    ]


def profile(events: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Compute row, user and product counts and the date range per dataset and for ``all``.

    Empty datasets are included. Users and products are aggregated separately, each reading only
    the columns it needs. Only pre-aggregated rows are duplicated for the ``all`` rollup.
    """
    rollup_dataset = explode(array("dataset", lit(ALL_DATASETS)))
    user_stats = (
        events.groupBy("dataset", "userid")
        .agg(count("*").alias("n_rows"), *date_range_aggregates())
        .withColumn("dataset", rollup_dataset)
        .groupBy("dataset")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("userid").alias("users"),
            *date_range_aggregates("first_logdate", "last_logdate"),
        )
    )
    product_stats = (
        events.select("dataset", "product_id")
        .distinct()
        .withColumn("dataset", rollup_dataset)
        .groupBy("dataset")
        .agg(count_distinct("product_id").alias("products"))
    )
    dataset_names = events.sparkSession.tvf.explode(
        lit([*datasets, ALL_DATASETS])
    ).toDF("dataset")
    return (
        dataset_names.join(user_stats, "dataset", "left")
        .join(product_stats, "dataset", "left")
        .fillna(0, ["n_rows", "users", "products"])
        .select(
            "dataset", "n_rows", "users", "products", "first_logdate", "last_logdate"
        )
    )


def get_earliest_rows(log: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows by eventtime, with a zero-based ``pos``.

    Each task retains only its local top ``n`` rows.
    """
    time_order = asc_nulls_last("eventtime")
    position = row_number().over(Window.orderBy(time_order)) - 1
    return log.orderBy(time_order).limit(n).withColumn("pos", position)


def count_rows_per_dataset(events: DataFrame, key: str) -> DataFrame:
    """Count ``train_rows`` and ``test_rows`` for each non-null value of ``key``."""
    counts = [
        count_if(col("dataset") == name).alias(f"{name}_rows")
        for name in ("train", "test")
    ]
    return events.filter(col(key).isNotNull()).groupBy(key).agg(*counts)


def summarize_label_window_clicks(events: DataFrame) -> DataFrame:
    """Count clicks, users and users with history for each product clicked in the label window."""
    users_with_history = history_users(events).withColumn("has_history", lit(True))
    return (
        filter_label_clicks(events)
        .groupBy("product_id", "userid")
        .count()
        .join(users_with_history, "userid", "left")
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("n_clicks"),
            count("userid").alias("users"),
            count("has_history").alias("history_users"),
        )
        .withColumn("in_catalog", col("history_users") > 0)
    )


def compute_label_shares(events: DataFrame, labelled_users: DataFrame) -> DataFrame:
    """Compute each catalog product's label rank, label share and rank by history clicks.

    The unpartitioned windows process only one row per catalog product.
    """
    label_rank_window = Window.orderBy(desc("positives"), "product_id")
    cumulative_window = label_rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = label_rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("positives").over(total_window)
    click_rank_window = Window.orderBy(desc("n_clicks"), "product_id")
    return (
        count_labels(labelled_users)
        .join(count_clicks(events.filter("in_history")), "product_id", "left")
        .fillna(0, ["n_clicks"])
        .select(
            "product_id",
            col("positives").alias("users"),
            row_number().over(label_rank_window).alias("label_rank"),
            (col("positives") / total).alias("share"),
            (F.sum("positives").over(cumulative_window) / total).alias(
                "cumulative_share"
            ),
            col("n_clicks").alias("history_clicks"),
            row_number().over(click_rank_window).alias("history_rank"),
        )
    )
