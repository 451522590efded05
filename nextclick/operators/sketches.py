"""Approximate distinct counts for logs too large to shuffle by user.

Only bounded-size sketches are shuffled. With 2**14 entries their standard error is about 0.8%,
and low-cardinality counts are exact or nearly so.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from nextclick.operators.events import filter_product_clicks
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize

LOG2_SKETCH_SIZE = 14


def _hash_sketch_item(column: str) -> Column:
    """Hash non-null values so that empty strings, which sketches ignore, are still counted."""
    return when(col(column).isNotNull(), xxhash64(column))


def _user_sketch() -> Column:
    return hll_sketch_agg(_hash_sketch_item("userid"), LOG2_SKETCH_SIZE)


def estimate_distinct(
    df: DataFrame, group_cols: Sequence[str], cols_by_alias: Mapping[str, str]
) -> DataFrame:
    """Compute exact ``n_rows`` and approximate distinct counts per group.

    ``cols_by_alias`` maps each output name to the column to count. Theta sketch estimates depend
    only on the set of values, not on row order or duplicates, so profiles of a reloaded log
    compare equal.
    """
    estimates = [
        theta_sketch_estimate(
            theta_sketch_agg(_hash_sketch_item(column), LOG2_SKETCH_SIZE)
        ).alias(alias)
        for alias, column in cols_by_alias.items()
    ]
    return df.groupBy(*group_cols).agg(count("*").alias("n_rows"), *estimates)


def estimate_product_reach(events: DataFrame) -> DataFrame:
    """Compute exact clicks and approximate daily and cumulative users per product and day.

    The cumulative count is a union of daily sketches, so returning users are counted once.
    """
    daily_sketches = (
        filter_product_clicks(events)
        .filter(col("userid").isNotNull() & col("logdate").isNotNull())
        .groupBy("product_id", "logdate")
        .agg(count("*").alias("n_clicks"), _user_sketch().alias("users"))
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("logdate")
    return daily_sketches.select(
        "product_id",
        "logdate",
        "n_clicks",
        hll_sketch_estimate("users").alias("day_users"),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "users_so_far"
        ),
    )


def find_frequent_values(df: DataFrame, column: str, min_share: Fraction) -> DataFrame:
    """Return the values of ``column`` whose estimated ``users`` exceed ``min_share`` of all users.

    Row count is an upper bound on distinct users, so only values with enough rows are sketched.
    """
    approx_users = hll_sketch_estimate(_user_sketch()).alias("users")
    threshold = int(min_share * df.agg(approx_users).first()[0])
    candidates = (
        df.groupBy(column).count().filter(col("count") > threshold).select(column)
    )
    candidate_rows = join_lookup(df, materialize(candidates, "candidates"), column)
    return (
        candidate_rows.groupBy(column)
        .agg(approx_users)
        .filter(col("users") > threshold)
    )
