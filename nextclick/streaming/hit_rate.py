"""Online evaluation of published recommendations: the cumulative hit rate by day."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
)

from nextclick.config import TOP_K
from nextclick.operators.labels import filter_label_clicks
from nextclick.scratch import materialize
from nextclick.session import ROCKSDB_STATE_STORE_SETTINGS, default_settings
from nextclick.sources.keyed_table import KeyedTable
from nextclick.sources.output import OutputDirectory
from nextclick.streaming.live_table import LiveTable, keep_current
from nextclick.streaming.state import first_arrivals, fold_by_user

PUBLISHED_SCHEMA = "userid string, pred array<string>"

_TOTAL_COLUMNS = ("users", "hits", "points")
_USER_STATE_SCHEMA = (
    "pred array<string>, products array<string>, first_days array<int>, days array<int>"
)


def stream_hit_rate(
    events: DataFrame,
    published: DataFrame,
    output: OutputDirectory,
    k: int = TOP_K,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain the daily hit rate of ``published``, a stream of one ``PUBLISHED_SCHEMA`` row per user.

    The state store holds each user's recommendations and each label's first click date, and a small
    table holds the daily deltas to the totals. Each micro-batch retracts the old deltas of changed
    users and adds their new ones, so a late click corrects its own day and all later days without
    reading other users. Clicks that arrive before a user's recommendations count once those arrive.
    """
    spark = output.spark
    delta_schema = "logdate int, users bigint, hits bigint, points bigint"
    daily_deltas = KeyedTable(
        spark, output.path("daily_steps"), delta_schema, ["logdate"]
    )
    hit_rate_schema = "logdate int, users bigint, hits bigint, hit_rate double"
    hit_rates = KeyedTable(spark, output.path("hit_rate"), hit_rate_schema, ["logdate"])

    def write_batch(batch: DataFrame, version: int) -> None:
        changed_users = materialize(batch.where("pred IS NOT NULL"), "changed-users")
        zero_deltas = [lit(0).alias(name) for name in _TOTAL_COLUMNS]
        days = changed_users.select(explode("days").alias("logdate"), *zero_deltas)
        deltas = (
            daily_deltas.read(before=version)
            .unionByName(_compute_deltas(changed_users, k))
            .unionByName(days)
        )
        sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
        daily_deltas.replace(deltas.groupBy("logdate").agg(*sums), version)
        hit_rates.replace(_compute_cumulative_hit_rate(daily_deltas.read(), k), version)

    key_cols = ["userid", "product_id", "logdate"]
    clicks = first_arrivals(
        filter_label_clicks(events).where("userid IS NOT NULL").select(key_cols),
        key_cols,
    )
    recommendations = published.select(
        "userid", coalesce("pred", array()).alias("pred")
    )
    updates = clicks.unionByName(
        recommendations.where("userid IS NOT NULL"), allowMissingColumns=True
    )
    with default_settings(spark, ROCKSDB_STATE_STORE_SETTINGS):
        return keep_current(
            fold_by_user(updates, _update_user_state, _USER_STATE_SCHEMA),
            hit_rates,
            write_batch,
            trigger_interval,
        )


def _update_user_state(held: tuple | None, arrived: Iterable[tuple]) -> tuple:
    """Update a user's state with new clicks. A row with a null product holds the recommendations."""
    pred, products, first_days, days = held or (None, [], [], [])
    first_day_by_product = dict(zip(products, first_days))
    days = set(days)
    for product, day, published in arrived:
        if pd.isna(product):
            pred = list(published)
        else:
            first_day_by_product[product] = int(
                min(day, first_day_by_product.get(product, day))
            )
            days.add(int(day))
    return (
        pred,
        list(first_day_by_product),
        list(first_day_by_product.values()),
        sorted(days),
    )


def _get_rate_scale(k: int) -> int:
    """Return the scale factor that makes every hit rate an integer, so deltas cancel exactly."""
    return math.lcm(*range(1, k + 1))


def _compute_deltas(users: DataFrame, k: int) -> DataFrame:
    """Compute each label's delta to the totals on its first click date, multiplied by ``sign``."""
    label = inline(arrays_zip("products", "first_days")).alias("product_id", "logdate")
    first_clicks = users.select("userid", "sign", "pred", label)
    running_window = Window.partitionBy("userid", "sign").orderBy(
        "logdate", "product_id"
    )
    sign = col("sign")
    hit = array_contains("pred", col("product_id")).cast("int")
    label_count = count("*").over(running_window)
    hit_count = F.sum(hit).over(running_window)

    def scaled_hit_rate(n_hits: Column, n_labels: Column) -> Column:
        max_hits = least(greatest(n_labels, lit(1)), lit(k))
        return (n_hits * _get_rate_scale(k) / max_hits).cast("bigint")

    return first_clicks.select(
        "logdate",
        (sign * (label_count == 1).cast("int")).alias("users"),
        (sign * hit).alias("hits"),
        (
            sign
            * (
                scaled_hit_rate(hit_count, label_count)
                - scaled_hit_rate(hit_count - hit, label_count - 1)
            )
        ).alias("points"),
    )


def _compute_cumulative_hit_rate(daily_deltas: DataFrame, k: int) -> DataFrame:
    """Compute the hit rate from running totals. The unpartitioned window has only one row per day."""
    running_window = Window.orderBy("logdate")
    totals = daily_deltas.select(
        "logdate",
        *[F.sum(name).over(running_window).alias(name) for name in _TOTAL_COLUMNS],
    )
    return totals.withColumn(
        "hit_rate", col("points") / (col("users") * _get_rate_scale(k))
    )
