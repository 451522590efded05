"""Popularity baseline for all models: recommend the most clicked products to every user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from nextclick.config import TOP_K
from nextclick.operators.events import filter_product_clicks
from nextclick.operators.metrics import hit_rate_aggregates, with_hit_rates
from nextclick.operators.ranking import build_top_k_lists
from nextclick.scratch import materialize


def count_clicks(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``n_clicks`` by ``group_cols`` and product, including repeat and anonymous clicks."""
    return (
        filter_product_clicks(events)
        .groupBy(*group_cols, "product_id")
        .agg(count("*").alias("n_clicks"))
    )


def popular_products(events: DataFrame, k: int = TOP_K) -> Column:
    """Return the top ``k`` products by history clicks as an array literal; lower IDs win ties."""
    click_counts = count_clicks(events.filter("in_history"))
    top_products = click_counts.orderBy(desc("n_clicks"), "product_id").take(k)
    id_type = events.schema["product_id"].dataType
    return lit([row.product_id for row in top_products]).cast(ArrayType(id_type))


def evaluate_fixed_list(
    labelled_users: DataFrame, products: Column, k: int = TOP_K
) -> DataFrame:
    """Return a one-row hit rate summary for recommending ``products`` to every labelled user."""
    return with_hit_rates(labelled_users.withColumn("pred", products), k).agg(
        *hit_rate_aggregates()
    )


def backtest(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compute the baseline's ``pred``, ``users`` and ``hit_rate`` with each logdate as ``cutoff``.

    To avoid splitting the log once per cutoff, each labelled user and each of their labels is
    represented by the span of cutoffs over which it is valid. Identical spans are aggregated
    before expanding to individual cutoffs, so the expanded tables grow only with the number of
    days and products.
    """
    dated_events = events.filter(col("logdate").isNotNull())
    clicks = materialize(
        count_clicks(dated_events, "userid", "logdate"), "daily-clicks"
    )
    log_dates = (
        dated_events.select("logdate").distinct().agg(collect_list("logdate")).scalar()
    )
    cutoff = col("cutoff")
    in_span = (cutoff > col("after")) & (cutoff <= col("until"))

    def explode_cutoffs(df: DataFrame, condition: Column) -> DataFrame:
        return (
            df.withColumn("days", log_dates)
            .withColumn("cutoff", explode("days"))
            .filter(condition)
        )

    total_clicks = F.sum("n_clicks").alias("n_clicks")
    daily_clicks = clicks.groupBy("product_id", "logdate").agg(total_clicks)
    grouped_history = explode_cutoffs(daily_clicks, col("logdate") < cutoff).groupBy(
        "cutoff", "product_id"
    )
    top_products = build_top_k_lists(
        grouped_history.agg(total_clicks), "cutoff", "n_clicks", k
    )

    last_clicks = materialize(_collect_last_clicks(dated_events, clicks), "last-clicks")
    user_spans = last_clicks.groupBy(
        col("first_seen").alias("after"), get("clicks.logdate", 0).alias("until")
    ).count()
    user_counts = (
        explode_cutoffs(user_spans, in_span)
        .groupBy("cutoff")
        .agg(F.sum("count").alias("users"))
    )
    rate_sums = (
        top_products.select("cutoff", explode("pred").alias("product_id"))
        .join(_count_label_spans(last_clicks, k), "product_id")
        .filter(in_span)
        .groupBy("cutoff")
        .agg(F.sum(col("count") / col("divisor")).alias("rates"))
    )
    hit_rate = coalesce("rates", lit(0.0)) / col("users")
    return (
        user_counts.join(top_products, "cutoff", "left")
        .join(rate_sums, "cutoff", "left")
        .select("cutoff", "pred", "users", hit_rate.alias("hit_rate"))
    )


def _collect_last_clicks(dated_events: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each user's ``first_seen`` date and last click per product, most recent first."""
    first_seen = dated_events.groupBy("userid").agg(
        F.min("logdate").alias("first_seen")
    )
    sorted_clicks = sort_array(collect_list(struct("logdate", "product_id")), asc=False)
    return (
        clicks.groupBy("userid", "product_id")
        .agg(F.max("logdate").alias("logdate"))
        .groupBy("userid")
        .agg(sorted_clicks.alias("clicks"))
        .join(first_seen, "userid")
    )


def _count_label_spans(last_clicks: DataFrame, k: int) -> DataFrame:
    """Count users for whom a product is a label with weight ``1/divisor`` over a span of cutoffs.

    A user has ``n`` labels when exactly ``n`` products have a last click on or after the cutoff.
    """
    divisor = col("divisor")
    next_label_expiry = when(divisor < k, get("clicks.logdate", divisor))
    span_start = greatest("first_seen", next_label_expiry)
    span_end = least("click.logdate", get("clicks.logdate", divisor - 1))
    return (
        last_clicks.withColumn("click", explode("clicks"))
        .withColumn("divisor", explode(sequence(lit(1), least(size("clicks"), lit(k)))))
        .select(
            "click.product_id",
            "divisor",
            span_start.alias("after"),
            span_end.alias("until"),
        )
        .filter(col("after") < col("until"))
        .groupBy("product_id", "divisor", "after", "until")
        .count()
    )
