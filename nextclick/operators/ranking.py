"""Top-k product ranking from scored user-product pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    row_number,
    sort_array,
    struct,
)

from nextclick.config import TOP_K


def is_finite(score: Column) -> Column:
    """Check that a score is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(score) < math.inf


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with non-null user and product IDs and a finite score."""
    has_keys = col("userid").isNotNull() & col("product_id").isNotNull()
    return scores.filter(has_keys & is_finite(col("score")))


def deduplicate_pair_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate by user and product, keeping the highest valid score.

    This limits skew by reducing highly active users to one row per product before ranking.
    """
    return (
        filter_valid_scores(scores)
        .groupBy("userid", "product_id")
        .agg(F.max("score").alias("score"))
    )


def top_k(
    df: DataFrame, group_col: str = "userid", score_col: str = "score", k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` products per group with a one-based ``rank``; lower IDs win ties."""
    rank_window = Window.partitionBy(group_col).orderBy(desc(score_col), "product_id")
    return df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def collect_ranked(column: str) -> Column:
    """Return an aggregate that collects ``column`` from :func:`top_k` rows in rank order."""
    return sort_array(collect_list(struct("rank", column)))[column]


def build_top_k_lists(
    df: DataFrame, group_col: str = "userid", score_col: str = "score", k: int = TOP_K
) -> DataFrame:
    """Return one row per group with ``pred``, an array of up to ``k`` products in rank order."""
    return (
        top_k(df, group_col, score_col, k)
        .groupBy(group_col)
        .agg(collect_ranked("product_id").alias("pred"))
    )


def expand_prediction_columns(predictions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Replace the ``pred`` array with columns ``pred1`` to ``pred<k>``, padded with nulls."""
    pred_cols = {f"pred{i + 1}": get("pred", i) for i in range(k)}
    return predictions.withColumns(pred_cols).drop("pred")
