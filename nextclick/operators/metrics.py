"""Hit rate metrics for evaluating recommendations.

A user's hit rate is ``hits / min(n_labels, k)``, where the denominator is the maximum possible
number of hits. The overall hit rate is the unweighted mean across users, so it is neither
precision nor recall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    size,
    try_divide,
)

from nextclick.config import TOP_K


def count_hits(label: Column | str, pred: Column | str) -> Column:
    """Count the products present in both the label and prediction arrays."""
    return size(array_intersect(label, pred))


def rate(hits: Column, n_labels: Column, k: int = TOP_K) -> Column:
    """Return a user's hit rate, ``hits / min(n_labels, k)``, or null if there are no labels."""
    return try_divide(hits, least(n_labels, lit(k)))


def with_hit_rates(users: DataFrame, k: int = TOP_K) -> DataFrame:
    """Add ``hits`` and ``rate``, computed from the ``label`` and ``pred`` array columns."""
    users_with_hits = users.withColumn("hits", count_hits("label", "pred"))
    return users_with_hits.withColumn("rate", rate(col("hits"), size("label"), k))


def evaluate_predictions(
    labelled_users: DataFrame, predictions: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Add ``pred``, ``hits`` and ``rate`` to each labelled user; missing predictions score 0."""
    joined = labelled_users.join(predictions, "userid", "left")
    return with_hit_rates(joined.withColumn("pred", coalesce("pred", array())), k)


def hit_rate_aggregates() -> list[Column]:
    """Return the ``users``, ``hits`` and ``hit_rate`` aggregate expressions for evaluated users."""
    return [
        count("*").alias("users"),
        coalesce(F.sum("hits"), lit(0)).alias("hits"),
        avg("rate").alias("hit_rate"),
    ]


def count_product_hits(evaluated_users: DataFrame) -> DataFrame:
    """Count recommendations, labels and hits per product, and derive precision and recall."""
    is_recommended = array_contains("pred", col("product_id"))
    is_relevant = array_contains("label", col("product_id"))
    return (
        evaluated_users.withColumn("product_id", explode(array_union("label", "pred")))
        .groupBy("product_id")
        .agg(
            count_if(is_recommended).alias("recommended"),
            count_if(is_relevant).alias("wanted"),
            count_if(is_recommended & is_relevant).alias("hits"),
        )
        .withColumn("hit_precision", try_divide("hits", "recommended"))
        .withColumn("hit_recall", try_divide("hits", "wanted"))
    )
