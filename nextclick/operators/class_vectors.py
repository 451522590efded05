"""Operations on multiclass probability vectors, where each class is a product."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    log,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from nextclick.config import TOP_K
from nextclick.functions.arrays import array_literal, elementwise_mean
from nextclick.operators.labels import explode_labels
from nextclick.operators.ranking import is_finite

# Probabilities are clipped to this lower bound to keep the log loss finite.
MIN_PROBABILITY = 1e-15


def collect_class_products(
    classes: DataFrame, index_col: str = "class_no"
) -> list[str]:
    """Collect product ids in class order. The list is only as long as one probability vector."""
    return [
        product
        for _, product in sorted(classes.select(index_col, "product_id").collect())
    ]


def average_class_vectors(class_scores: DataFrame, n_classes: int) -> DataFrame:
    """Return each user's number of valid ``vectors`` and their element-wise mean, ``probs``.

    A valid vector has one finite value per class; all other vectors are dropped.
    """
    # array_contains returns null for a non-matching array with nulls, so this also drops those.
    has_no_missing = ~array_contains("probs", math.nan)
    is_bounded = is_finite(array_min("probs")) & is_finite(array_max("probs"))
    is_valid = (
        (size("probs") == n_classes) & has_no_missing & coalesce(is_bounded, lit(True))
    )
    return (
        class_scores.filter(col("userid").isNotNull() & is_valid)
        .groupBy("userid")
        .agg(
            count("*").alias("vectors"),
            elementwise_mean("probs", n_classes).alias("probs"),
        )
    )


def top_products(products: Sequence[str], k: int = TOP_K) -> Column:
    """Return the top ``k`` products by descending ``probs``; ties go to the lower class index."""
    negated_indices = sequence(lit(0), lit(1 - len(products)))
    classes = arrays_zip(col("probs"), negated_indices.alias("negated"))
    top_classes = F.slice(sort_array(classes, asc=False), 1, min(k, len(products)))
    product_ids = array_literal(products, "string")
    return transform(top_classes, lambda entry: get(product_ids, -entry["negated"]))


def explode_class_scores(vectors: DataFrame, products: Sequence[str]) -> DataFrame:
    """Explode each vector into one row per class, with its ``product_id`` and ``score``."""
    product_scores = arrays_zip(array_literal(products, "string"), "probs")
    return vectors.select(
        "*", inline(product_scores).alias("product_id", "score")
    ).drop("probs")


def precision_at_k(
    predictions: DataFrame, products: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Aggregate ``probs`` and ``label`` to one row of ``users``, ``hits`` and ``precision``."""
    hits = F.filter(
        top_products(products, k), lambda pred: array_contains("label", pred)
    )
    n_recommendations = count("*") * min(k, len(products))
    return predictions.select(size(hits).alias("hits")).agg(
        count("*").alias("users"),
        coalesce(F.sum("hits"), lit(0)).alias("hits"),
        try_divide(F.sum("hits"), n_recommendations).alias("precision"),
    )


def log_loss(predictions: DataFrame, products: Sequence[str]) -> DataFrame:
    """Return one row with the mean log loss over all labels, skipping those without a class."""
    position = array_position(array_literal(products, "string"), col("product_id"))
    probability = col("probability")
    loss = when(
        probability.isNotNull(), -log(greatest(probability, lit(MIN_PROBABILITY)))
    )
    return (
        explode_labels(predictions)
        .select(get("probs", (position - 1).cast("int")).alias("probability"))
        .agg(
            count(probability).alias("examples"),
            count_if(probability.isNull()).alias("skipped_labels"),
            avg(loss).alias("log_loss"),
        )
    )
