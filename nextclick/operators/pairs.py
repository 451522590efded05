"""User-product pairs, which frame recommendation as binary classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    row_number,
    xxhash64,
)

from nextclick.config import N_FOLDS, SEED
from nextclick.operators.joins import cross_join_entries
from nextclick.operators.ordering import with_row_number


def _random_order(seed: int, *keys: str) -> list[Column | str]:
    """Return a seeded hash ordering of ``keys``, deterministic across reruns and task retries."""
    return [xxhash64(lit(seed), *keys), *keys]


def build_candidate_pairs(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cross join users with catalog products, partitioned by user."""
    return cross_join_entries(users, catalog.drop("positives"), "product_index")


def with_target(pairs: DataFrame) -> DataFrame:
    """Add ``buy``: 1 if the pair's product is in the user's ``label``, else 0."""
    return pairs.withColumn(
        "buy", array_contains("label", col("product_id")).cast("int")
    )


def training_pairs(labelled_users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cross join labelled users with catalog products and add the target column ``buy``."""
    return with_target(build_candidate_pairs(labelled_users, catalog))


def draw_negatives(pairs: DataFrame, percent: int, seed: int = SEED) -> DataFrame:
    """Keep all positive pairs and sample ``percent`` of each user's negatives, rounded down.

    Negatives are sampled without replacement, with ``draw_no`` running from 1 to the user's
    ``quota``. Each window partition holds at most one row per catalog product.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    class_window = Window.partitionBy("userid", "buy")
    sampling_window = class_window.orderBy(*_random_order(seed, "userid", "product_id"))
    return pairs.withColumns(
        {
            "draw_no": row_number().over(sampling_window),
            "quota": floor(count("*").over(class_window) * percent / 100).cast("int"),
        }
    ).filter((col("buy") == 1) | (col("draw_no") <= col("quota")))


def with_random_position(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``pos``, a zero-based row number in a reproducible random order."""
    return with_row_number(pairs, _random_order(seed, "userid", "product_id"), "pos")


def with_class_weights(pairs: DataFrame) -> DataFrame:
    """Add ``weight`` so that each ``buy`` class's weights sum to the majority class count."""
    is_positive = col("buy") == 1
    class_counts = pairs.agg(
        array(count_if(~is_positive), count_if(is_positive))
    ).scalar()
    return (
        pairs.withColumn("_sizes", class_counts)
        .withColumn("weight", array_max("_sizes") / get("_sizes", "buy"))
        .drop("_sizes")
    )


def with_folds(users: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Assign ``fold`` round-robin in a reproducible random order. Expects one row per user.

    Unlike hash bucketing, this guarantees that fold sizes differ by at most one user.
    """
    numbered = with_row_number(users, _random_order(seed, "userid"), "fold")
    return numbered.withColumn("fold", (col("fold") % n_folds).cast("int"))
