"""Candidate tree split thresholds, from Spark's approximate quantiles over all users and pairs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    xxhash64,
)

from nextclick.models.layout import FIRST_STAGE_SCORES, FeatureLayout

_SAMPLE_SIZE = 2**20


class SplitCandidates(NamedTuple):
    """Split ``n`` tests whether feature ``inputs[n]`` exceeds ``thresholds[n]``.

    Splits are sorted by feature, then by threshold.
    """

    inputs: list[int]
    thresholds: list[float]


def find_split_candidates(
    users: DataFrame, layout: FeatureLayout, max_bins: int, seed: int
) -> SplitCandidates:
    """Find at most ``max_bins + 1`` splits per feature, regardless of the number of users.

    User features are split at 0 and at quantiles of their nonzero values. The candidate product
    gets splits that separate any two products. Each first-stage score is sampled with probability
    equal to its value, which concentrates the quantiles where clicks are likely rather than among
    the many low-scoring pairs.
    """
    entries = arrays_zip("feature_indices", col("feature_values").cast("array<double>"))
    feature_values = users.select(inline(entries).alias("input", "value"))
    if FIRST_STAGE_SCORES in users.columns:
        pairs = users.select(
            "userid", posexplode(FIRST_STAGE_SCORES).alias("product", "value")
        )
        uniform_draw = (
            pmod(xxhash64(lit(seed), "userid", "product"), lit(_SAMPLE_SIZE))
            / _SAMPLE_SIZE
        )
        sampled_pairs = pairs.filter(uniform_draw < col("value"))
        feature_values = feature_values.union(
            sampled_pairs.select(lit(layout.first_score_input), "value")
        )
    quantile_levels = [(i + 0.5) / max_bins for i in range(max_bins)]
    bin_edges = array_union(
        percentile_approx("value", quantile_levels), array(lit(0.0))
    )
    quantile_splits = (
        feature_values.groupBy("input")
        .agg(bin_edges.alias("edges"), F.max("value").alias("greatest"))
        .withColumn("threshold", explode("edges"))
        .filter("threshold < greatest(greatest, 0)")
        .select("input", "threshold")
    )
    product_offset = layout.n_user_inputs
    n_products = len(layout.products)
    if layout.candidate_as_number:
        product_splits = [(product_offset, float(i)) for i in range(n_products - 1)]
    else:
        product_splits = [(product_offset + i, 0.0) for i in range(n_products)]
    splits = sorted([*map(tuple, quantile_splits.collect()), *product_splits])
    return SplitCandidates(
        [feature_index for feature_index, _ in splits],
        [threshold for _, threshold in splits],
    )
