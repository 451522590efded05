"""Feature index layout and feature vector assembly for user-product pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, get, posexplode, sort_array, struct

from nextclick.functions.arrays import array_literal
from nextclick.functions.vectors import with_vector_size, sparse_vector, unit_vectors
from nextclick.operators.pairs import with_target

# A user's first-stage scores in catalog order. Each pair gets its own score as ``first_score``.
FIRST_STAGE_SCORES = "first_scores"

PAIR_VECTOR = "features"


def collect_in_catalog_order(value: Column) -> Column:
    """Aggregate ``value`` over a user's pairs into an array ordered by ``product_index``."""
    return sort_array(collect_list(struct("product_index", value.alias("value"))))[
        "value"
    ]


@dataclass(frozen=True)
class FeatureLayout:
    """Feature order: user features, candidate product (one-hot or index), first-stage score."""

    n_user_inputs: int
    products: Sequence[str]
    candidate_as_number: bool = False

    @property
    def first_score_input(self) -> int:
        """The feature index of the first-stage score, which only second-stage models use."""
        return self.n_user_inputs + (
            1 if self.candidate_as_number else len(self.products)
        )

    @property
    def later_names(self) -> list[str]:
        """The names of the product and score features that follow the user features."""
        indicators = [f"label_{product}" for product in self.products]
        return [
            *(["product_index"] if self.candidate_as_number else indicators),
            "pred_score",
        ]

    def candidates(self, users: DataFrame) -> DataFrame:
        """Pair users with every ``product_index`` and ``product_id``, adding ``buy`` if labelled."""
        product_cols = posexplode(array_literal(self.products, "string"))
        pairs = users.select("*", product_cols.alias("product_index", "product_id"))
        return with_target(pairs) if "label" in users.columns else pairs

    def pairs(self, users: DataFrame) -> DataFrame:
        """Build candidate pairs from encoded users and assemble their sparse ``features`` vectors.

        No join or shuffle is needed, so a user's pairs stay in the same partition.
        """
        # Spark ML does not support zero-length vectors. Without features or products, there are no pairs.
        n_features = max(self.n_user_inputs, 1)
        n_products = max(len(self.products), 1)
        user_vector = sparse_vector(
            n_features, col("feature_indices"), col("feature_values")
        )
        users = users.select("*", with_vector_size(user_vector, "_user", n_features))
        pairs = self.candidates(users.drop("feature_indices", "feature_values"))
        input_cols = [
            "_user",
            "product_index" if self.candidate_as_number else "_product",
        ]
        if not self.candidate_as_number:
            indicator = get(unit_vectors(n_products), "product_index")
            pairs = pairs.select(
                "*", with_vector_size(indicator, "_product", n_products)
            )
        if FIRST_STAGE_SCORES in users.columns:
            pairs = pairs.withColumn(
                "first_score", get(FIRST_STAGE_SCORES, "product_index")
            )
            input_cols.append("first_score")
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol=PAIR_VECTOR
        ).transform(pairs)
        return assembled.drop("_user", "_product", FIRST_STAGE_SCORES)
