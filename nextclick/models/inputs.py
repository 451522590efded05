"""Model inputs for training and scoring: encoded users and user-product pairs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, posexplode

from nextclick.functions.arrays import array_literal
from nextclick.functions.vectors import with_vector_size, sparse_vector
from nextclick.models.layout import FeatureLayout
from nextclick.operators import encoding
from nextclick.operators.class_vectors import collect_class_products
from nextclick.operators.features import FeatureMatrix
from nextclick.operators.joins import measure, repartition_users
from nextclick.operators.labels import build_catalog, collect_label_sets
from nextclick.operators.pairs import with_folds
from nextclick.scratch import materialize
from nextclick.sources.output import OutputDirectory

USER_VECTOR = "user_vector"


@dataclass(frozen=True)
class FeatureSpace:
    """The feature dictionary and product catalog, both fitted on the training set.

    A model is only valid for the feature space it was trained in.
    """

    dictionary: DataFrame
    catalog: DataFrame

    @cached_property
    def n_features(self) -> int:
        """The number of selected user features."""
        return measure(self.dictionary).rows

    @cached_property
    def layout(self) -> FeatureLayout:
        """The click model's feature layout: selected user features plus a one-hot product."""
        return FeatureLayout(
            self.n_features, collect_class_products(self.catalog, "product_index")
        )

    def save(self, output_dir: OutputDirectory) -> None:
        """Write the dictionary and the catalog as tables."""
        output_dir.write_table("feature_dictionary", self.dictionary)
        output_dir.write_table("catalog", self.catalog)

    @classmethod
    def load(cls, model_dir: OutputDirectory) -> FeatureSpace:
        """Load a feature space written by :meth:`save`."""
        return cls(
            model_dir.read_table("feature_dictionary"), model_dir.read_table("catalog")
        )

    def encode(self, matrix: FeatureMatrix) -> DataFrame:
        """Encode every user's selected features as ``feature_indices`` and ``feature_values``."""
        indexed = encoding.index_cells(matrix.cells, self.dictionary)
        return encoding.build_sparse_rows(indexed, matrix.users)

    def sparse_pairs(self, users: DataFrame) -> DataFrame:
        """Pair encoded users with every product and append its indicator to the feature arrays.

        The layout already lists the products, so no join is needed.
        """
        products = self.layout.products
        product_cols = posexplode(array_literal(products, "string")).alias(
            "product_index", "product_id"
        )
        pairs = repartition_users(users, users.count() * len(products)).select(
            "*", product_cols
        )
        indicator_index = col("product_index") + self.n_features
        return pairs.withColumns(
            {
                "feature_indices": concat("feature_indices", array(indicator_index)),
                "feature_values": concat(
                    "feature_values", array(lit(1).cast("bigint"))
                ),
            }
        )

    def with_user_vector(self, users: DataFrame) -> DataFrame:
        """Replace the encoded users' feature arrays with a single Spark ML vector column."""
        vector = sparse_vector(
            self.n_features, col("feature_indices"), col("feature_values")
        )
        vectorized = users.select(
            "*", with_vector_size(vector, USER_VECTOR, self.n_features)
        )
        return vectorized.drop("feature_indices", "feature_values")


@dataclass(frozen=True)
class TrainingData:
    """Encoded training users with ``label`` and ``fold`` columns, and their feature space."""

    space: FeatureSpace
    users: DataFrame


def build_train_labels(events: DataFrame, matrix: FeatureMatrix) -> DataFrame:
    """Return ``label`` for the matrix's training users that have labels in the training events."""
    labels = collect_label_sets(events.filter(col("dataset") == "train"))
    return labels.join(matrix.of("train").users, "userid", "left_semi")


def build_fold_labels(events: DataFrame, matrix: FeatureMatrix) -> DataFrame:
    """Return the training labels with each user's ``fold`` assignment."""
    return with_folds(build_train_labels(events, matrix))


def fit_feature_space(matrix: FeatureMatrix, labels: DataFrame) -> FeatureSpace:
    """Select features by support across all training users and build the catalog from the labels."""
    dictionary = encoding.build_feature_dictionary(
        encoding.count_support(matrix.of("train"))
    )
    return FeatureSpace(dictionary, build_catalog(labels))


def prepare_training_data(matrix: FeatureMatrix, labels: DataFrame) -> TrainingData:
    """Fit a feature space on the training users and encode those with labels.

    The space is fitted before the cross-validation split. It leaks nothing about held-out users
    beyond which features and products exist.
    """
    space = fit_feature_space(matrix, labels)
    users = space.encode(matrix.of("train")).join(labels, "userid")
    return TrainingData(space, materialize(users, "train-users"))


def encode_test_users(matrix: FeatureMatrix, space: FeatureSpace) -> DataFrame:
    """Encode the test users in the training feature space and materialize the result."""
    return materialize(space.encode(matrix.of("test")), "test-users")
