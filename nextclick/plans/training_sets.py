"""Jobs that build training data: candidate catalog, user-product pairs, folds and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from nextclick.config import DEFAULT_RULES, SEED, LogRules
from nextclick.models.inputs import (
    fit_feature_space,
    encode_test_users,
    build_train_labels,
    prepare_training_data,
)
from nextclick.operators import pairs
from nextclick.operators.features import build_feature_matrix
from nextclick.operators.labels import build_catalog, count_labels
from nextclick.plans.common import (
    TRAIN,
    TRAIN_AND_TEST,
    read_events,
    read_labelled,
    materialize_labelled,
)
from nextclick.scratch import materialize
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import LookupTables


def _build_training_pairs(
    spark: SparkSession, data_dir: str, rules: LogRules
) -> DataFrame:
    labelled = materialize_labelled(spark, data_dir, rules)
    all_pairs = pairs.training_pairs(labelled, build_catalog(labelled))
    return all_pairs.select("userid", "product_id", "buy")


def candidate_catalog(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Build the indexed catalog of candidate products with positive and negative counts."""
    labelled = materialize_labelled(spark, data_dir, rules)
    return build_catalog(labelled).withColumn(
        "negatives", labelled.count() - col("positives")
    )


def sample_negatives(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    percent: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically sample a percentage of each labelled user's unclicked catalog products."""
    negatives = _build_training_pairs(spark, data_dir, rules).filter(col("buy") == 0)
    sampled = pairs.draw_negatives(negatives, percent, seed)
    return sampled.select("userid", "draw_no", "quota", "product_id")


def shuffle_pairs(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    seed: int = SEED,
) -> DataFrame:
    """Assign each training pair a global position in a reproducible random order."""
    return pairs.with_random_position(
        _build_training_pairs(spark, data_dir, rules), seed
    )


def class_weights(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Weight the training pairs to balance the minority positive class against the negatives."""
    return pairs.with_class_weights(_build_training_pairs(spark, data_dir, rules))


def group_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the cross-validation fold of each labelled user; the models use the same folds."""
    users_with_folds = pairs.with_folds(read_labelled(spark, data_dir, rules))
    folds = users_with_folds.select(
        "userid",
        "fold",
        size("label").cast("bigint").alias("positives"),
        lit(count_labels(users_with_folds).count()).cast("bigint").alias("pairs"),
    )
    return OutputDirectory.at(spark, output_dir, "group_folds").write_table(
        "folds", folds
    )


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the training pairs (target and sparse features), feature dictionary and catalog."""
    events = read_events(spark, data_dir, TRAIN, rules)
    matrix = build_feature_matrix(events, LookupTables.read(spark, data_dir), rules)
    data = prepare_training_data(
        matrix, materialize(build_train_labels(events, matrix), "labelled")
    )
    output = OutputDirectory.at(spark, output_dir, "build_training_set")
    data.space.save(output)
    training_pairs = pairs.with_target(data.space.sparse_pairs(data.users))
    columns = ["userid", "product_id", "buy", "feature_indices", "feature_values"]
    return output.write_table("training_pairs", training_pairs.select(*columns))


def build_scoring_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the cross join of test users and catalog products, encoded like the training set."""
    events = read_events(spark, data_dir, TRAIN_AND_TEST, rules)
    matrix = build_feature_matrix(events, LookupTables.read(spark, data_dir), rules)
    feature_space = fit_feature_space(matrix, build_train_labels(events, matrix))
    scoring_pairs = feature_space.sparse_pairs(encode_test_users(matrix, feature_space))
    columns = ["userid", "product_id", "feature_indices", "feature_values"]
    output = OutputDirectory.at(spark, output_dir, "build_scoring_set")
    return output.write_table("scoring_pairs", scoring_pairs.select(*columns))
