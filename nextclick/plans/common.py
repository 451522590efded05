"""Shared helpers for loading and preparing job inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nextclick.config import LogRules
from nextclick.models.inputs import (
    TrainingData,
    build_fold_labels,
    encode_test_users,
    prepare_training_data,
)
from nextclick.operators.cities import resolve_cities
from nextclick.operators.events import parse_events
from nextclick.operators.features import (
    FeatureMatrix,
    build_device_matrix,
    build_feature_matrix,
)
from nextclick.operators.labels import build_labelled_users
from nextclick.scratch import materialize
from nextclick.sources import shards
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import LookupTables, read_logs, read_table

TRAIN = ("train",)
TEST = ("test",)
HOLDOUT = ("holdout",)
TRAIN_AND_TEST = TRAIN + TEST


def read_events(
    spark: SparkSession, data_dir: str, datasets: tuple[str, ...], rules: LogRules
) -> DataFrame:
    """Read one or more logs and parse them into events."""
    return parse_events(read_logs(spark, data_dir, *datasets), rules)


def stage_delivery(
    data_dir: str, output: OutputDirectory, *dependencies: object
) -> str:
    """Write ``log_lines`` as shard files unless already staged, and return their directory."""

    def write_delivery(stage: OutputDirectory) -> None:
        # Use a unique directory per attempt to exclude partial output from interrupted attempts.
        dir_name = f"shards-{uuid.uuid4().hex}"
        shards.write_shards(
            read_table(stage.spark, data_dir, "log_lines"), stage.path(dir_name)
        )
        stage.report(folder=dir_name)

    stage = output.stage("delivery", write_delivery, *dependencies)
    return stage.path(stage.read_report()["folder"])


def with_cities(df: DataFrame, data_dir: str) -> DataFrame:
    """Resolve ``city`` using the lookup tables in ``data_dir``."""
    spark = df.sparkSession
    aliases = read_table(spark, data_dir, "city_aliases")
    return resolve_cities(df, aliases, read_table(spark, data_dir, "tier_lists"))


def read_labelled(spark: SparkSession, data_dir: str, rules: LogRules) -> DataFrame:
    """Return the train users with both history and labels."""
    return build_labelled_users(read_events(spark, data_dir, TRAIN, rules))


def materialize_labelled(
    spark: SparkSession, data_dir: str, rules: LogRules
) -> DataFrame:
    """Materialize the result of :func:`read_labelled` for jobs that read it multiple times."""
    return materialize(read_labelled(spark, data_dir, rules), "labelled")


def read_feature_matrix(
    spark: SparkSession, data_dir: str, datasets: tuple[str, ...], rules: LogRules
) -> FeatureMatrix:
    """Build the unpruned feature matrix for users with history in the given datasets."""
    events = read_events(spark, data_dir, datasets, rules)
    return build_feature_matrix(events, LookupTables.read(spark, data_dir), rules)


def read_training_data(
    spark: SparkSession, data_dir: str, rules: LogRules
) -> TrainingData:
    """Return the train users with encoded features, labels and fold assignments."""
    events = read_events(spark, data_dir, TRAIN, rules)
    matrix = build_feature_matrix(events, LookupTables.read(spark, data_dir), rules)
    return prepare_training_data(matrix, build_fold_labels(events, matrix))


def encode_train_and_test(
    logs: DataFrame,
    lookups: LookupTables,
    rules: LogRules,
    include_devices: bool = False,
) -> tuple[TrainingData, DataFrame]:
    """Return the training data and the test users encoded in the feature space fitted on train."""
    events = parse_events(logs, rules)
    matrix = build_feature_matrix(events, lookups, rules)
    if include_devices:
        matrix = matrix.beside(build_device_matrix(events))
    training_data = prepare_training_data(matrix, build_fold_labels(events, matrix))
    return training_data, encode_test_users(matrix, training_data.space)


def read_train_and_test(
    spark: SparkSession, data_dir: str, rules: LogRules, include_devices: bool = False
) -> tuple[TrainingData, DataFrame]:
    """Read the logs and lookup tables in ``data_dir`` and apply :func:`encode_train_and_test`."""
    logs = read_logs(spark, data_dir, *TRAIN_AND_TEST)
    return encode_train_and_test(
        logs, LookupTables.read(spark, data_dir), rules, include_devices
    )
