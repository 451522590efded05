"""Category and feature encoding jobs. All fitting uses the train dataset only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.operators import encoding, features
from nextclick.operators.facts import (
    DEVICE_KINDS,
    INDICATOR_KINDS,
    USER_KEY,
    extract_event_facts,
    build_user_facts,
)
from nextclick.plans.common import (
    TRAIN,
    TRAIN_AND_TEST,
    read_events,
    read_feature_matrix,
    with_cities,
)
from nextclick.scratch import materialize
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import read_logs, read_table

CODED_COLUMNS = ("title", "uaos", "nettype")


def shared_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sorted title, OS and network type dictionaries covering the train and test logs."""
    logs = read_logs(spark, data_dir, *TRAIN_AND_TEST)
    output = OutputDirectory.at(spark, output_dir, "shared_vocabulary")
    return output.write_table(
        "dictionaries", encoding.build_category_dictionary(logs, CODED_COLUMNS)
    )


def encode_log_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dictionary-encode title, OS and network type, and write the dictionaries."""
    dictionary = shared_vocabulary(spark, data_dir, output_dir)
    logs = read_logs(spark, data_dir, *TRAIN_AND_TEST)
    return encoding.encode_categories(logs, dictionary, CODED_COLUMNS).select(
        "dataset", "userid", "eventtime", "title_code", "uaos_code", "nettype_code"
    )


def decode_log_categories(
    spark: SparkSession,
    data_dir: str,
    coded: DataFrame | None = None,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Decode the title, OS and network type of dictionary-encoded events.

    Reads the ``coded_log`` and ``category_codes`` tables by default. Pass ``coded`` and
    ``dictionary`` to use the rows and dictionaries from :func:`encode_log_categories` instead.
    """
    coded = coded or read_table(spark, data_dir, "coded_log")
    dictionary = dictionary or read_table(spark, data_dir, "category_codes")
    decoded = encoding.decode_categories(coded, dictionary, CODED_COLUMNS)
    return decoded.select("dataset", "userid", "eventtime", *CODED_COLUMNS)


def _materialize_indicator_cells(events: DataFrame, data_dir: str) -> DataFrame:
    facts = build_user_facts(with_cities(events, data_dir), INDICATOR_KINDS)
    return features.build_indicator_cells(materialize(facts, "facts"))


def multi_hot_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit and write the city tier, product and title vocabulary, then encode the train users."""
    cells = _materialize_indicator_cells(
        read_events(spark, data_dir, TRAIN, rules), data_dir
    )
    output = OutputDirectory.at(spark, output_dir, "multi_hot_fit")
    vocabulary = output.write_table("vocabulary", encoding.fit_vocabulary(cells))
    return encoding.index_cells(cells, vocabulary).select(
        "userid", "feature", "feature_index"
    )


def multi_hot_apply(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    as_lists: bool = True,
) -> DataFrame:
    """Encode the test users with the train vocabulary and count out-of-vocabulary values.

    Arrays for highly active users grow with the log. Set ``as_lists=False`` to return one row per
    indicator instead.
    """
    cells = _materialize_indicator_cells(
        read_events(spark, data_dir, TRAIN_AND_TEST, rules), data_dir
    )
    is_train = col("dataset") == "train"
    vocabulary = encoding.fit_vocabulary(cells.filter(is_train))
    encoded = encoding.encode_multi_hot_rows(cells.filter(~is_train), vocabulary)
    return (encoding.collect_multi_hot_lists(encoded) if as_lists else encoded).drop(
        "dataset"
    )


def one_hot_devices(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """One-hot encode each user's OS and network type using the train vocabulary."""
    facts = build_user_facts(
        read_events(spark, data_dir, TRAIN_AND_TEST, rules), DEVICE_KINDS
    )
    cells = features.build_mode_cells(
        materialize(features.summarize_devices(facts), "devices")
    )
    vocabulary = encoding.fit_vocabulary(cells.filter(col("dataset") == "train"))
    return encoding.build_dense_flags(cells, vocabulary)


def device_feature_matrix(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Build the pruned OS and network type features for train and test users."""
    matrix = features.build_device_matrix(
        read_events(spark, data_dir, TRAIN_AND_TEST, rules)
    )
    dictionary = encoding.build_feature_dictionary(
        encoding.count_support(matrix.of("train"))
    )
    return encoding.index_cells(matrix.cells, dictionary).select(
        *USER_KEY, "feature", "feature_value"
    )


def feature_support(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Count the train users with each feature and flag the features retained after pruning."""
    matrix = read_feature_matrix(spark, data_dir, TRAIN, rules)
    return encoding.count_support(matrix, always_listed=features.scalar_names(rules))


def feature_alignment(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compare train and test feature frequencies and identify features found in only one."""
    return encoding.compare_datasets(
        read_feature_matrix(spark, data_dir, TRAIN_AND_TEST, rules)
    )


def pruned_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the non-zero retained features of train and test users, and report pruning counts."""
    matrix = read_feature_matrix(spark, data_dir, TRAIN_AND_TEST, rules)
    support = encoding.count_support(
        matrix.of("train"), always_listed=features.scalar_names(rules)
    )
    output = OutputDirectory.at(spark, output_dir, "pruned_feature_matrix")
    support = output.write_table("feature_support", support)
    n_features, n_retained = support.agg(count("*"), count_if("kept")).first()
    output.report(
        features_found=n_features,
        features_dropped=n_features - n_retained,
        features_kept=n_retained,
    )
    indexed = encoding.index_cells(
        matrix.cells, encoding.build_feature_dictionary(support)
    )
    return indexed.select(*USER_KEY, "feature", "feature_index", "feature_value")


def sanitize_feature_names(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Map feature names derived from data values to safe, unique names for export."""
    events = read_events(spark, data_dir, TRAIN, rules)
    # Only the feature names are needed, so skip aggregating the facts per user.
    facts = extract_event_facts(with_cities(events, data_dir), INDICATOR_KINDS)
    cells = features.build_indicator_cells(facts).unionByName(
        features.build_device_matrix(events).cells
    )
    return encoding.build_export_names(encoding.fit_vocabulary(cells))
