"""Dictionary encoding of features and categories.

Dictionaries are ordinary DataFrames, indexed in sorted order so that indices are deterministic.
They are never collected to the driver, because the title vocabulary grows with the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    regexp_extract,
    reverse,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from nextclick.functions.arrays import array_literal
from nextclick.functions.cleaning import category
from nextclick.functions.text import safe_name
from nextclick.operators.facts import USER_KEY
from nextclick.operators.features import FeatureMatrix
from nextclick.operators.joins import join_lookup, cross_join_entries
from nextclick.operators.ordering import with_row_number, with_group_row_number
from nextclick.scratch import materialize

# A feature is pruned unless more than this fraction of train users have it.
MIN_SUPPORT = Fraction(1, 1000)

# Columns whose codes are prefixed with the column name.
PREFIXED_CODE_COLUMNS = ("title",)


def count_support(
    matrix: FeatureMatrix,
    min_support: Fraction = MIN_SUPPORT,
    always_listed: Sequence[str] = (),
) -> DataFrame:
    """Count users per feature as ``support``, and flag features above the threshold as ``kept``.

    Features in ``always_listed`` get a row even if their support is zero.
    """
    support_threshold = int(min_support * matrix.users.count())
    required_features = matrix.cells.sparkSession.tvf.explode(
        array_literal(always_listed, "string")
    )
    return (
        matrix.cells.unionByName(
            required_features.toDF("feature"), allowMissingColumns=True
        )
        .groupBy("feature")
        .agg(count("feature_value").alias("support"))
        .withColumn("kept", col("support") > support_threshold)
    )


def fit_vocabulary(cells: DataFrame) -> DataFrame:
    """Assign each distinct ``feature`` a zero-based ``feature_index``, ordered by name."""
    return with_row_number(
        cells.select("feature").distinct(), ["feature"], "feature_index"
    )


def build_feature_dictionary(support: DataFrame) -> DataFrame:
    """Assign each kept ``feature`` a zero-based ``feature_index``, ordered by name.

    A single-partition window is safe here: the number of kept features is at most the mean number
    of features per user divided by ``MIN_SUPPORT``.
    """
    index = (row_number().over(Window.orderBy("feature")) - 1).alias("feature_index")
    return materialize(support.filter("kept").select("feature", index), "dictionary")


def index_cells(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``feature_index`` to the cells, dropping features that are not in the dictionary.

    Applying the train dictionary to test cells aligns the test features with the train features.
    """
    return join_lookup(cells, dictionary, "feature")


def build_sparse_rows(indexed_cells: DataFrame, users: DataFrame) -> DataFrame:
    """Build one row per user with sorted ``feature_indices`` and matching ``feature_values``.

    A row has at most one entry per feature of the pruned dictionary, and may have none.
    """
    cell = when(isnotnull("feature_index"), struct("feature_index", "feature_value"))
    cells = sort_array(collect_list(cell))
    return (
        indexed_cells.unionByName(users.select(*USER_KEY), allowMissingColumns=True)
        .groupBy(*USER_KEY)
        .agg(cells.alias("cells"))
        .select(
            *USER_KEY,
            col("cells.feature_index").alias("feature_indices"),
            col("cells.feature_value").alias("feature_values"),
        )
    )


def encode_multi_hot_rows(cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per user and indicator, with its ``feature_index`` (null if unseen)."""
    return join_lookup(cells, vocabulary, "feature", "left").select(
        *USER_KEY, "feature_index"
    )


def collect_multi_hot_lists(encoded: DataFrame) -> DataFrame:
    """Aggregate multi-hot rows into each user's ``feature_indices`` and ``unseen`` count."""
    return encoded.groupBy(*USER_KEY).agg(
        sort_array(collect_list("feature_index")).alias("feature_indices"),
        count_if(col("feature_index").isNull()).alias("unseen"),
    )


def build_dense_flags(cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a binary ``flag`` per user and vocabulary feature.

    Intended for one-hot blocks with few cells per user.
    """
    users = materialize(
        cells.groupBy(*USER_KEY).agg(collect_list("feature").alias("ones")), "ones"
    )
    flag = array_contains("ones", col("feature")).cast("int")
    return cross_join_entries(users, vocabulary, "feature_index").select(
        *USER_KEY, "feature", flag.alias("flag")
    )


def compare_datasets(matrix: FeatureMatrix) -> DataFrame:
    """Count train and test users per feature, and report which datasets contain it."""
    in_train = col("dataset") == "train"
    in_test = col("dataset") == "test"
    counts = [
        count_if(in_train).alias("train_users"),
        count_if(in_test).alias("test_users"),
    ]
    n_train_users, n_test_users = matrix.users.agg(*counts).first()
    status = (
        when(col("test_users") == 0, "train_only")
        .when(col("train_users") == 0, "test_only")
        .otherwise("both")
    )
    return (
        matrix.cells.groupBy("feature")
        .agg(*counts)
        .withColumn("train_share", try_divide("train_users", lit(n_train_users)))
        .withColumn("test_share", try_divide("test_users", lit(n_test_users)))
        .withColumn("status", status)
    )


def build_export_names(vocabulary: DataFrame) -> DataFrame:
    """Return each feature's ``safe_name``, that name's ``shared_by`` count, and a ``unique_name``.

    Colliding safe names are suffixed with underscores and the feature index. The separator has one
    more underscore than any name has before its trailing digits, which prevents new collisions.
    """
    sanitized = vocabulary.withColumn("safe_name", safe_name(col("feature")))
    name_counts = materialize(
        sanitized.groupBy("safe_name").agg(count("*").alias("shared_by")), "names"
    )
    n_underscores = length(regexp_extract(reverse("safe_name"), r"\A[0-9]+(_*)", 1))
    separator = "_" * (1 + (name_counts.agg(F.max(n_underscores)).first()[0] or 0))
    unique_name = when(col("shared_by") == 1, col("safe_name")).otherwise(
        concat_ws(separator, "safe_name", "feature_index")
    )
    return join_lookup(sanitized, name_counts, "safe_name").select(
        "feature", "safe_name", "shared_by", unique_name.alias("unique_name")
    )


def build_category_dictionary(logs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each ``category`` a zero-based ``code`` per ``column_name``, with train/test flags."""
    categories = (
        logs.select("dataset", *[category(col(name)).alias(name) for name in columns])
        .unpivot("dataset", list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(
            bool_or(col("dataset") == "train").alias("in_train"),
            bool_or(col("dataset") == "test").alias("in_test"),
        )
    )
    indexed = with_group_row_number(categories, "column_name", ["category"], "code")
    return indexed.select("column_name", "category", "code", "in_train", "in_test")


def _format_code(column: str) -> Column:
    """Format a dictionary ``code`` for output: a number, or a prefixed string like ``title_7``."""
    code = col("code")
    formatted = (
        concat(lit(f"{column}_"), code.cast("string"))
        if column in PREFIXED_CODE_COLUMNS
        else code
    )
    return formatted.alias(f"{column}_code")


def encode_categories(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each column with ``<column>_code``, which is null if not in the dictionary."""
    for column in columns:
        entries = dictionary.filter(col("column_name") == column)
        codes = entries.select(col("category").alias(column), _format_code(column))
        normalized = df.withColumn(column, category(col(column)))
        df = join_lookup(normalized, codes, column, "left").drop(column)
    return df


def decode_categories(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Invert :func:`encode_categories`. Original nulls decode to the missing-value marker.

    Codes are matched in their formatted form, so malformed or unknown codes decode to null. If a
    code has duplicate dictionary entries, the minimum category is used.
    """
    deduplicated = dictionary.groupBy("column_name", "code").agg(
        F.min("category").alias("category")
    )
    deduplicated = materialize(deduplicated, "categories")
    for column in columns:
        entries = deduplicated.filter(col("column_name") == column)
        categories = entries.select(_format_code(column), col("category").alias(column))
        df = join_lookup(df, categories, f"{column}_code", "left").drop(
            f"{column}_code"
        )
    return df
