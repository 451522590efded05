"""Per-user aggregations of categorical columns in the history, such as network type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct, when

from nextclick.functions.cleaning import clean_category
from nextclick.operators.events import filter_user_history


def count_categories(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count timestamped history events per user, ``column_name`` and cleaned ``category``."""
    cleaned_cols = [clean_category(name).alias(name) for name in columns]
    return (
        filter_user_history(events)
        .select("userid", "eventtime", *cleaned_cols)
        .unpivot(["userid", "eventtime"], list(columns), "column_name", "category")
        .groupBy("userid", "column_name", "category")
        .agg(count("eventtime").alias("n_events"))
    )


def collect_categories(counts: DataFrame) -> DataFrame:
    """Aggregate :func:`count_categories` to sorted categories and a count per user and column."""
    return counts.groupBy("userid", "column_name").agg(
        sort_array(collect_list("category")).alias("categories"),
        count("*").alias("category_cnt"),
    )


def select_representative_categories(
    counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select two representative categories per user and column from :func:`count_categories`.

    ``<column>_mode`` is the lexicographic maximum, which is what the device features use.
    ``<column>_frequent`` has the most events, with ties going to the lexicographic minimum.
    """
    max_aggs, frequent_aggs = [], []
    for name in columns:
        is_column = col("column_name") == name
        sort_key = struct((-col("n_events")).alias("fewer_events"), "category")
        max_aggs.append(F.max(when(is_column, col("category"))).alias(f"{name}_mode"))
        most_frequent = F.min(when(is_column, sort_key))["category"]
        frequent_aggs.append(most_frequent.alias(f"{name}_frequent"))
    return counts.groupBy("userid").agg(*max_aggs, *frequent_aggs)
