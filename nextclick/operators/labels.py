"""Ground truth labels: the products that users click in the label window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    row_number,
    sort_array,
)

from nextclick.operators.events import filter_product_clicks, filter_user_history
from nextclick.scratch import materialize


def history_users(events: DataFrame) -> DataFrame:
    """Return the distinct users with any history event, without reading the payload."""
    return filter_user_history(events).select("userid").distinct()


def filter_label_clicks(events: DataFrame) -> DataFrame:
    """Return the product clicks in the label window, including those with a null ``userid``."""
    return filter_product_clicks(events.filter("in_label_window"))


def collect_label_sets(events: DataFrame) -> DataFrame:
    """Collect the distinct products each user clicked in the label window into a sorted ``label``.

    The array size is bounded by the number of products, regardless of the user's click volume.
    """
    clicks = filter_label_clicks(events).filter(col("userid").isNotNull())
    return clicks.groupBy("userid").agg(
        sort_array(collect_set("product_id")).alias("label")
    )


def build_labelled_users(
    events: DataFrame, label_events: DataFrame | None = None
) -> DataFrame:
    """Return users with both history and labels, taking labels from ``label_events`` if given."""
    labels = collect_label_sets(events if label_events is None else label_events)
    return labels.join(history_users(events), "userid", "left_semi")


def attach_labels(
    users: DataFrame, labels: DataFrame, on: str | list[str] = "userid"
) -> DataFrame:
    """Left join ``label`` onto the users, defaulting to an empty array."""
    return users.join(labels, on, "left").withColumn(
        "label", coalesce("label", array())
    )


def explode_labels(labelled_users: DataFrame) -> DataFrame:
    """Explode ``label`` into one row per user and ``product_id``."""
    return labelled_users.withColumn("product_id", explode("label")).drop("label")


def count_labels(labelled_users: DataFrame) -> DataFrame:
    """Count the users labelled with each product as ``positives``."""
    return (
        explode_labels(labelled_users)
        .groupBy("product_id")
        .agg(count("*").alias("positives"))
    )


def build_catalog(labelled_users: DataFrame) -> DataFrame:
    """Build the candidate product catalog from all labels, with ``product_index`` in ID order."""
    index = (row_number().over(Window.orderBy("product_id")) - 1).alias("product_index")
    return materialize(
        count_labels(labelled_users).select("product_id", index, "positives"), "catalog"
    )
