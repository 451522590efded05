"""User facts: aggregated history from which all user features are derived.

A fact records that a ``value`` of some ``kind``, such as a title or a clicked product, appears in
``n_rows`` of a user's rows between ``first_logdate`` and ``last_logdate``. Two properties let the
batch, refresh and streaming jobs share this representation:

* Facts are keyed by user and value, which avoids skew. Even a user with a third of the log is
  distributed across all tasks, and no task holds a user's full set of titles.
* Facts are mergeable. Facts from two batches can be combined without rereading the old log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from nextclick.functions.cleaning import clean_category
from nextclick.operators.events import filter_user_history

USER_KEY = ("dataset", "userid")
FACT_KEY = (*USER_KEY, "kind", "value")

TIER = "city_sort"
TITLE = "title_list"
PRODUCT = "ever_buy"
MODULE = "module"
CLICKED_TITLE = "clicked"
NETWORK = "nettype_list"
OPERATING_SYSTEM = "uaos_list"

SCALAR_KINDS = (TITLE, PRODUCT, MODULE, CLICKED_TITLE)
DISTINCT_COUNT_KINDS = (TITLE, PRODUCT, CLICKED_TITLE)
INDICATOR_KINDS = (TIER, TITLE, PRODUCT)
FEATURE_KINDS = (TIER, *SCALAR_KINDS)
DEVICE_KINDS = (NETWORK, OPERATING_SYSTEM)


def _fact_values() -> dict[str, Column]:
    is_click = col("is_click")
    return {
        TIER: col("tier").cast("string"),
        TITLE: clean_category("title"),
        PRODUCT: when(is_click, col("product_id")),
        MODULE: when(is_click, col("module")),
        CLICKED_TITLE: when(is_click, col("title")),
        NETWORK: clean_category("nettype"),
        OPERATING_SYSTEM: clean_category("uaos"),
    }


def extract_event_facts(events: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Extract unmerged facts from each history event. Supports batch and streaming DataFrames."""
    values = _fact_values()
    return (
        filter_user_history(events)
        .select(*USER_KEY, "logdate", *[values[kind].alias(kind) for kind in kinds])
        .unpivot([*USER_KEY, "logdate"], list(kinds), "kind", "value")
        .filter(col("value").isNotNull())
        .select(
            *FACT_KEY,
            lit(1).cast("bigint").alias("n_rows"),
            col("logdate").alias("first_logdate"),
            col("logdate").alias("last_logdate"),
        )
    )


def merge_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per user, kind and value."""
    return facts.groupBy(*FACT_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_logdate").alias("first_logdate"),
        F.max("last_logdate").alias("last_logdate"),
    )


def build_user_facts(
    events: DataFrame, kinds: Sequence[str] = FEATURE_KINDS
) -> DataFrame:
    """Build merged facts for all users with history, in one scan and one pre-aggregated shuffle."""
    return merge_facts(extract_event_facts(events, kinds))


def is_kind(*kinds: str) -> Column:
    """Return a predicate that matches facts of the given kinds."""
    return col("kind").isin(*kinds)
