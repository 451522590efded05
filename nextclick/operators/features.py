"""User features, computed from merged user facts.

Scalar features (counts and days) use wide format, with one row per user. Indicator features are
named after data values, so they use long format: one row, or cell, per user and non-zero
``feature``, with its ``feature_value``. This keeps the schema independent of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    sort_array,
    when,
)

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.functions.cleaning import day_of_month
from nextclick.operators import facts as kinds
from nextclick.operators.cities import resolve_cities
from nextclick.operators.facts import USER_KEY, is_kind, build_user_facts
from nextclick.operators.titles import with_matching_rules
from nextclick.scratch import materialize
from nextclick.sources.tables import LookupTables

_DEVICE_COLUMNS = {"nettype": kinds.NETWORK, "uaos": kinds.OPERATING_SYSTEM}


@dataclass(frozen=True)
class FeatureMatrix:
    """A sparse user-feature matrix, stored as its non-zero cells and one row per user."""

    cells: DataFrame
    users: DataFrame

    def of(self, dataset: str) -> FeatureMatrix:
        """Filter the matrix to one dataset."""
        in_dataset = col("dataset") == dataset
        return FeatureMatrix(
            self.cells.filter(in_dataset), self.users.filter(in_dataset)
        )

    def beside(self, other: FeatureMatrix) -> FeatureMatrix:
        """Return this matrix extended with the features of ``other``, which has the same users."""
        return FeatureMatrix(self.cells.unionByName(other.cells), self.users)


def scalar_aggregates(rules: LogRules = DEFAULT_RULES) -> dict[str, Column]:
    """Map each scalar feature name to its aggregate expression over a user's facts."""
    value = col("value")
    is_product = is_kind(kinds.PRODUCT)
    is_module = is_kind(kinds.MODULE)
    scalars = {"ever_buy_cnt": count_if(is_product)}
    for year in rules.vintages:
        scalars[f"ever_buy_{year}_cnt"] = count_if(
            is_product & (value.substr(3, 2) == year)
        )
    scalars["ever_buy_day_min"] = day_of_month(
        F.min(when(is_module, col("first_logdate")))
    )
    scalars["ever_buy_day_max"] = day_of_month(
        F.max(when(is_module, col("last_logdate")))
    )
    for module in rules.shop_modules:
        clicks = when(is_module & (value == module), col("n_rows"))
        scalars[f"ever_buy_type_{module}_cnt"] = F.sum(clicks)
    for rule in rules.interest_rules:
        scalars[f"{rule}_eb_cnt"] = count_if(array_contains("rules", rule))
    scalars["title_cnt"] = count_if(is_kind(kinds.TITLE))
    return scalars


@cache
def scalar_names(rules: LogRules = DEFAULT_RULES) -> tuple[str, ...]:
    """Return the scalar feature names in column order."""
    return tuple(scalar_aggregates(rules))


def compute_user_scalars(
    facts: DataFrame,
    title_rules: DataFrame,
    rules: LogRules = DEFAULT_RULES,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute one row of scalar features per user, filling nulls with 0.

    ``extra_aggs`` are additional aggregates over the facts, computed in the same shuffle.
    """
    with_title = facts.withColumn(
        "title", when(is_kind(kinds.CLICKED_TITLE), col("value"))
    )
    zero = lit(0).cast("bigint")
    scalars = [
        coalesce(agg, zero).alias(name)
        for name, agg in scalar_aggregates(rules).items()
    ]
    return (
        with_matching_rules(with_title, title_rules)
        .groupBy(*USER_KEY)
        .agg(*scalars, *extra_aggs)
    )


def collect_fact_values(kind: str, element_type: str = "string") -> Column:
    """Return an aggregate that collects a user's fact values of one kind into a sorted array."""
    value = when(is_kind(kind), col("value")).cast(element_type)
    return sort_array(collect_list(value)).alias(kind)


def indicator_name() -> Column:
    """Return a fact's indicator feature name, ``<kind>_<value>``."""
    return concat_ws("_", "kind", "value")


def build_indicator_cells(
    facts: DataFrame, fact_kinds: Sequence[str] = kinds.INDICATOR_KINDS
) -> DataFrame:
    """Build a cell with value 1 for each fact of the given kinds."""
    return facts.filter(is_kind(*fact_kinds)).select(
        *USER_KEY,
        indicator_name().alias("feature"),
        lit(1).cast("bigint").alias("feature_value"),
    )


def unpivot_scalars(scalars: DataFrame) -> DataFrame:
    """Unpivot a wide table of user features into its non-zero cells."""
    cells = scalars.unpivot(list(USER_KEY), None, "feature", "feature_value")
    return cells.filter(col("feature_value") != 0)


def summarize_devices(facts: DataFrame) -> DataFrame:
    """Compute the count and lexicographic maximum of each user's networks and operating systems."""
    aggregates = []
    for column, kind in _DEVICE_COLUMNS.items():
        value = when(is_kind(kind), col("value"))
        aggregates += [
            count(value).alias(f"{column}_cnt"),
            F.max(value).alias(f"{column}_mode"),
        ]
    return facts.groupBy(*USER_KEY).agg(*aggregates)


def build_mode_cells(summary: DataFrame) -> DataFrame:
    """One-hot encode the mode columns of :func:`summarize_devices` as two cells per user."""
    mode_cols = [f"{column}_mode" for column in _DEVICE_COLUMNS]
    return build_indicator_cells(
        summary.unpivot(list(USER_KEY), mode_cols, "kind", "value"), mode_cols
    )


def build_device_matrix(events: DataFrame) -> FeatureMatrix:
    """Build the unpruned network and operating system features for all users with history."""
    facts = materialize(build_user_facts(events, kinds.DEVICE_KINDS), "device-facts")
    summary = materialize(summarize_devices(facts), "devices")
    counts = summary.select(*USER_KEY, *[f"{column}_cnt" for column in _DEVICE_COLUMNS])
    cells = (
        build_indicator_cells(facts, kinds.DEVICE_KINDS)
        .unionByName(build_mode_cells(summary))
        .unionByName(unpivot_scalars(counts))
    )
    return FeatureMatrix(cells, summary.select(*USER_KEY))


def build_feature_matrix(
    events: DataFrame, lookups: LookupTables, rules: LogRules = DEFAULT_RULES
) -> FeatureMatrix:
    """Build unpruned scalars and indicators for all users with history, scanning events once."""
    enriched_events = resolve_cities(events, lookups.city_aliases, lookups.tier_lists)
    facts = materialize(build_user_facts(enriched_events), "facts")
    scalars = materialize(
        compute_user_scalars(facts, lookups.title_rules, rules), "scalars"
    )
    cells = build_indicator_cells(facts).unionByName(unpivot_scalars(scalars))
    return FeatureMatrix(cells, scalars.select(*USER_KEY))
