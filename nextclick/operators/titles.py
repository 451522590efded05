"""Interest rules: substring patterns that categorize products by title.

A rule table has the columns ``rule_name``, ``needle`` and ``start_at``. A title matches a rule if
it matches the pattern in any row with that rule name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode_outer,
    when,
)

from nextclick.functions.arrays import array_literal
from nextclick.functions.text import contains_substring
from nextclick.operators.events import filter_user_history


def with_matching_rules(df: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Add ``rules``, a sorted, non-null array of the names of the rules that ``title`` matches.

    The rules are manually maintained and don't grow with the log. They are all inlined into a
    single expression, which avoids a shuffle and also works on streaming DataFrames.
    """
    rule_rows = title_rules.select("rule_name", "needle", "start_at").collect()
    sorted_rules = [
        rule.asDict() for rule in sorted(rule_rows, key=lambda rule: rule.rule_name)
    ]
    rule_array = array_literal(
        sorted_rules, "struct<rule_name: string, needle: string, start_at: int>"
    )
    title = col("title")
    matches = F.filter(
        rule_array,
        lambda rule: contains_substring(title, rule["needle"], rule["start_at"]),
    )
    rule_names = when(title.isNotNull(), array_distinct(matches["rule_name"]))
    return df.withColumn("rules", coalesce(rule_names, array()))


def explode_rules(df: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Explode each input row into one row per ``rule_name`` that its ``title`` matches."""
    matched = with_matching_rules(df, title_rules)
    # With a plain explode, Spark would evaluate all rules twice more to filter out empty arrays.
    exploded = matched.withColumn("rule_name", explode_outer("rules"))
    return exploded.filter(col("rule_name").isNotNull()).drop("rules")


def build_interest_tags(events: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Summarize history clicks per user and matching rule: titles, clicks and last click date."""
    clicked_titles = (
        filter_user_history(events)
        .filter("is_click")
        .groupBy("dataset", "userid", "title")
        .agg(count("*").alias("n_clicks"), F.max("logdate").alias("last_logdate"))
    )
    return (
        explode_rules(clicked_titles, title_rules)
        .groupBy("dataset", "userid", "rule_name")
        .agg(
            count("*").alias("titles"),
            F.sum("n_clicks").alias("n_clicks"),
            F.max("last_logdate").alias("last_logdate"),
        )
    )
