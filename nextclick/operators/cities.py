"""City name normalization and size tier lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, left, length, lit, when

from nextclick.operators.joins import join_lookup

# The character for "city" that ends a full Chinese city name.
CITY_SUFFIX = "市"
UNLISTED_TIER = 4


def build_city_dimension(tier_lists: DataFrame) -> DataFrame:
    """Return one row per listed ``city``, taking the maximum ``tier`` if it is in several lists."""
    city_tiers = tier_lists.select(explode("cities").alias("city"), "tier")
    return city_tiers.groupBy("city").agg(F.max("tier").alias("tier"))


def resolve_cities(
    df: DataFrame, city_aliases: DataFrame, tier_lists: DataFrame
) -> DataFrame:
    """Normalize ``city``, and add ``resolved_by`` and ``tier``.

    A name is resolved by stripping its suffix or by looking it up as a romanised spelling, never
    both. Supports batch and streaming DataFrames.
    """
    aliases = city_aliases.select("spelling", "city").toDF("city", "_alias")
    city, alias = col("city"), col("_alias")
    has_suffix = city.endswith(CITY_SUFFIX)
    normalized_city = when(has_suffix, left(city, length(city) - 1)).otherwise(
        coalesce(alias, city)
    )
    resolved_by = (
        when(has_suffix, "suffix")
        .when(alias.isNotNull(), "alias")
        .otherwise("unchanged")
    )
    with_alias = join_lookup(df, aliases, "city", "left")
    normalized = with_alias.withColumns(
        {"city": normalized_city, "resolved_by": resolved_by}
    )
    with_tier = join_lookup(
        normalized, build_city_dimension(tier_lists), "city", "left"
    )
    tier = coalesce("tier", lit(UNLISTED_TIER)).alias("tier")
    return with_tier.select(*df.columns, "resolved_by", tier)
