"""Streaming click counts.

No watermark is set, because late clicks must always be counted. The state still stays small: it
grows with the number of hours, modules and products, not with event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from nextclick.config import TOP_K
from nextclick.functions.cleaning import event_hour
from nextclick.operators.popularity import count_clicks
from nextclick.operators.ranking import top_k
from nextclick.sources.keyed_table import KeyedTable
from nextclick.sources.output import OutputDirectory
from nextclick.streaming.live_table import LiveTable, keep_current

ALL_MODULES = "all"


def hourly_clicks(
    events: DataFrame, output: OutputDirectory, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain click counts per event-time hour and product, upserting only changed counts."""
    schema = "event_hour string, product_id string, n_clicks bigint"
    key_cols = ["event_hour", "product_id"]
    table = KeyedTable(output.spark, output.path("hourly_clicks"), schema, key_cols)
    events_with_hour = events.withColumn("event_hour", event_hour(col("eventtime")))
    counts = count_clicks(
        events_with_hour.filter(col("event_hour").isNotNull()), "event_hour"
    )
    return keep_current(counts, table, table.upsert, trigger_interval)


def stream_top_products(
    events: DataFrame,
    output: OutputDirectory,
    k: int = TOP_K,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain the ``k`` most clicked products per shop module and across all modules."""
    schema = "scope string, rank int, product_id string, n_clicks bigint"
    table = KeyedTable(
        output.spark, output.path("popular_products"), schema, ["scope", "rank"]
    )

    def write_batch(counts: DataFrame, version: int) -> None:
        scope_counts = (
            counts.withColumn("scope", explode(array("module", lit(ALL_MODULES))))
            .groupBy("scope", "product_id")
            .agg(F.sum("n_clicks").alias("n_clicks"))
        )
        table.replace(top_k(scope_counts, "scope", "n_clicks", k), version)

    return keep_current(
        count_clicks(events, "module"), table, write_batch, trigger_interval, "complete"
    )
