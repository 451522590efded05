"""Streaming ingestion of shard files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.operators.events import parse_events
from nextclick.sources import shards
from nextclick.sources.output import OutputDirectory
from nextclick.streaming.live_table import LiveTable, restartable_writer


def append_shards(
    lines: DataFrame,
    output: OutputDirectory,
    rules: LogRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Append valid lines to the events partition and quarantine invalid lines, in one pass.

    Spark's file sink records each micro-batch's files in its metadata log, so readers see every
    line exactly once even if a batch is retried.
    """
    parsed = parse_events(shards.classify_lines(lines), rules).drop(
        "in_history", "in_label_window"
    )
    path = output.path(shards.INGESTED_TABLE)
    writer = restartable_writer(
        parsed, f"{path}-checkpoint", trigger_interval
    ).partitionBy("outcome")
    reader = output.spark.read.schema(parsed.schema)
    query = writer.start(path, "parquet")
    return LiveTable([query], lambda: shards.select_events(reader.parquet(path)))
